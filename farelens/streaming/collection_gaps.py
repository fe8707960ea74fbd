"""When each destination was being searched, and how long the gaps between were, over a stream of snapshots.

Searches of a destination at most a day apart belong to one session.  Spark's session windows keep one small
state row per session.  There is no watermark: a search counts however late it lands, and may extend a session
or join two.  Each micro-batch writes all sessions, whose number depends on destinations and pauses, not on
searches.  The last complete batch is the result, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions import calendar

MAX_PAUSE = "24 hours"


def collection_sessions(snapshots: DataFrame) -> DataFrame:
    """First and last search and number of searches per destination and session, for a stream or a table.

    Searches whose time can't be read are left out; those without offers count.
    """
    searched = snapshots.select("destination", calendar.search_timestamp("search_date").alias("searched_at"))
    pause = F.session_window("searched_at", MAX_PAUSE)  # a search at the very end of the pause still belongs to it
    return (searched.where("searched_at is not null").groupBy("destination", pause)
            .agg(F.min("searched_at").alias("session_start"), F.max("searched_at").alias("session_end"), F.count("*").alias("n_searches"))
            .drop("session_window"))


def with_gaps(sessions: DataFrame) -> DataFrame:
    """``sessions`` with the hours since the end of the destination's previous session, NULL for its first."""
    previous = F.lag("session_end").over(Window.partitionBy("destination").orderBy("session_start"))
    seconds = F.timestamp_diff("SECOND", previous, F.col("session_start"))
    return sessions.withColumn("gap_hours", seconds / 3600)


def start_collection_gaps(snapshots: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the stream; ``output`` receives the sessions of each micro-batch in a folder of its own."""
    def write(sessions: DataFrame, batch_id: int) -> None:
        sessions.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (collection_sessions(snapshots).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start())


def run_collection_gaps(spark: SparkSession, landed: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Process everything landed since the last run and read the sessions with their gaps."""
    query = start_collection_gaps(landed, output, checkpoint)
    query.awaitTermination()
    batches = spark.read.parquet(output)
    last = batches.agg(F.max("batch_id")).first()[0]
    return with_gaps(batches.where(F.col("batch_id") == last).drop("batch_id"))
