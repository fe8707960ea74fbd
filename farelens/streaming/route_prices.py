"""Running price summary per destination and search day, over a snapshot stream.

Snapshots arrive as files in a landing folder.  The summary is a stateful
streaming aggregation keyed by (destination, search day): Spark keeps one
small state row per key (counts, minimum and sum of prices) in its
checkpointed state store, so the state grows with the number of keys and not
with the number of offers, and partial sums are combined map-side before the
shuffle.  There is no watermark: a late snapshot (old search day, recent
landing) still updates its key.

Each micro-batch emits only the keys it changed (update mode).  They are
written under ``updates/batch_id=N`` with overwrite, so replaying batch N
after a failure rewrites the same rows instead of adding them twice; the
offsets and state of every batch are in the checkpoint folder, so a restart
neither loses nor repeats a snapshot.  The current summary is the latest
update of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens import schema
from farelens.functions import calendar, text

KEY = ["destination", "search_day"]
SUMMARY_COLUMNS = ["destination", "search_day", "n_offers", "n_priced", "min_price", "mean_price"]


def snapshot_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Snapshots landing as Parquet files, oldest file first."""
    return (spark.readStream.schema(schema.SNAPSHOTS).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def route_price_state(snapshots: DataFrame) -> DataFrame:
    """Per (destination, search day): offers, priced offers, minimum and sum of prices.

    Works on a stream or a table.  Snapshots whose search day cannot be read
    are left out.  Those without cards count as a search with no offers.
    """
    prices = F.filter(F.transform("flights", lambda card: text.parse_price(card["price"])), lambda price: price.isNotNull())
    searched = snapshots.select(
        "destination", F.to_date(calendar.search_timestamp("search_date")).alias("search_day"),
        F.coalesce(F.size("flights"), F.lit(0)).alias("cards"), F.coalesce(prices, F.array()).alias("prices"))
    total = F.aggregate("prices", F.lit(0.0), lambda total, price: total + price)
    return (searched.where(F.col("search_day").isNotNull()).groupBy(*KEY)
            .agg(F.sum("cards").alias("n_offers"), F.sum(F.size("prices")).alias("n_priced"),
                 F.min(F.array_min("prices")).alias("min_price"), F.sum(total).alias("sum_price")))


def _summary(state: DataFrame) -> DataFrame:
    mean = F.when(F.col("n_priced") > 0, F.col("sum_price") / F.col("n_priced"))
    return state.select("destination", "search_day", F.col("n_offers").cast("bigint"),
                        F.col("n_priced").cast("bigint"), F.col("min_price").cast("double"),
                        mean.cast("double").alias("mean_price"))


def start_route_prices(snapshots: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the summary stream; ``output`` receives one folder per micro-batch."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")

    writer = (route_price_state(snapshots).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_route_prices(spark: SparkSession, output: str) -> DataFrame:
    """The current summary: the last update written for every key."""
    updates = spark.read.parquet(f"{output}/updates")
    cols = ["n_offers", "n_priced", "min_price", "sum_price"]
    latest = updates.groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_s"))
    return _summary(latest.select(*KEY, *[F.col(f"_s.{c}").alias(c) for c in cols]))


def run_route_prices(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Process every file landed so far (resuming from the checkpoint) and read the summary."""
    query = start_route_prices(snapshot_stream(spark, landing, files_per_batch), output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_route_prices(spark, output)
