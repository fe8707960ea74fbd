"""Small price summaries per destination and search day, which answer quartiles of any period.

A summary is a KLL sketch: a few kilobytes at most, whatever the number of prices.  Sketches of any days merge
into one of their period with the same bound on the error, so offers are read once, when their day is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import calendar, text

#: Size of a sketch; ranks are within 0.3% of the number of prices, at 99% confidence.
SKETCH_SIZE = 1024
QUARTILES = [0.25, 0.5, 0.75]
SUMMARIES = "destination string, n bigint, prices binary, search_day date"


def daily_sketches(snapshots: DataFrame) -> DataFrame:
    """One summary per destination and search day; offers without a price or a readable day are left out."""
    offers = snapshots.select("destination", F.to_date(calendar.search_timestamp("search_date")).alias("search_day"), F.explode("flights.price").alias("shown"))
    priced = offers.select("destination", "search_day", text.parse_price("shown").alias("price")).dropna(subset=["search_day", "price"])
    return priced.groupBy("destination", "search_day").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))


def store_days(snapshots: DataFrame, path: str) -> None:
    """Add the summaries of ``snapshots`` to the table at ``path``, in a folder per search day.

    ``snapshots`` must hold all searches of its days: a day that is stored already is replaced, and the other days
    are neither read nor written.
    """
    daily_sketches(snapshots).hint("rebalance", "search_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("search_day").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; a filter on ``search_day`` reads only the folders of its days."""
    return spark.read.schema(SUMMARIES).parquet(path)


def period_quartiles(summaries: DataFrame, *period) -> DataFrame:
    """Number of prices and their quartiles per destination and ``period``, from stored summaries alone.

    ``period`` are columns derived from ``search_day``; without any, the period is all of ``summaries``.  Each quartile
    is one of the prices.
    """
    merged = summaries.groupBy("destination", *period).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    values = F.kll_sketch_get_quantile_double("prices", F.array(*map(F.lit, QUARTILES)))
    return merged.withColumn("values", values).select(
        *[c for c in merged.columns if c != "prices"], *[F.get("values", k).alias(f"q{round(100 * q)}") for k, q in enumerate(QUARTILES)])


def month(day="search_day") -> F.Column:
    """First day of the month."""
    return F.trunc(day, "month").alias("month")
