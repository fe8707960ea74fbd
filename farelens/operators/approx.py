"""Bounded-memory sketches: approximate price quantiles and distinct schedules.

Both are ordinary aggregates with map-side partial aggregation, so their
memory per group is fixed by the sketch size and not by the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import text

# Rank error of the quantile sketch is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Registers of the distinct-count sketch: 2^14, a relative error near 0.8%.
HLL_LG_K = 14


def approx_price_quantiles(flat_offers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price quartiles per destination as stored."""
    priced = flat_offers.select("destination", text.parse_price("price").alias("price")).where(
        F.col("price").isNotNull())
    g = priced.groupBy("destination").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("destination", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def approx_distinct_flights(curated: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct schedule ids per destination, with the exact row count.

    An HLL sketch keeps exact coupon lists while a group is small, so small
    groups are counted exactly, and switches to a fixed-size register array
    for large ones.
    """
    g = curated.groupBy("destination").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("flight_id", lg_k)).alias("approx_flights"))
    return g.select("destination", "n_rows", F.col("approx_flights").cast("bigint").alias("approx_flights"))
