"""Fare totals at every level of a few labels, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["airlines", "fare_class", "day_of_week", "checked_baggage"]

FARE_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(airlines) = 0 THEN 'airlines' END, CASE WHEN grouping(fare_class) = 0 THEN 'fare_class' END,
                 CASE WHEN grouping(day_of_week) = 0 THEN 'day_of_week' END,
                 CASE WHEN grouping(checked_baggage) = 0 THEN 'checked_baggage' END) AS grouped_by,
       airlines, fare_class, day_of_week, checked_baggage, count(*) AS n_offers, count(price) AS n_priced,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM offer_history GROUP BY CUBE (airlines, fare_class, day_of_week, checked_baggage)
HAVING count(*) > 0
"""


def fare_cube(offers: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Offers, priced offers and lowest, mean and highest price for every combination of values of every subset of ``labels``.

    ``grouped_by`` names the subset; labels outside it are NULL.  Within it, a missing value is a value like any
    other.  Offers are reduced to one row per combination of all labels first, so only those few rows are
    repeated for the subsets.
    """
    finest = offers.groupBy(*labels).agg(F.count("*").alias("n_offers"), F.count("price").alias("n_priced"), F.sum("price").alias("total"),
                                         F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    names = F.concat_ws(",", *[F.when(F.grouping(label) == 0, label) for label in labels])
    cube = finest.cube(*labels).agg(
        names.alias("grouped_by"), F.sum("n_offers").alias("n_offers"), F.sum("n_priced").alias("n_priced"), F.min("min_price").alias("min_price"),
        (F.sum("total") / F.nullif(F.sum("n_priced"), F.lit(0))).alias("mean_price"), F.max("max_price").alias("max_price"))
    return cube.select("grouped_by", *labels, "n_offers", "n_priced", "min_price", "mean_price", "max_price")
