"""Quartiles from stored summaries lie within a hundredth of their rank, for any period."""

import os

from pyspark.sql import functions as F

from farelens.functions import calendar, text
from farelens.operators import price_sketches as sketches
from farelens.sources import tables


def assert_close(row, prices):
    assert row["n"] == len(prices)
    for q in (25, 50, 75):
        value, p = row[f"q{q}"], q / 100
        assert value in prices and (prices <= value).mean() >= p - 0.01 and (prices >= value).mean() >= 1 - p - 0.01


def test_months_and_other_periods(spark, data_root, tmp_path):
    snapshots = tables.snapshots(spark, os.path.join(data_root, "sf0.01"))
    day = F.to_date(calendar.search_timestamp("search_date"))
    path = str(tmp_path / "sketches")
    sketches.store_days(snapshots.where(day < "2025-02-01"), path)
    sketches.store_days(snapshots.where(day >= "2025-02-01"), path)  # adds days, leaves the others
    offers = snapshots.select("destination", day.alias("day"), F.explode("flights.price").alias("p")).select("destination", "day", text.parse_price("p").alias("p"))
    offers = offers.dropna().toPandas()
    stored = sketches.read_days(spark, path)
    monthly = sketches.period_quartiles(stored, sketches.month()).collect()
    groups = {key: group["p"].to_numpy() for key, group in offers.groupby(["destination", offers["day"].map(lambda d: d.replace(day=1))])}
    assert len(monthly) == len(groups) > 100
    for row in monthly:
        assert_close(row, groups[row["destination"], row["month"]])
    everything = stored.withColumn("destination", F.lit("all"))
    assert_close(sketches.period_quartiles(everything).first(), offers["p"].to_numpy())
    sketches.store_days(snapshots.where(day == "2025-02-03"), path)  # a repeated day changes nothing
    assert sketches.read_days(spark, path).agg(F.sum("n")).first()[0] == len(offers)
