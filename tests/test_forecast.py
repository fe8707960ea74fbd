"""Fare forecasts beat the unchanged fare and never look ahead."""

import datetime as dt
import os

from pyspark.sql import functions as F

from farelens.operators.forecast import forecast_errors, forecast_fares
from farelens.operators.search_fares import search_fares
from farelens.sources import tables

CUT = dt.datetime(2025, 3, 1)


def test_forecast_is_better_than_the_unchanged_fare(spark, data_root):
    searches = search_fares(tables.snapshots(spark, os.path.join(data_root, "sf0.01")))
    scored = forecast_fares(searches, CUT).cache()
    errors = forecast_errors(scored).first()
    assert errors["n"] > 200 and errors["forecast_error"] <= 0.8 * errors["unchanged_fare_error"]
    assert scored.where("predicted_fare is null").isEmpty()
    # other fares after a search leave its forecast as it was
    later = dt.datetime(2025, 4, 1)
    changed = searches.withColumn("fare", F.when(F.col("searched_at") < F.lit(later).cast("timestamp_ntz"), F.col("fare")).otherwise(F.col("fare") * 9))
    early = searches.where(F.col("searched_at") < F.lit(later).cast("timestamp_ntz")).select("source_path")
    before, after = ({r[0]: round(r[1], 6) for r in df.join(early, "source_path").select("source_path", "predicted_fare").collect()}
                     for df in (scored, forecast_fares(changed, CUT)))
    assert before == after and len(before) > 50


def test_without_past_searches_the_fare_stays(spark):
    day = dt.date(2025, 6, 1)
    rows = [(str(k), "BOD", "AAA", day, CUT + dt.timedelta(days=k), 100.0 + k) for k in range(3)] + [("x", "BOD", "BBB", day, CUT, None)]
    searches = spark.createDataFrame(rows, "source_path string, origin string, destination string, flight_date date, searched_at timestamp_ntz, fare double")
    assert sorted(map(tuple, forecast_fares(searches, CUT).collect())) == [("1", 101.0, 100.0, 100.0), ("2", 102.0, 101.0, 101.0)]
