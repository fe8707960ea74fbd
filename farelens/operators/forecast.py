"""Forecast of the fare that the next search for a route and flight date will find.

A fare is modelled as the product of the route's level and the effect of the days left before departure.
The earlier fares of the same flight date, freed from that effect, move the level up or down by as much as
a linear regression finds useful.  Everything is learned from searches before a given time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.search_fares import SERIES

ROUTE = ["origin", "destination"]
#: Days before departure at which a new stretch of equal effect begins; fares change fastest near departure.
LEAD_STARTS = [0, 1, 2, 3, 4, 5, 6, 7, 9, 11, 14, 17, 21, 28, 42, 60, 90]
FEATURES = ["level", "lead_effect", "last_move", "mean_move"]


def _with_levels(searches: DataFrame, learn_before: dt.datetime) -> DataFrame:
    """``searches`` with the effect of their lead time and the level of their route, both learned early."""
    past = searches.where(F.col("searched_at") < F.lit(learn_before).cast("timestamp_ntz"))
    mean = past.groupBy(*ROUTE).agg(F.avg("log_fare").alias("raw_level"))
    effects = past.join(mean, ROUTE).groupBy("lead").agg(F.avg(F.col("log_fare") - F.col("raw_level")).alias("lead_effect"))
    effects = F.broadcast(effects)  # a row per stretch of days
    levels = past.join(effects, "lead").groupBy(*ROUTE).agg(F.avg(F.col("log_fare") - F.col("lead_effect")).alias("route_level"))
    return searches.join(effects, "lead", "left").join(levels, ROUTE, "left").fillna(0.0, ["lead_effect"])


def forecast_fares(searches: DataFrame, score_from: dt.datetime) -> DataFrame:
    """One row per search from ``score_from`` on that has an earlier one in its series, with the forecast of its fare.

    ``searches`` are rows of :func:`~farelens.operators.search_fares.search_fares`; those without a fare, time
    or flight date are left out.  Searches of one route and flight date form a series, ordered by time, then path.
    A route without searches before ``score_from`` takes its level from the series alone, and without any
    such search the forecast is the unchanged fare.

    Returns ``source_path``, ``fare``, ``previous_fare`` and ``predicted_fare``.
    """
    known = searches.dropna(subset=["fare", "searched_at", *SERIES]).withColumns({
        "log_fare": F.log1p("fare"),
        "lead": sum((F.datediff("flight_date", F.to_date("searched_at")) >= start).cast("int") for start in LEAD_STARTS)})
    in_order = Window.partitionBy(*SERIES).orderBy("searched_at", "source_path")
    freed = F.col("log_fare") - F.col("lead_effect")
    rows = _with_levels(known, score_from).withColumns({
        "previous_fare": F.lag("fare").over(in_order), "last": F.lag(freed).over(in_order),
        "mean": F.avg(freed).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        "earlier": F.least(F.row_number().over(in_order) - 1, F.lit(8))}).where("previous_fare is not null")
    # the more earlier fares there are, the more their distance from the route's level says
    trust = F.col("earlier") / (F.col("earlier") + 1)
    rows = rows.withColumn("level", F.coalesce("route_level", "mean")).withColumns({
        "last_move": trust * (F.col("last") - F.col("level")), "mean_move": trust * (F.col("mean") - F.col("level"))})
    early = F.col("searched_at") < F.lit(score_from).cast("timestamp_ntz")
    result = ["source_path", "fare", "previous_fare"]
    train, scored = rows.where(early), rows.where(~early)
    if train.isEmpty():
        return scored.select(*result, F.col("previous_fare").alias("predicted_fare"))
    regression = LinearRegression(labelCol="log_fare", featuresCol="features", regParam=1e-4)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(train)
    return model.transform(scored).select(*result, F.expm1("prediction").alias("predicted_fare"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the unchanged fare, in one row."""
    return forecasts.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("predicted_fare") - F.col("fare"))).alias("forecast_error"),
                         F.avg(F.abs(F.col("previous_fare") - F.col("fare"))).alias("unchanged_fare_error"))
