"""When and what to book: cheapest lead time, fare class premiums, current best fares and price factors.

Offers are first reduced by partially aggregated ``groupBy`` steps, so a busy
route reaches every later step as a few summary rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import calendar
from farelens.operators import routes

ROUTE = ["origin", "destination"]

CHEAPEST_LEAD_TIME_SQL = """
WITH priced AS (
  SELECT origin, destination, CAST(floor(days_until_flight / 7.0) AS INTEGER) AS lead_weeks, price
  FROM offer_history WHERE price IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
), buckets AS (
  SELECT origin, destination, lead_weeks, count(*) AS n, avg(price) AS mean_price
  FROM priced WHERE lead_weeks IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT origin, destination, avg(price) AS route_mean_price FROM priced GROUP BY ALL
)
SELECT origin, destination, lead_weeks, n, mean_price, route_mean_price, route_mean_price - mean_price AS saving
FROM buckets JOIN totals USING (origin, destination)
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY mean_price, lead_weeks) = 1
"""

FARE_CLASS_PREMIUM_SQL = """
WITH complete AS (
  SELECT origin, destination, airlines, fare_class, price FROM offer_history
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND airlines IS NOT NULL AND fare_class IS NOT NULL
    AND price IS NOT NULL
), cheapest AS (
  SELECT origin, destination, min(class_mean) AS cheapest_class_price
  FROM (SELECT origin, destination, fare_class, avg(price) AS class_mean FROM complete GROUP BY ALL)
  GROUP BY ALL
)
SELECT origin, destination, airlines, fare_class, count(*) AS n, avg(price) AS mean_price, cheapest_class_price,
       avg(price) / nullif(cheapest_class_price, 0) AS premium
FROM complete JOIN cheapest USING (origin, destination)
GROUP BY origin, destination, airlines, fare_class, cheapest_class_price
"""


def lead_weeks(days="days_until_flight"):
    """Whole weeks before departure, rounded down."""
    return F.floor(F.col(days) / 7).cast("int")


def cheapest_lead_time(offers: DataFrame) -> DataFrame:
    """Per route, the week before departure with the lowest mean price and its saving against the route mean.

    Offers without a price or a route are left out.  Those without a lead time
    count for the route mean only.  Ties go to the week nearest departure.
    """
    priced = offers.where(F.col("price").isNotNull() & F.col("origin").isNotNull() & F.col("destination").isNotNull())
    weeks = priced.groupBy(*ROUTE, lead_weeks().alias("lead_weeks")).agg(
        F.count("price").alias("n"), F.sum("price").alias("total"))
    bucket = F.struct((F.col("total") / F.col("n")).alias("mean_price"), "lead_weeks", "n")
    best = weeks.groupBy(*ROUTE).agg(
        F.min(F.when(F.col("lead_weeks").isNotNull(), bucket)).alias("best"),
        (F.sum("total") / F.sum("n")).alias("route_mean_price")).where("best is not null")
    return best.select(*ROUTE, "best.lead_weeks", "best.n", "best.mean_price", "route_mean_price",
                       (F.col("route_mean_price") - F.col("best.mean_price")).alias("saving"))


def fare_class_premium(offers: DataFrame) -> DataFrame:
    """Mean price per route, airline and fare class relative to the route's cheapest class.

    Only offers with all four labels and a price count.  The cheapest class is
    taken over all airlines of the route, so a premium can be below 1.
    """
    labels = [*ROUTE, "airlines", "fare_class"]
    groups = offers.dropna(subset=[*labels, "price"]).groupBy(*labels).agg(
        F.count("price").alias("n"), F.sum("price").alias("total"))
    classes = groups.groupBy(*ROUTE, "fare_class").agg((F.sum("total") / F.sum("n")).alias("class_mean"))
    cheapest = classes.groupBy(*ROUTE).agg(F.min("class_mean").alias("cheapest_class_price"))
    mean = F.col("total") / F.col("n")
    premium = F.try_divide(mean, F.nullif(F.col("cheapest_class_price"), F.lit(0.0)))
    return groups.join(cheapest, ROUTE).select(*labels, "n", mean.alias("mean_price"), "cheapest_class_price",
                                               premium.alias("premium"))


def current_best_fares(offers: DataFrame) -> DataFrame:
    """The cheapest offer of the latest priced search for every route and flight date.

    ``offers`` are typed offers with their ``source_path``.  Those without a
    price, search time or flight date are left out.  Ties go to the smallest
    path, then to the first card.
    """
    key = [*ROUTE, "flight_date"]
    shown = ["airlines", "departure_time", "arrival_time", "duration", "is_direct", "fare_class"]
    age = F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz") - F.col("search_date_with_hour")
    order = F.struct(age.alias("age"), "price", "source_path", "offer_pos",
                     F.col("search_date_with_hour").alias("searched_at"), *shown)
    best = offers.dropna(subset=["price", "search_date_with_hour", "flight_date"]).groupBy(*key).agg(
        F.min(order).alias("best"))
    return best.select(*key, *[f"best.{c}" for c in ["searched_at", "price", *shown, "source_path", "offer_pos"]])


def price_factors(offers: DataFrame) -> DataFrame:
    """What each level of nine factors adds to an offer's price relative to its route, all else equal.

    A ridge regression with one indicator per level and a penalty of one: the
    effects of a factor sum to zero and a rare level stays near zero.  Offers
    without a relative price are left out; a missing value is a level of its
    own.  Only the levels and their effects reach the driver.
    """
    levels = {c: F.col(c).cast("string") for c in
              ["airlines", "fare_class", "checked_baggage", "is_direct", "day_of_week", "departure_period", "flight_type"]}
    levels |= {"season": calendar.season(F.month("flight_date")), "lead_weeks": lead_weeks().cast("string")}
    # a leading mark keeps a missing value apart from every text
    marked = [F.coalesce(F.concat(F.lit("="), value), F.lit("missing")).alias(name) for name, value in levels.items()]
    rows = routes.with_relative_price(offers).where("price_vs_route_avg is not null").select("price_vs_route_avg", *marked)
    counts = rows.select(F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).alias("mark"))
                                             for name in levels])).alias("l")).groupBy("l.factor", "l.mark").count()
    size = rows.agg(F.count("*").alias("n"), F.stddev_pop("price_vs_route_avg").alias("spread")).first()
    if not size["n"]:
        return _levels(counts.withColumn("effect", F.lit(0.0)))
    names = list(levels)
    indexed, encoded = [f"{n}_index" for n in names], [f"{n}_levels" for n in names]
    # Spark divides the penalty by the label's spread and the squares by the number of rows
    regression = LinearRegression(labelCol="price_vs_route_avg", regParam=size["spread"] / size["n"], standardization=False,
                                  tol=1e-10, maxIter=1000)
    fitted = Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=indexed),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"), regression]).fit(rows)
    marks = [(name, mark) for name, found in zip(names, fitted.stages[0].labelsArray) for mark in found]
    effects = [(*mark, float(effect)) for mark, effect in zip(marks, fitted.stages[-1].coefficients)]
    return _levels(counts.join(rows.sparkSession.createDataFrame(effects, "factor string, mark string, effect double"),
                               ["factor", "mark"]))


def _levels(marked: DataFrame) -> DataFrame:
    level = F.when(F.col("mark") != "missing", F.substring("mark", 2, 2**31 - 1))
    return marked.select("factor", level.alias("level"), F.col("count").alias("n"), "effect")
