"""Price analyses over stored offers: the numbers behind the pricing charts.

Every analysis is a partially aggregated ``groupBy``.  Distributions are first
reduced to a histogram of (group, price) with counts, so exact quantiles,
fences and kernel densities work on distinct prices rather than on every
offer, and a group holding a large share of all offers costs no more than its
number of distinct prices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators import routes

QUARTILES = [0.25, 0.5, 0.75]
Z_95 = 1.96
BOX_WHISKER = 1.5
DENSITY_POINTS = 100
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

CORRELATION_VARIABLES = ["price", "duration", "days_until_flight", "route_competition", "route_frequency",
                         "distance_km"]

BOOKING_CURVE_SQL = """
SELECT days_until_flight, airlines, avg(price) AS mean_price, count(price) AS n
FROM offer_history
WHERE days_until_flight IS NOT NULL AND airlines IS NOT NULL
GROUP BY days_until_flight, airlines
"""

PRICE_STATS_BY_AIRLINE_SQL = """
SELECT airlines, count(price) AS n,
       round(avg(price), 2) AS mean, round(stddev_samp(price), 2) AS std,
       round(min(price), 2) AS min,
       round(quantile_cont(price, 0.25), 2) AS q25, round(quantile_cont(price, 0.5), 2) AS q50,
       round(quantile_cont(price, 0.75), 2) AS q75, round(max(price), 2) AS max
FROM offer_history WHERE airlines IS NOT NULL GROUP BY airlines
"""

DURATION_PRICE_POINTS_SQL = """
SELECT duration, price, is_direct, count(*) AS n FROM offer_history
WHERE duration IS NOT NULL AND price IS NOT NULL AND is_direct IS NOT NULL
GROUP BY duration, price, is_direct
"""

LAYOVER_PRICE_POINTS_SQL = """
SELECT layover_duration, price, layover_airport, count(*) AS n FROM offer_history
WHERE layover_duration IS NOT NULL AND price IS NOT NULL AND layover_airport IS NOT NULL
GROUP BY layover_duration, price, layover_airport
"""

MEAN_PRICE_BY_SQL = """
WITH long AS (
  SELECT 'day_of_week' AS dimension, dayname(flight_date) AS grp, price FROM offer_history
  UNION ALL SELECT 'checked_baggage', checked_baggage, price FROM offer_history
  UNION ALL SELECT 'airlines', airlines, price FROM offer_history
)
SELECT dimension, grp, count(price) AS n, avg(price) AS mean,
       CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS std,
       CASE WHEN count(price) >= 2 THEN avg(price) - 1.96 * stddev_samp(price) / sqrt(count(price)) END AS ci_low,
       CASE WHEN count(price) >= 2 THEN avg(price) + 1.96 * stddev_samp(price) / sqrt(count(price)) END AS ci_high
FROM long WHERE grp IS NOT NULL GROUP BY dimension, grp
"""

WEEKDAY_REPORT_SQL = """
SELECT CAST(isodow(flight_date) AS INTEGER) AS weekday_ordinal, dayname(flight_date) AS day_of_week,
       count(price) AS n, avg(price) AS mean_price
FROM offer_history WHERE flight_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
"""

PRICE_BOX_STATS_SQL = """
WITH long AS (
  SELECT 'airlines' AS dimension, airlines AS grp, price FROM offer_history
  UNION ALL SELECT 'checked_baggage', checked_baggage, price FROM offer_history
  UNION ALL SELECT 'is_direct', CASE WHEN is_direct THEN 'true' WHEN NOT is_direct THEN 'false' END, price FROM offer_history
  UNION ALL SELECT 'flight_month', CAST(month(flight_date) AS VARCHAR), price FROM offer_history
), kept AS (SELECT * FROM long WHERE grp IS NOT NULL AND price IS NOT NULL),
q AS (
  SELECT dimension, grp, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM kept GROUP BY dimension, grp
)
SELECT q.dimension, q.grp, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN k.price >= q.q1 - 1.5 * (q.q3 - q.q1) THEN k.price END) AS whisker_low,
       max(CASE WHEN k.price <= q.q3 + 1.5 * (q.q3 - q.q1) THEN k.price END) AS whisker_high,
       count(CASE WHEN k.price < q.q1 - 1.5 * (q.q3 - q.q1) OR k.price > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS n_outliers
FROM kept k JOIN q USING (dimension, grp)
GROUP BY q.dimension, q.grp, q.n, q.q1, q.median, q.q3
"""

PRICE_DENSITY_SQL = """
WITH long AS (
  SELECT 'departure_hour' AS dimension,
         CASE WHEN TRY_CAST(regexp_extract(departure_time, '^([0-9]+):', 1) AS INTEGER) BETWEEN 0 AND 23
              THEN CAST(TRY_CAST(regexp_extract(departure_time, '^([0-9]+):', 1) AS INTEGER) AS VARCHAR) END AS grp,
         price FROM offer_history
  UNION ALL SELECT 'fare_class', fare_class, price FROM offer_history
), kept AS (SELECT * FROM long WHERE grp IS NOT NULL AND price IS NOT NULL),
g AS (
  SELECT dimension, grp, count(*) AS n, stddev_samp(price) AS s, min(price) AS lo, max(price) AS hi
  FROM kept GROUP BY dimension, grp HAVING count(*) >= 2 AND stddev_samp(price) > 0
), grid AS (
  SELECT dimension, grp, n, k, s * power(n, -0.2) AS h,
         lo - 2 * s * power(n, -0.2) + k * (hi - lo + 4 * s * power(n, -0.2)) / 99 AS x
  FROM g, range(100) t(k)
)
SELECT grid.dimension, grid.grp, CAST(grid.k AS INTEGER) AS k, grid.x AS price,
       sum(exp(-(grid.x - kept.price) * (grid.x - kept.price) / (2 * grid.h * grid.h)))
         / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN kept USING (dimension, grp)
GROUP BY grid.dimension, grid.grp, grid.k, grid.x, grid.n, grid.h
"""

CORRELATION_MATRIX_SQL = """
WITH rs AS (
  SELECT origin, destination, count(*) AS route_frequency, count(DISTINCT airlines) AS route_competition
  FROM offer_history WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
), t AS (
  SELECT o.price, CAST(o.duration AS DOUBLE) AS duration, CAST(o.days_until_flight AS DOUBLE) AS days_until_flight,
         CAST(rs.route_competition AS DOUBLE) AS route_competition,
         CAST(rs.route_frequency AS DOUBLE) AS route_frequency, o.distance_km
  FROM offer_history o LEFT JOIN rs ON o.origin = rs.origin AND o.destination = rs.destination
), long AS (
  {pairs}
)
SELECT var_a, var_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(a) > 0 AND var_samp(b) > 0 THEN corr(a, b) END AS r
FROM long WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY var_a, var_b
"""


def correlation_matrix_sql() -> str:
    """The DuckDB form of the correlation matrix, one branch per variable pair."""
    branches = []
    for i, a in enumerate(CORRELATION_VARIABLES):
        for b in CORRELATION_VARIABLES[: i + 1]:
            branches.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b, {a} AS a, {b} AS b FROM t")
    # pairs with no complete row still appear, with n = 0
    body = CORRELATION_MATRIX_SQL.format(pairs="\n  UNION ALL ".join(branches))
    keys = " UNION ALL ".join(f"SELECT '{a}' AS var_a, '{b}' AS var_b"
                              for i, a in enumerate(CORRELATION_VARIABLES) for b in CORRELATION_VARIABLES[: i + 1])
    return (f"WITH res AS ({body}), keys AS ({keys}) SELECT keys.var_a, keys.var_b, coalesce(res.n, 0) AS n, res.r "
            "FROM keys LEFT JOIN res USING (var_a, var_b)")


def _long(offers: DataFrame, dims: dict[str, Column], value: str = "price") -> DataFrame:
    """Stack several grouping dimensions into (dimension, grp, value) rows."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("grp"))
                      for name, expr in dims.items()])
    return offers.select(F.col(value), F.inline(pairs)).where(F.col("grp").isNotNull())


def _boolean_text(c: str) -> Column:
    return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))


def price_stats_by_airline(offers: DataFrame) -> DataFrame:
    """count, mean, sample std, min, linear quartiles and max per main airline."""
    stats = offers.where(F.col("airlines").isNotNull()).groupBy("airlines").agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"), F.percentile("price", F.array(*[F.lit(q) for q in QUARTILES])).alias("_q"),
        F.max("price").alias("max"))
    r = lambda c: F.round(c, 2)
    return stats.select("airlines", "n", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
                        r(F.col("min")).alias("min"), r(F.col("_q")[0]).alias("q25"), r(F.col("_q")[1]).alias("q50"),
                        r(F.col("_q")[2]).alias("q75"), r(F.col("max")).alias("max"))


def booking_curve(offers: DataFrame) -> DataFrame:
    """Mean price per (days until flight, main airline)."""
    return (offers.where(F.col("days_until_flight").isNotNull() & F.col("airlines").isNotNull())
            .groupBy("days_until_flight", "airlines")
            .agg(F.avg("price").alias("mean_price"), F.count("price").alias("n")))


def price_box_stats(offers: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of price per dimension value.

    Dimensions: main airline, checked baggage, direct or not, flight month.
    Quartiles are exact and linear; the fences are 1.5 IQR beyond them.
    """
    dims = {"airlines": F.col("airlines"), "checked_baggage": F.col("checked_baggage"),
            "is_direct": _boolean_text("is_direct"), "flight_month": F.month("flight_date")}
    long = _long(offers.where(F.col("price").isNotNull()), dims)
    hist = long.groupBy("dimension", "grp", "price").agg(F.count(F.lit(1)).alias("_c"))
    quart = hist.groupBy("dimension", "grp").agg(
        F.sum("_c").alias("n"),
        F.percentile("price", F.array(*[F.lit(q) for q in QUARTILES]), F.col("_c")).alias("_q"))
    quart = quart.select(F.col("dimension").alias("_dim"), F.col("grp").alias("_grp"), "n",
                         F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - BOX_WHISKER * iqr, F.col("q3") + BOX_WHISKER * iqr
    joined = hist.join(quart, (hist["dimension"] == quart["_dim"]) & (hist["grp"] == quart["_grp"]))
    return joined.groupBy("dimension", "grp", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("price") >= low_fence, F.col("price"))).alias("whisker_low"),
        F.max(F.when(F.col("price") <= high_fence, F.col("price"))).alias("whisker_high"),
        F.sum(F.when((F.col("price") < low_fence) | (F.col("price") > high_fence), F.col("_c"))
              .otherwise(F.lit(0))).alias("n_outliers"),
    )


def departure_hour_of_clock(c: str = "departure_time") -> Column:
    """Integer before ``:`` of a stored clock when it is an hour 0-23."""
    h = F.nullif(F.regexp_extract(F.col(c), "^([0-9]+):", 1), F.lit("")).try_cast("int")
    return F.when((h >= 0) & (h <= 23), h)


def price_density(offers: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of price by departure hour and by fare class.

    Bandwidth h = s * n^(-1/5) (Scott's rule); ``points`` evenly spaced points
    from min - 2h to max + 2h.  Groups with fewer than two prices or no spread
    give no curve.  The density sum runs over the (group, price) histogram,
    each distinct price weighted by its count.
    """
    dims = {"departure_hour": departure_hour_of_clock(), "fare_class": F.col("fare_class")}
    long = _long(offers.where(F.col("price").isNotNull()), dims)
    stats = long.groupBy("dimension", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("price").alias("s"),
        F.min("price").alias("lo"), F.max("price").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    grid = stats.select(F.col("dimension").alias("_dim"), F.col("grp").alias("_grp"), "n", h.alias("h"),
                        "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    grid = grid.withColumn("x", F.col("lo") - 2 * F.col("h")
                           + F.col("k") * (F.col("hi") - F.col("lo") + 4 * F.col("h")) / (points - 1))
    hist = long.groupBy("dimension", "grp", "price").agg(F.count(F.lit(1)).alias("_c"))
    joined = grid.join(hist, (grid["_dim"] == hist["dimension"]) & (grid["_grp"] == hist["grp"]))
    kernel = F.col("_c") * F.exp(-F.pow(F.col("x") - F.col("price"), 2) / (2 * F.col("h") * F.col("h")))
    dens = joined.groupBy("_dim", "_grp", "k", "x", "n", "h").agg(F.sum(kernel).alias("_sum"))
    return dens.select(F.col("_dim").alias("dimension"), F.col("_grp").alias("grp"), F.col("k").cast("int").alias("k"),
                       F.col("x").alias("price"),
                       (F.col("_sum") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def mean_price_by(offers: DataFrame) -> DataFrame:
    """Mean price with a 95% normal interval by weekday, checked baggage, airline."""
    dims = {"day_of_week": F.date_format("flight_date", "EEEE"), "checked_baggage": F.col("checked_baggage"),
            "airlines": F.col("airlines")}
    g = _long(offers, dims).groupBy("dimension", "grp").agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("_s"))
    enough = F.col("n") >= 2
    half = Z_95 * F.col("_s") / F.sqrt(F.col("n"))
    return g.select("dimension", "grp", "n", "mean", F.when(enough, F.col("_s")).alias("std"),
                    F.when(enough, F.col("mean") - half).alias("ci_low"),
                    F.when(enough, F.col("mean") + half).alias("ci_high"))


def weekday_report(offers: DataFrame) -> DataFrame:
    """Mean price per flight weekday, Monday first."""
    g = (offers.where(F.col("flight_date").isNotNull())
         .groupBy((F.weekday("flight_date") + 1).alias("weekday_ordinal"))
         .agg(F.count("price").alias("n"), F.avg("price").alias("mean_price")))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return g.select(F.col("weekday_ordinal").cast("int").alias("weekday_ordinal"),
                    F.get(names, F.col("weekday_ordinal") - 1).alias("day_of_week"), "n", "mean_price"
                    ).orderBy("weekday_ordinal")


def duration_price_points(offers: DataFrame) -> DataFrame:
    return (offers.where(F.col("duration").isNotNull() & F.col("price").isNotNull() & F.col("is_direct").isNotNull())
            .groupBy("duration", "price", "is_direct").agg(F.count(F.lit(1)).alias("n")))


def layover_price_points(offers: DataFrame) -> DataFrame:
    return (offers.where(F.col("layover_duration").isNotNull() & F.col("price").isNotNull()
                         & F.col("layover_airport").isNotNull())
            .groupBy("layover_duration", "price", "layover_airport").agg(F.count(F.lit(1)).alias("n")))


def correlation_matrix(offers: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson r over price, duration, lead time, route values, distance.

    Each row is stacked into one (pair, a, b) row per variable pair, and one
    grouped aggregation computes per pair the count of complete rows and the
    co-moments ``regr_sxx``, ``regr_syy`` and ``regr_sxy``.  The pairs are few,
    so the partial aggregates are combined in memory before the shuffle, and
    the generated code stays small whatever the number of variables.  r is
    NULL when fewer than two rows or either variable has no spread; a pair
    without complete rows still appears, with n = 0.
    """
    stats = routes.route_stats(offers).select(
        F.col("origin").alias("_o"), F.col("destination").alias("_d"), "route_competition", "route_frequency")
    cond = (offers["origin"] == stats["_o"]) & (offers["destination"] == stats["_d"])
    t = offers.join(stats, cond, "left").select(
        *[F.col(v).cast("double").alias(v) for v in CORRELATION_VARIABLES])
    pairs = [(a, b) for i, a in enumerate(CORRELATION_VARIABLES) for b in CORRELATION_VARIABLES[: i + 1]]
    stacked = F.array(*[F.struct(F.lit(k).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
                        for k, (a, b) in enumerate(pairs)])
    long = t.select(F.inline(stacked)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    per_pair = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("a", "b").alias("xx"), F.regr_syy("a", "b").alias("yy"),
        F.regr_sxy("a", "b").alias("xy"))
    names = t.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, var_a string, var_b string")
    joined = names.join(F.broadcast(per_pair), "pair", "left")
    n, xx, yy, xy = (F.col(c) for c in ("n", "xx", "yy", "xy"))
    r = F.when((n >= 2) & (xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))
    return joined.select("var_a", "var_b", F.coalesce(n, F.lit(0)).cast("bigint").alias("n"), r.alias("r"))
