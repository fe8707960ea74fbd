"""Looking up fares near a search: the last one known before it, and cheaper ones on nearby flight dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.search_fares import SERIES


def fare_known_at_search(searches: DataFrame, history: DataFrame) -> DataFrame:
    """Each search with the latest stored fare of its route and flight date from before it.

    An as-of join in one ordered pass.  Stored offers are first reduced to the lowest price per series and time.
    Searches and stored fares of a day are then put in order together, and each search takes the last fare before
    it.  The last fare of earlier days comes from a table with one row per series and day, so a long series is
    split by day.  A search at the time of a stored fare doesn't see it.

    ``searches`` are rows of :func:`~farelens.operators.search_fares.search_fares`.  Searches without a time,
    flight date or earlier fare keep their row, with NULL for what is not known.
    """
    known = history.dropna(subset=["price", "search_date_with_hour", *SERIES]).groupBy(
        *SERIES, F.col("search_date_with_hour").alias("searched_at")).agg(F.min("price").alias("known_fare"))
    events = searches.select(*SERIES, "searched_at", "source_path", "fare").unionByName(
        known.select(*SERIES, "searched_at", F.struct(F.col("searched_at").alias("known_at"), "known_fare").alias("known")), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("searched_at"))

    def last_before(column: str, within: list[str], *order) -> F.Column:
        before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(before)

    # at equal times, searches come before stored fares
    same_day = events.withColumn("same_day", last_before("known", [*SERIES, "day"], "searched_at", F.col("known").isNotNull()))
    days = events.where("day is not null").groupBy(*SERIES, "day").agg(F.max("known").alias("last"))
    days = days.withColumn("earlier", last_before("last", SERIES, "day")).select(*SERIES, "day", "earlier")
    found = same_day.where("source_path is not null").join(days, [*SERIES, "day"], "left")
    found = found.withColumn("known", F.coalesce("same_day", "earlier"))
    return found.select("source_path", "fare", "known.known_at", "known.known_fare", (F.col("fare") - F.col("known.known_fare")).alias("change"))


def flexible_date_fares(best_fares: DataFrame, days: int = 3) -> DataFrame:
    """Each flight date's best fare with the lowest one among flight dates at most ``days`` away.

    ``best_fares`` has one row per origin, destination and flight date, as ``current_best_fares`` returns.  Ties go
    to the nearest date, then to the earlier one.  The window holds one row per day at most.
    """
    day = F.unix_date("flight_date")
    near = Window.partitionBy("origin", "destination").orderBy(day).rangeBetween(-days, days)
    around = best_fares.select(*SERIES, "price", F.collect_list(F.struct("price", "flight_date")).over(near).alias("around"))
    best = F.array_min(F.transform("around", lambda other: F.struct(
        other["price"].alias("price"), F.abs(F.datediff(other["flight_date"], "flight_date")).alias("distance"), other["flight_date"].alias("flight_date"))))
    return around.withColumn("best", best).select(*SERIES, "price", F.col("best.flight_date").alias("best_flight_date"),
                                                  F.col("best.price").alias("best_price"), (F.col("price") - F.col("best.price")).alias("saving"))
