"""How one schedule's fare moves from one search day to the next.

A schedule is one flight seen across searches: route, flight date, both
clocks and the main carrier (the stored schedule id also carries the search
day, so it cannot follow a flight across searches).  Each search day of a
schedule gives one row with its cheapest price and offer count; a window over
the schedule's search days then reads the previous day's price.

The offers are first reduced to one row per (schedule, search day) by a
partially aggregated ``groupBy``, so a window group holds at most one row per
search day of a flight, never one per offer, whatever share of all offers a
route or a flight holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEDULE = ["origin", "destination", "flight_date", "departure_time", "arrival_time", "airlines"]

SCHEDULE_PRICE_MOVES_SQL = """
WITH daily AS (
  SELECT origin, destination, flight_date, departure_time, arrival_time, airlines, search_date,
         min(price) AS min_price, count(*) AS n_offers
  FROM offer_history
  WHERE price IS NOT NULL AND search_date IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
    AND flight_date IS NOT NULL AND departure_time IS NOT NULL AND arrival_time IS NOT NULL AND airlines IS NOT NULL
  GROUP BY ALL
)
SELECT origin, destination, flight_date, departure_time, arrival_time, airlines, search_date,
       CAST(flight_date - search_date AS INTEGER) AS days_until_flight, min_price, n_offers,
       lag(search_date) OVER w AS previous_search_date,
       min_price - lag(min_price) OVER w AS price_change,
       CASE WHEN lag(min_price) OVER w > 0
            THEN round((min_price - lag(min_price) OVER w) / lag(min_price) OVER w * 100, 4) END AS price_change_pct
FROM daily
WINDOW w AS (PARTITION BY origin, destination, flight_date, departure_time, arrival_time, airlines ORDER BY search_date)
"""


def schedule_price_moves(offers: DataFrame) -> DataFrame:
    """Per schedule and search day: cheapest price, offers, and the change since the previous search day.

    Offers without a price, a search day or any schedule field are left out.
    The first search day of a schedule has no previous day, so its change is
    NULL; the percentage is NULL when the previous price is not positive.
    """
    complete = F.col("price").isNotNull() & F.col("search_date").isNotNull()
    for c in SCHEDULE:
        complete = complete & F.col(c).isNotNull()
    daily = (offers.where(complete).groupBy(*SCHEDULE, "search_date")
             .agg(F.min("price").alias("min_price"), F.count(F.lit(1)).alias("n_offers")))
    by_day = Window.partitionBy(*SCHEDULE).orderBy("search_date")
    previous = F.lag("min_price").over(by_day)
    change = F.col("min_price") - previous
    return daily.select(
        *SCHEDULE, "search_date",
        F.datediff("flight_date", "search_date").alias("days_until_flight"), "min_price", "n_offers",
        F.lag("search_date").over(by_day).alias("previous_search_date"),
        change.alias("price_change"),
        F.when(previous > 0, F.round(change / previous * 100, 4)).alias("price_change_pct"))
