"""The collection work list: which searches to run next.

The grid of (destination, flight date) requests is built by exploding a date
sequence on each catalog row, so no join is needed.  Finished searches are
found by probing the snapshots with the grid keys (a semi join against the
small grid) and reducing them to distinct keys before the anti join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_DAYS = 30
URL_TEMPLATE = "{host}/flights/{origin}-{destination}/{date}?sort=bestflight_a"
DEFAULT_HOST = "https://fares.example.test"

SEARCH_GRID_SQL = """
SELECT 'BOD' AS origin, destination, CAST(d AS DATE) AS flight_date
FROM destinations, range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""

PENDING_SEARCHES_SQL = """
WITH grid AS (
  SELECT 'BOD' AS origin, destination, CAST(d AS DATE) AS flight_date
  FROM destinations, range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT g.* FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.destination = g.destination
                  AND s.flight_date = strftime(g.flight_date, '%Y-%m-%d'))
"""


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def search_grid(destinations: DataFrame, start, end=None, num_days: int | None = None,
                origin: str = "BOD") -> DataFrame:
    """Every catalog destination for every flight date from ``start``.

    ``end`` is inclusive; without it, ``num_days`` dates (default 30).  A start
    after the end gives no rows.
    """
    first = _as_date(start)
    if end is None:
        n = DEFAULT_NUM_DAYS if num_days is None else num_days
        last = first + dt.timedelta(days=n - 1)
    else:
        last = _as_date(end)
    if last < first:
        dates = F.array().cast("array<date>")
    else:
        dates = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    return destinations.select(F.lit(origin).alias("origin"), "destination",
                               F.explode(dates).alias("flight_date"))


def search_urls(grid: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Add the search URL of every request."""
    url = F.format_string(URL_TEMPLATE.format(host=host.replace("%", "%%"), origin="%s", destination="%s", date="%s"),
                          F.col("origin"), F.col("destination"), F.date_format("flight_date", "yyyy-MM-dd"))
    return grid.withColumn("url", url)


def pending_searches(grid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Grid requests for which no snapshot has that destination and date text."""
    keys = grid.select(F.col("destination").alias("_dest"),
                       F.date_format("flight_date", "yyyy-MM-dd").alias("_day")).distinct()
    done = (snapshots.select(F.col("destination").alias("_dest"), F.col("flight_date").alias("_day"))
            .join(keys, ["_dest", "_day"], "left_semi").distinct())
    cond = (grid["destination"] == done["_dest"]) & (F.date_format(grid["flight_date"], "yyyy-MM-dd") == done["_day"])
    return grid.join(done, cond, "left_anti")
