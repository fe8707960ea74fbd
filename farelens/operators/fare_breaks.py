"""Days on which the price level of a route shifted.

Offers are first averaged per route and search day.  Each route's days, one number each, are then cut into
stretches so that the squared distances from the stretches' means plus a price per cut are lowest.  The price
per cut grows with the route's ups and downs from day to day, so these alone give no cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import calendar, text

ROUTE = ["origin", "destination"]
BREAKS = "origin string, destination string, break_day date, level_before double, level_after double, change double"
#: Totals this close count as equal.
TOLERANCE = 1e-6


def cut_places(levels: np.ndarray) -> list[int]:
    """Where to cut ``levels`` for the lowest total; the fewest cuts on ties, then the earliest ones.

    Takes time in proportion to the square of the number of days for each cut.
    """
    n = len(levels)
    if n < 2:
        return []
    price = np.mean(np.diff(levels) ** 2) * np.log(n)
    centred = levels - levels.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        """Squared distances from their mean of the days from ``start`` up to each of ``ends``."""
        return np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)

    # rest[i]: the lowest total of the days from i on, with any number of cuts
    rest = np.append(np.zeros(n), -price)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        rest[start] = (spread(start, ends) + price + rest[ends]).min()
    lowest = rest[0]

    # exact[k][i]: the same with exactly k cuts
    exact = [np.append([spread(start, np.array([n]))[0] for start in range(n)], np.inf)]
    while exact[-1][0] > lowest + TOLERANCE:
        fewer, more = exact[-1], np.full(n + 1, np.inf)
        for start in range(n - 1):
            ends = np.arange(start + 1, n)
            more[start] = (spread(start, ends) + price + fewer[ends]).min()
        exact.append(more)
    cuts, start, spent = [], 0, 0.0
    for fewer in exact[-2::-1]:
        ends = np.arange(start + 1, n)
        totals = spent + spread(start, ends) + price + fewer[ends]
        end = int(ends[np.argmax(totals <= max(lowest + TOLERANCE, totals.min()))])
        spent += spread(start, np.array([end]))[0] + price
        cuts.append(end)
        start = end
    return cuts


def daily_levels(snapshots: DataFrame) -> DataFrame:
    """Mean price of all offers seen per route and search day; days without a price are absent."""
    prices = F.filter(F.transform("flights", lambda card: text.parse_price(card["price"])), lambda price: price.isNotNull())
    seen = snapshots.select(*ROUTE, F.to_date(calendar.search_timestamp("search_date")).alias("day"), prices.alias("prices"))
    seen = seen.select(*ROUTE, "day", F.size("prices").alias("n"), F.aggregate("prices", F.lit(0.0), lambda total, price: total + price).alias("total"))
    return seen.where("n > 0 and day is not null").groupBy(*ROUTE, "day").agg((F.sum("total") / F.sum("n")).alias("level"))


def fare_breaks(levels: DataFrame) -> DataFrame:
    """One row per shift of a route's level, with the levels before and after it.

    ``levels`` has one row per route and day (``origin``, ``destination``, ``day``, ``level``).  One route's days
    are handled together; their number doesn't depend on the number of offers.
    """
    def find(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        cuts = cut_places(days["level"].to_numpy())
        means = [part.mean() for part in np.split(days["level"].to_numpy(), cuts)]
        found = days.loc[cuts, [*ROUTE, "day"]].rename(columns={"day": "break_day"})
        return found.assign(level_before=means[:-1], level_after=means[1:], change=None)

    change = F.try_divide("level_after", "level_before") - 1
    return levels.groupBy(*ROUTE).applyInPandas(find, BREAKS).withColumn("change", change)
