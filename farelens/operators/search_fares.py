"""Searches and their fares: each saved search document is one look at the cheapest price of a flight date.

The fare of a search is the lowest price among its offer cards.  It is found within the card list, so no
card becomes a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import calendar, text

SERIES = ["origin", "destination", "flight_date"]


def lowest_price(cards="flights") -> Column:
    """The lowest readable price of a list of offer cards, NULL if there is none."""
    return F.array_min(F.transform(cards, lambda card: text.parse_price(card["price"])))


def search_fares(snapshots: DataFrame, *keep: str) -> DataFrame:
    """One row per search with its route, flight date, time and fare; the columns ``keep`` are passed through.

    Routes keep their text as stored.  A time or date that can't be read is NULL, as is the fare of a search
    without a readable price.
    """
    return snapshots.select("source_path", *keep, "origin", "destination", calendar.strict_date("flight_date").alias("flight_date"),
                            calendar.search_timestamp("search_date").alias("searched_at"), lowest_price().alias("fare"))
