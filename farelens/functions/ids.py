"""The stable schedule id of an offer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a missing id component.
MISSING_COMPONENT = "N/A"
ID_SEPARATOR = "_"
# Hex digits of the MD5 digest kept in the id: 15 digits, 60 bits, always positive.
ID_HEX_DIGITS = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or_missing(*parts: Column) -> list[Column]:
    return [F.coalesce(p, F.lit(MISSING_COMPONENT)) for p in parts]


def search_text(search_date, flight_date, origin, destination) -> Column:
    """The part of the id's text that all offers of one search share."""
    days = [F.date_format(_col(day), "yyyy-MM-dd") for day in (search_date, flight_date)]
    return F.concat_ws(ID_SEPARATOR, *_or_missing(*days, _col(origin), _col(destination)))


def schedule_id(search, departure_time, arrival_time) -> Column:
    """The id of a schedule, from its :func:`search_text` and both clocks."""
    key = F.concat_ws(ID_SEPARATOR, _col(search), *_or_missing(_col(departure_time), _col(arrival_time)))
    return F.conv(F.substring(F.md5(key), 1, ID_HEX_DIGITS), 16, 10).cast("bigint")


def flight_id(search_date, flight_date, origin, destination, departure_time, arrival_time) -> Column:
    """Id shared by every fare of one schedule seen in one search day.

    Components: search day and flight date as ``yyyy-MM-dd``, origin,
    destination and both clocks, joined by ``_`` with NULL written ``N/A``.
    The id is the first 15 hex digits of the MD5 digest of that UTF-8 text,
    read as a non-negative integer.  Price, airline and fare class are not part
    of it, so several fares of one schedule share the id.
    """
    return schedule_id(search_text(search_date, flight_date, origin, destination), departure_time, arrival_time)
