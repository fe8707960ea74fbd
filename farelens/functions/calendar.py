"""Dates, clocks and the calendar labels derived from them.

All times are naive local times: departure is local to the origin, arrival
local to the destination, so no duration is ever derived from two stamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEARCH_STAMP_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DEPARTURE_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
ARRIVAL_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](\+[0-9]+)?\z"

# The longest interval in whole days; added to any date, it passes the last timestamp.
MAX_INTERVAL_DAYS = 106_751_990

# Trip length classes: upper bound in minutes (inclusive) and label.
FLIGHT_TYPES = [(90, "très_court"), (180, "court"), (360, "moyen"), (720, "long")]
LONGEST_FLIGHT_TYPE = "très_long"

# Departure periods: [start hour, end hour) and label; other hours are night.
DEPARTURE_PERIODS = [(5, 12, "morning"), (12, 17, "afternoon"), (17, 22, "evening")]
NIGHT = "night"

# Seasons by month of the flight.
SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}

WEEKEND_DAYS = ["Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_timestamp(raw) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone, else NULL."""
    raw = _col(raw)
    return F.when(raw.rlike(SEARCH_STAMP_FORMAT), raw.try_cast("timestamp_ntz"))


def strict_date(raw) -> Column:
    """``yyyy-MM-dd`` text as a date when it is a real day, else NULL."""
    raw = _col(raw)
    return F.when(raw.rlike(DATE_FORMAT), raw.try_cast("date"))


def departure_hour(clock) -> Column:
    """Hour of a valid ``H:MM``/``HH:MM`` departure clock, else NULL."""
    return F.regexp_extract(_col(clock), DEPARTURE_CLOCK, 1).try_cast("int")


def _at(day: Column, clock: Column) -> Column:
    return F.concat(day.cast("string"), F.lit(" "), clock).try_cast("timestamp_ntz")


def departure_timestamp(flight_date, clock) -> Column:
    """Flight date at the departure clock; NULL for a missing or invalid clock."""
    clock = _col(clock)
    return F.when(clock.rlike(DEPARTURE_CLOCK), _at(_col(flight_date), clock))


def arrival_timestamp(flight_date, clock) -> Column:
    """Flight date plus the ``+N`` days of the arrival clock, at that clock."""
    clock = _col(clock)
    days = F.when(clock.contains("+"), F.substring_index(clock, "+", -1).try_cast("int")).otherwise(0)
    interval = F.make_dt_interval(days=F.when(days <= MAX_INTERVAL_DAYS, days))
    return F.when(clock.rlike(ARRIVAL_CLOCK), F.try_add(_at(_col(flight_date), F.substring_index(clock, "+", 1)), interval))


def days_until(search_date, flight_date) -> Column:
    """Calendar days from the search date to the flight date (may be negative)."""
    return F.datediff(_col(flight_date), _col(search_date))


def weekday_name(day) -> Column:
    """English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(_col(day), "EEEE")


def weekday_ordinal(day) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(day)) + 1


def departure_period(hour) -> Column:
    """``morning``, ``afternoon``, ``evening`` or ``night`` for an hour; NULL stays NULL."""
    hour = _col(hour)
    # the periods follow each other, so the first end above the hour names its period
    expr = F.when(hour < DEPARTURE_PERIODS[0][0], NIGHT)
    for _, end, label in DEPARTURE_PERIODS:
        expr = expr.when(hour < end, label)
    return expr.when(hour.isNotNull(), NIGHT)


def flight_type(minutes) -> Column:
    """Five classes of trip length; NULL minutes stay NULL."""
    minutes = _col(minutes)
    (bound, label), *longer = FLIGHT_TYPES
    expr = F.when(minutes <= bound, label)
    for bound, label in longer:
        expr = expr.when(minutes <= bound, label)
    return expr.when(minutes.isNotNull(), LONGEST_FLIGHT_TYPE)


def season(month) -> Column:
    """Season of a month number; NULL stays NULL."""
    lookup = F.create_map(*[F.lit(x) for pair in SEASONS.items() for x in pair])
    return F.try_element_at(lookup, _col(month))


def is_weekend(day_name) -> Column:
    """True when the stored weekday name is Saturday or Sunday, else false."""
    return F.coalesce(_col(day_name).isin(WEEKEND_DAYS), F.lit(False))


def airborne_minutes(duration, layover, is_direct) -> Column:
    """Trip minutes minus layover minutes for connecting offers.

    NULL when direct, when an input is missing, or when the layover is longer
    than the trip.  An unknown direct flag counts as connecting.
    """
    d, l = _col(duration), _col(layover)
    return F.when(~F.coalesce(_col(is_direct), F.lit(False)) & (d >= l), d - l)
