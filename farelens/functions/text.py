"""Column expressions that clean the display text of saved offers.

Every function takes and returns a ``Column`` built from native Spark
expressions, so it runs inside whole-stage code generation and never fails
on malformed text: anything that cannot be read gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that marks a value the page did not show.
MISSING_MARKER = "N/A"

# Characters removed from a displayed price before it is read: the euro sign,
# the no-break space, the narrow no-break space and the ASCII space.
PRICE_NOISE = "€\u00a0\u202f "

# Separators between the two clocks of a schedule: hyphen, en dash, em dash,
# together with any ASCII spaces around them.
SCHEDULE_SEPARATOR = " *[-\u2013\u2014] *"

# A duration with digits before ``min``, or on either side of the first ``h``.
HAS_MINUTES = "[0-9]min|^[^h]*([0-9]h|h[0-9])"

# Canonical fare class names, looked up by the upper-cased label.
FARE_CLASS_NAMES = {
    "LIGHT": "Light",
    "STANDARD": "Standard",
    "FLEX": "Flex",
    "BUSINESS": "Business",
    "BASIC": "Basic",
    "PREMIÈRE": "First",
    "ÉCONOMIQUE": "Economy",
    "ECONOMIQUE": "Economy",
}

# The prefix that some sites put before the fare class name.
FARE_PREFIX = "Tarif "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """Trim ASCII spaces; blanks and the ``N/A`` sentinel become NULL.

    Inner spaces, other white space and letter case are kept, so applying it
    twice gives the same value.
    """
    t = F.trim(_col(c))
    return F.when((t == "") | (t == MISSING_MARKER), F.lit(None).cast("string")).otherwise(t)


def parse_price(c) -> Column:
    """Euro amount of a displayed price such as ``1 191 €`` or ``49€``.

    Comma decimals, blanks and the missing marker give NULL.
    """
    s = F.translate(_col(c), PRICE_NOISE, "")
    return F.when(s.rlike(r"^[0-9]+([.][0-9]+)?\z"), s.try_cast("double"))


def schedule_parts(raw_departure) -> tuple[Column, Column]:
    """Departure and arrival clocks from the combined text ``06:00 – 07:45+1``.

    The arrival keeps any ``+N`` day marker.  Anything but exactly two
    non-empty parts gives NULL for both.
    """
    parts = F.split(F.trim(_col(raw_departure)), SCHEDULE_SEPARATOR, -1)
    ok = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    return F.when(ok, F.get(parts, 0)), F.when(ok, F.get(parts, 1))


def parse_minutes(c) -> Column:
    """Minutes of a duration text: ``14h 30min`` 870, ``1h30`` 90, ``45min`` 45.

    Hours are the digits directly before the first ``h``; minutes the digits
    directly before ``min``, or else directly after that ``h``.  A missing
    part counts 0; with neither part, or with more minutes than an integer
    holds, the value is NULL.
    """
    c = _col(c)
    hours = F.regexp_extract(c, "^[^h]*?([0-9]+)h", 1)
    minutes = F.regexp_extract(c, "(?s)^(?:.*?(?=[0-9]+min)|[^h]*h)([0-9]+)", 1)
    # each part is read once: a missing one is 0 behind the leading zero
    number = lambda digits: F.concat(F.lit("0"), digits).try_cast("int")
    return F.when(c.rlike(HAS_MINUTES), (number(hours) * F.lit(60).cast("bigint") + number(minutes)).try_cast("int"))


def layover_title(c) -> Column:
    """The layover length inside a title such as ``escale de 2h 10min à X``.

    Takes the text after the first ``escale de `` (any letter case) up to the
    next `` à``; a title without that phrase is returned unchanged.
    """
    c = _col(c)
    cut = F.trim(F.regexp_extract(c, "(?s)(?i:escale de )(.*?)(?: à|\\z)", 1))
    return F.when(c.rlike("(?i)escale de "), cut).otherwise(c)


def strict_boolean(c) -> Column:
    """True for exactly ``true``, false for exactly ``false``, else NULL."""
    c = _col(c)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def canonical_fare_class(c) -> Column:
    """Canonical fare class name: ``Tarif Light`` Light, ``ÉCONOMIQUE`` Economy.

    Unknown labels are kept as trimmed, with their case; blanks are NULL.
    """
    s = F.trim(F.replace(missing_to_null(c), F.lit(FARE_PREFIX), F.lit("")))
    lookup = F.create_map(*[F.lit(x) for pair in FARE_CLASS_NAMES.items() for x in pair])
    return F.when(s != "", F.coalesce(F.try_element_at(lookup, F.upper(s)), s))


def stops_label_is_direct(label) -> Column:
    """A card is direct unless its stops label mentions ``escale``."""
    return ~F.coalesce(_col(label).contains("escale"), F.lit(False))
