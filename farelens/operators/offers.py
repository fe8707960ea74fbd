"""From saved snapshots to offers: flatten, normalize, type and curate.

Each snapshot row holds one search header and its offer cards in page order.
Flattening is a narrow ``posexplode``: no shuffle, and the card position is
kept as ``offer_pos`` so that later merges can tell which card came last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens import schema
from farelens.functions import calendar, geo, ids, text
from farelens.operators import geography, tertiles

RAW_TEXT = schema.RAW_OFFER_TEXT_FIELDS
HEADER = schema.HEADER_FIELDS
OFFER_KEY = ["source_folder", "source_file", "offer_pos"]
TYPED_HEADER = [*HEADER, "search_date_with_hour", "days_until_flight", "day_of_week", "flight_day", "search_text"]


def flatten_offers(snapshots: DataFrame, header: list[str] | None = None) -> DataFrame:
    """One row per offer card with the search header repeated, all raw text.

    NULL or empty card lists give no rows; repeated cards stay separate rows.
    """
    header = HEADER if header is None else header
    cards = snapshots.select("source_folder", "source_file", *header,
                             F.posexplode("flights").alias("offer_pos", "card"))
    return cards.select(
        "source_folder", "source_file", F.col("offer_pos").cast("int").alias("offer_pos"), *header,
        *[F.col("card")[f].alias(f) for f in RAW_TEXT[:11]],
        F.col("card")["fare_class"].alias("fare_class"),
        F.col("card")["airlines"].alias("airlines"),
    )


def normalize_missing(offers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Blank, padded and ``N/A`` text becomes NULL in the given columns."""
    columns = HEADER + RAW_TEXT if columns is None else columns
    return offers.withColumns({c: text.missing_to_null(c) for c in columns})


def is_empty_offer(field: Callable[[str], Column] = F.col) -> Column:
    """Whether every extracted field of a card is missing; ``field`` gives the column of a field's name.

    The origin airport and the direct flag are always filled by the collector, so they are not tested.
    """
    empty = F.coalesce(F.size(field("airlines")) == 0, F.lit(True))
    for name in RAW_TEXT:
        if name not in ("origin_airport", "is_direct"):
            empty = empty & text.missing_to_null(field(name)).isNull()
    return empty


def drop_empty_offers(offers: DataFrame) -> DataFrame:
    """Drop cards in which every extracted field is missing."""
    return offers.where(~is_empty_offer())


def typed_headers(searches: DataFrame) -> DataFrame:
    """Parse the search header into its typed columns, with the calendar labels that depend on nothing else.

    ``searches`` are snapshots or flattened offers.  Before the cards become rows, each header is read once and not with
    every offer.  That also keeps the code for the offers short enough for Java to compile it to machine code.
    ``flight_day`` is the flight date as text, and ``search_text`` the header's part of the schedule id.
    """
    out = searches.withColumns({
        "search_date_with_hour": calendar.search_timestamp("search_date"),
        "flight_date": calendar.strict_date("flight_date"),
        **{c: text.missing_to_null(c) for c in ("origin", "destination", "destination_city", "url")},
    })
    out = out.withColumn("search_date", F.to_date("search_date_with_hour"))
    return out.withColumns({
        "days_until_flight": calendar.days_until("search_date", "flight_date"),
        "day_of_week": calendar.weekday_name("flight_date"),
        "flight_day": F.col("flight_date").cast("string"),
        "search_text": ids.search_text("search_date", "flight_date", "origin", "destination"),
    })


def typed_cards(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the card fields of flattened offers, whose headers are typed already; see :func:`typed_offer_columns`."""
    dep, arr = text.schedule_parts("departure_time")
    out = raw.select(
        *OFFER_KEY, *keep, *TYPED_HEADER,
        dep.alias("departure_time"), arr.alias("arrival_time"),
        text.parse_minutes("duration").alias("duration"),
        text.parse_price("price").alias("price"),
        text.strict_boolean("is_direct").alias("is_direct"),
        *[text.missing_to_null(c).alias(c) for c in
          ("origin_airport", "destination_airport", "checked_baggage", "hand_baggage", "layover_airport")],
        text.parse_minutes("layover_duration").alias("layover_duration"),
        F.get("airlines", 0).alias("airlines"),
        F.get("airlines", 1).alias("flight_connection_company"),
        text.missing_to_null("fare_class").alias("fare_class"),
    )
    # the hour is a column of its own, because each label of the day would read it again from the clock
    out = out.select(calendar.departure_hour("departure_time").alias("_hour"),
                     calendar.departure_timestamp("flight_day", "departure_time").alias("flight_date_with_time"), "*")
    return out.withColumns({
        "flight_arrival_with_time": calendar.arrival_timestamp("flight_day", "arrival_time"),
        "second_flight_duration": calendar.airborne_minutes("duration", "layover_duration", "is_direct"),
        "departure_period": calendar.departure_period("_hour"),
        "flight_type": calendar.flight_type("duration"),
        "flight_id": ids.schedule_id("search_text", "departure_time", "arrival_time"),
        "origin_coordinates": geo.format_coordinates(F.lit(geo.ORIGIN_LAT), F.lit(geo.ORIGIN_LON)),
    }).drop("_hour", "flight_day", "search_text")


def typed_offer_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every raw field of flattened offers into its curated type.

    Text fields lose their missing markers, prices and durations become
    numbers, the schedule is split into two clocks, dates and timestamps are
    typed, and the calendar labels and schedule id are derived.  Columns named
    in ``keep`` are passed through.
    """
    return typed_cards(typed_headers(raw), keep)


def located_offers(snapshots: DataFrame, destinations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Offers of the snapshots with typed columns and catalog geography; columns named in ``keep`` are passed through.

    Geography comes from the catalog by destination code through a join with
    the small catalog side (planned as a broadcast when its size allows).
    Headers are typed and located before their cards become rows.
    Every snapshot stands alone, so this step also runs on one micro-batch.
    """
    typed = typed_headers(snapshots)
    places = geography.catalog_places(destinations).select(
        F.col("destination").alias("_dest"), F.col("coordinates").alias("destination_coordinates"),
        "distance_km")
    located = typed.join(places, typed["destination"] == places["_dest"], "left")
    keep = (*keep, "destination_coordinates", "distance_km")
    return typed_cards(flatten_offers(located, [*TYPED_HEADER, *keep]), keep)


def curate_offers(snapshots: DataFrame, destinations: DataFrame) -> DataFrame:
    """Snapshots to the typed 36-column curated offer table, without dedup.

    Price categories are tertiles within each source folder.  A folder's price
    limits are joined to its snapshots before their cards become rows, so each
    header moves once and not with every offer.  The join also spreads the
    work over all tasks, however few files the snapshots lie in.
    """
    priced = flatten_offers(snapshots, header=[]).select("source_folder", text.parse_price("price").alias("price"))
    limits = tertiles.price_limits(priced)
    limited = snapshots.join(limits.hint("shuffle_hash"), snapshots["source_folder"].eqNullSafe(limits["_folder"]), "left")
    edges = ("cheap_to", "standard_to")
    located = located_offers(limited, destinations, keep=edges)
    labelled = located.withColumn("price_category", tertiles.category_within("price"))
    return labelled.select(*[F.col(n).cast(t).alias(n) for n, t in schema.CURATED_COLUMNS])


def conform_offers(curated: DataFrame) -> DataFrame:
    """The 33 published columns, typed and in published order."""
    return curated.select(*[F.col(n).cast(t).alias(n) for n, t in schema.PUBLISHED_COLUMNS])


def raw_offers_of_busiest_destination(snapshots: DataFrame) -> DataFrame:
    """Uncleaned offers of the destination held by the most snapshots.

    Ties go to the smallest code.  A selected snapshot with a missing search
    date, flight date, origin or destination fails the job instead of
    returning rows, because the header is required downstream.
    """
    busiest = (snapshots.groupBy("destination").count()
               .where(F.col("destination").isNotNull())
               .orderBy(F.col("count").desc(), F.col("destination").asc())
               .limit(1).select(F.col("destination").alias("_busiest")))
    selected = snapshots.join(busiest, snapshots["destination"] == busiest["_busiest"])
    required = ["search_date", "flight_date", "origin", "destination"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    # the guard sits on the card list, which is evaluated for every selected
    # snapshot, including those without cards; it names the busiest destination
    # so that it is never evaluated before the join, for other snapshots
    missing = missing & (F.col("destination") == F.col("_busiest"))
    guarded = selected.withColumn(
        "flights",
        F.when(missing, F.raise_error(F.lit("snapshot header is missing a required field"))
               .cast(schema.SNAPSHOTS["flights"].dataType)).otherwise(F.col("flights")))
    flat = flatten_offers(guarded, header=required)
    return flat.select(*OFFER_KEY, *required, *RAW_TEXT, "airlines")

