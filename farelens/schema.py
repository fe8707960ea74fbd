"""Fixed schemas of the stored tables and the published column orders.

Snapshots span several generations of the collector: older documents lack
the city, URL, fare class, baggage, layover or airline keys, newer ones carry
extra keys.  One superset schema reads all of them; absent keys are NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Text fields of one raw offer card, in the order they are published.
RAW_OFFER_TEXT_FIELDS = [
    "departure_time", "arrival_time", "duration", "price", "origin_airport", "destination_airport",
    "is_direct", "checked_baggage", "hand_baggage", "layover_airport", "layover_duration", "fare_class",
]

# The search header repeated on every offer.
HEADER_FIELDS = ["search_date", "flight_date", "origin", "destination", "destination_city", "url"]

RAW_OFFER = T.StructType(
    [T.StructField(f, S) for f in RAW_OFFER_TEXT_FIELDS[:11]]
    + [T.StructField("airlines", T.ArrayType(S)), T.StructField("fare_class", S),
       T.StructField("flight_number", S), T.StructField("equipment_type", S)]
)

SNAPSHOTS = T.StructType([
    T.StructField("source_path", S), T.StructField("source_folder", S), T.StructField("source_file", S),
    T.StructField("landed_at", T.TimestampType()),
    *[T.StructField(f, S) for f in HEADER_FIELDS],
    T.StructField("flights", T.ArrayType(RAW_OFFER)),
])

# The JSON body of one delivered snapshot file, its cards still as JSON text, and
# one card; unknown keys are dropped.
SNAPSHOT_DOCUMENT = T.StructType([*[T.StructField(f, S) for f in HEADER_FIELDS], T.StructField("flights", T.ArrayType(S))])
SNAPSHOT_CARD = T.StructType(
    [T.StructField(f, S) for f in RAW_OFFER_TEXT_FIELDS[:11]]
    + [T.StructField("airlines", T.ArrayType(S)), T.StructField("fare_class", S)])

SNAPSHOT_FILES = T.StructType([
    T.StructField("file_path", S), T.StructField("landed_at", T.TimestampType()), T.StructField("body", S),
])

DESTINATIONS = T.StructType([
    T.StructField("destination", S), T.StructField("destination_city", S), T.StructField("country", S),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("airports", T.ArrayType(S)),
])

RESULT_PAGES = T.StructType([
    T.StructField("origin", S), T.StructField("destination", S), T.StructField("flight_date", T.DateType()),
    T.StructField("url", S), T.StructField("destination_city", S), T.StructField("search_date", S),
    T.StructField("html", S),
])

_NTZ = T.TimestampNTZType()

# The 33 published columns of the curated offer table, in published order.
PUBLISHED_COLUMNS = [
    ("search_date", T.DateType()), ("flight_date", T.DateType()), ("origin", S), ("destination", S),
    ("destination_city", S), ("url", S), ("departure_time", S), ("arrival_time", S),
    ("duration", T.IntegerType()), ("price", T.DoubleType()), ("is_direct", T.BooleanType()),
    ("origin_airport", S), ("destination_airport", S), ("checked_baggage", S), ("hand_baggage", S),
    ("layover_airport", S), ("layover_duration", T.IntegerType()), ("airlines", S),
    ("flight_connection_company", S), ("fare_class", S), ("origin_coordinates", S),
    ("destination_coordinates", S), ("distance_km", T.DoubleType()), ("search_date_with_hour", _NTZ),
    ("flight_date_with_time", _NTZ), ("flight_arrival_with_time", _NTZ),
    ("second_flight_duration", T.IntegerType()), ("days_until_flight", T.IntegerType()),
    ("day_of_week", S), ("departure_period", S), ("flight_type", S), ("price_category", S),
    ("flight_id", T.LongType()),
]

# Lineage columns the merge needs: where each offer was read.
LINEAGE_COLUMNS = [("source_folder", S), ("source_file", S), ("offer_pos", T.IntegerType())]

CURATED_COLUMNS = PUBLISHED_COLUMNS + LINEAGE_COLUMNS
CURATED = T.StructType([T.StructField(n, t) for n, t in CURATED_COLUMNS])
CURATED_NAMES = [n for n, _ in CURATED_COLUMNS]
PUBLISHED_NAMES = [n for n, _ in PUBLISHED_COLUMNS]

# Columns that a merge recomputes the schedule id from.
ID_COMPONENTS = ["search_date", "flight_date", "origin", "destination", "departure_time", "arrival_time"]

FEATURE_COLUMNS = [
    ("price_vs_route_avg", T.DoubleType()), ("price_per_minute", T.DoubleType()),
    ("price_volatility", T.DoubleType()), ("search_month", T.IntegerType()), ("flight_month", T.IntegerType()),
    ("is_weekend", T.BooleanType()), ("season", S), ("route_competition", T.LongType()),
    ("route_frequency", T.LongType()),
]
