"""Runnable jobs: each takes a Spark session and a folder of input tables.

Every function reads the tables it needs from ``tables_dir`` (one Parquet
dataset per table), runs one operator or pipeline of the library, and
returns the result as a lazy DataFrame.  Jobs that must persist something
(curated batches, versions, warehouse tables, quarantine files, reports)
write below the session's shared checkpoint folder, separated per input
folder; see :mod:`farelens.session`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import schema
from farelens.functions import calendar, text
from farelens.operators import (analysis, approx, changes, fare_breaks as breaks, fare_cube as cube, fare_lookup, fares, forecast,
                                geography, merge, model, offers, pages, price_moves, price_sketches as sketches, quality, routes,
                                searches, tertiles)
from farelens.operators.search_fares import search_fares
from farelens.plans import curation
from farelens.session import work_dir
from farelens.sources import offers_csv, search_documents, snapshot_files, tables, warehouse

OFFER_KEY = ["source_folder", "source_file", "offer_pos"]
SNAPSHOT_KEY = ["source_folder", "source_file"]

GRID_START, GRID_END = "2025-05-01", "2025-05-31"
PENDING_START, PENDING_END = "2025-01-01", "2025-01-31"
ORIGIN = "BOD"
SEARCH_HOST = "https://fares.example.test"
VERSION_TS = "20250120_000000"
RUN_TS = "20250516_000000"
FORECAST_FROM = dt.datetime(2025, 3, 1)


def _write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def _version_name(run_ts: str, *inputs: DataFrame) -> str:
    """Name of the version that a run over ``inputs`` writes: changed inputs never find an earlier result."""
    return f"{run_ts}-{tables.fingerprint(*inputs)}"


def _typed_snapshot_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.typed_offer_columns(offers.flatten_offers(tables.snapshots(spark, tables_dir)))


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.curate_offers(tables.snapshots(spark, tables_dir), tables.destinations(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.offer_history(spark, tables_dir)


# ---- analyses over the stored offer table ----------------------------------------------------------------

def price_stats_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive price statistics per main airline."""
    return analysis.price_stats_by_airline(_history(spark, tables_dir))


def booking_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per airline for each number of days before departure."""
    return analysis.booking_curve(_history(spark, tables_dir))


def price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of price by airline, checked baggage, direct flag and flight month."""
    return analysis.price_box_stats(_history(spark, tables_dir))


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density curves of price by departure hour and by fare class."""
    return analysis.price_density(_history(spark, tables_dir))


def mean_price_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price with a 95% normal interval by weekday, checked baggage and airline."""
    return analysis.mean_price_by(_history(spark, tables_dir))


def weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per flight weekday, Monday to Sunday."""
    return analysis.weekday_report(_history(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of price, duration, lead time, route values and distance."""
    return analysis.correlation_matrix(_history(spark, tables_dir))


def duration_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (duration, price, direct) points with counts."""
    return analysis.duration_price_points(_history(spark, tables_dir))


def layover_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (layover minutes, price, layover airport) points with counts."""
    return analysis.layover_price_points(_history(spark, tables_dir))


def booking_curve_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from raw snapshots: mean price per main airline and lead time."""
    return analysis.booking_curve(_typed_snapshot_offers(spark, tables_dir))


# ---- per-offer cleaning over snapshots ---------------------------------------------------------------

def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, padded and ``N/A`` text of snapshot offers as NULL."""
    flat = offers.flatten_offers(tables.snapshots(spark, tables_dir))
    cols = schema.HEADER_FIELDS + schema.RAW_OFFER_TEXT_FIELDS
    return flat.select(*OFFER_KEY, *[text.missing_to_null(c).alias(c) for c in cols])


def _offer_columns(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return _typed_snapshot_offers(spark, tables_dir).select(*OFFER_KEY, *cols)


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euro amount of every offer's displayed price."""
    return _offer_columns(spark, tables_dir, "price")


def split_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival clocks of every offer."""
    return _offer_columns(spark, tables_dir, "departure_time", "arrival_time")


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip and layover minutes of every offer."""
    return _offer_columns(spark, tables_dir, "duration", "layover_duration")


def parse_layover_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layover length text cut out of each offer's layover title."""
    flat = offers.flatten_offers(tables.snapshots(spark, tables_dir))
    return flat.select(*OFFER_KEY, text.layover_title("layover_duration").alias("layover_title"))


def normalize_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict direct-flight flag of every offer."""
    return _offer_columns(spark, tables_dir, "is_direct")


def normalize_fare_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical fare class name of every offer."""
    flat = offers.flatten_offers(tables.snapshots(spark, tables_dir))
    return flat.select(*OFFER_KEY, text.canonical_fare_class("fare_class").alias("fare_class"))


def split_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and connecting carrier of every offer."""
    return _offer_columns(spark, tables_dir, "airlines", "flight_connection_company")


def leg_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival timestamps of every offer."""
    return _offer_columns(spark, tables_dir, "flight_date_with_time", "flight_arrival_with_time")


def airborne_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip minutes minus layover minutes of connecting offers."""
    return _offer_columns(spark, tables_dir, "second_flight_duration")


def departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of every offer's departure clock."""
    t = _typed_snapshot_offers(spark, tables_dir)
    return t.select(*OFFER_KEY, calendar.departure_hour("departure_time").alias("departure_hour"))


def departure_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning, afternoon, evening or night label of every offer."""
    return _offer_columns(spark, tables_dir, "departure_period")


def flight_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip length class of every offer."""
    return _offer_columns(spark, tables_dir, "flight_type")


def flight_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable schedule id of every offer."""
    return _offer_columns(spark, tables_dir, "flight_id")


def price_tertiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap, standard or high label by price tertile within each source folder."""
    t = _offer_columns(spark, tables_dir, "price")
    return tertiles.with_price_category(t).select(*OFFER_KEY, "price_category")


# ---- per-snapshot columns -----------------------------------------------------------------------------

def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed search timestamp, search date and flight date of each snapshot."""
    s = tables.snapshots(spark, tables_dir)
    stamp = calendar.search_timestamp("search_date")
    return s.select(*SNAPSHOT_KEY, stamp.alias("search_date_with_hour"), F.to_date(stamp).alias("search_date"),
                    calendar.strict_date("flight_date").alias("flight_date"))


def days_until_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days from search date to flight date of each snapshot."""
    s = tables.snapshots(spark, tables_dir)
    searched = F.to_date(calendar.search_timestamp("search_date"))
    days = calendar.days_until(searched, calendar.strict_date("flight_date"))
    return s.select(*SNAPSHOT_KEY, days.alias("days_until_flight"))


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English weekday name of each snapshot's flight date."""
    s = tables.snapshots(spark, tables_dir)
    return s.select(*SNAPSHOT_KEY, calendar.weekday_name(calendar.strict_date("flight_date")).alias("day_of_week"))


def geocode_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and coordinates of each snapshot's destination from the catalog."""
    return geography.geocode_snapshots(tables.snapshots(spark, tables_dir), tables.destinations(spark, tables_dir))


# ---- catalog geography ----------------------------------------------------------------------------------

def format_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates text of every catalog place and the origin, read back."""
    return geography.coordinates_text(tables.destinations(spark, tables_dir))


def route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WGS-84 geodesic km from the origin to each catalog destination."""
    return geography.route_distance(tables.destinations(spark, tables_dir))


def repair_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations with stale stored coordinates, the rows to correct and fresh values."""
    return geography.repair_geography(_history(spark, tables_dir), tables.destinations(spark, tables_dir))


# ---- route features ---------------------------------------------------------------------------------------

def route_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_frequency(_history(spark, tables_dir))


def route_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_competition(_history(spark, tables_dir))


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_stats(_history(spark, tables_dir))


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.price_volatility(_history(spark, tables_dir))


def price_vs_route_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.price_vs_route_avg(_history(spark, tables_dir))


def price_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.price_per_minute(_history(spark, tables_dir))


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.temporal_features(_history(spark, tables_dir))


def schedule_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest fare of every stored schedule per search day, and its change since the previous search."""
    return price_moves.schedule_price_moves(_history(spark, tables_dir))


def cheapest_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many weeks ahead each route is cheapest, and what that saves."""
    return fares.cheapest_lead_time(_history(spark, tables_dir))


def fare_class_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each airline's fare classes cost relative to the cheapest class of the route."""
    return fares.fare_class_premium(_history(spark, tables_dir))


def price_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each airline, fare class, weekday, season and so on adds to the price, all else equal."""
    return fares.price_factors(_history(spark, tables_dir))


def current_best_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare board: the cheapest offer of the latest search per route and flight date."""
    # routes are told apart by the text as stored, not as cleaned
    stored = {"stored_origin": F.col("origin"), "stored_destination": F.col("destination")}
    keep = ("source_path", *stored)
    raw = offers.flatten_offers(tables.snapshots(spark, tables_dir).withColumns(stored), [*schema.HEADER_FIELDS, *keep])
    typed = offers.typed_offer_columns(raw, keep).drop("origin", "destination")
    return fares.current_best_fares(typed.withColumnsRenamed({"stored_origin": "origin", "stored_destination": "destination"}))


def flexible_date_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest fare within three days of each flight date, and what it saves."""
    return fare_lookup.flexible_date_fares(current_best_fares(spark, tables_dir))


def fare_known_at_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search with the last fare that the history knew before it."""
    return fare_lookup.fare_known_at_search(search_fares(tables.snapshots(spark, tables_dir)), _history(spark, tables_dir))


def fare_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fares at every level of airline, fare class, weekday and checked baggage."""
    return cube.fare_cube(_history(spark, tables_dir))


def fare_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the price level of a route shifted."""
    return breaks.fare_breaks(breaks.daily_levels(tables.snapshots(spark, tables_dir)))


def price_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of every month, from the stored price summary of each destination and search day."""
    path = work_dir(spark, tables_dir, "price_sketches")
    sketches.store_days(tables.snapshots(spark, tables_dir), path)
    return sketches.period_quartiles(sketches.read_days(spark, path), sketches.month())


def forecast_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the fare that each later search finds; the errors are written as a report."""
    scored = forecast.forecast_fares(search_fares(tables.snapshots(spark, tables_dir)), FORECAST_FROM)
    path = work_dir(spark, tables_dir, "forecasts", "fares")
    scored.write.mode("overwrite").parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)
    _write_json(forecast.forecast_errors(scored), work_dir(spark, tables_dir, "reports", "forecast_fares"))
    return scored.drop("fare")


def build_offer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers with price, calendar and route features."""
    return routes.build_offer_features(_history(spark, tables_dir))


# ---- snapshots to offers ------------------------------------------------------------------------------

def flatten_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per offer card of each snapshot."""
    return offers.flatten_offers(tables.snapshots(spark, tables_dir))


def drop_empty_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the offer cards with at least one extracted field."""
    flat = offers.flatten_offers(tables.snapshots(spark, tables_dir))
    return offers.drop_empty_offers(flat).select(*OFFER_KEY)


def load_raw_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncleaned offers of the busiest destination, failing on a missing header field."""
    return offers.raw_offers_of_busiest_destination(tables.snapshots(spark, tables_dir))


def curate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated offer table of all snapshots, written partitioned by folder."""
    path = work_dir(spark, tables_dir, "curated", "snapshots")
    return curation.write_curated(_curated(spark, tables_dir), path)


def conform_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33 published columns of the curated snapshots."""
    return offers.conform_offers(_curated(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per destination over all snapshot offers."""
    return approx.approx_price_quantiles(offers.flatten_offers(tables.snapshots(spark, tables_dir)))


def approx_distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct schedule ids per destination of the curated offers."""
    return approx.approx_distinct_flights(_curated(spark, tables_dir))


# ---- merging with the history ---------------------------------------------------------------------------

def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last row per folder and schedule id of the curated batch."""
    return merge.dedup_latest(_curated(spark, tables_dir))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and curated batch as one bag of rows."""
    return merge.union_batches(_history(spark, tables_dir), _curated(spark, tables_dir)).select(*schema.CURATED_NAMES)


def merge_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert of the curated batch into the history, new rows winning."""
    return merge.merge_offers(_history(spark, tables_dir), _curated(spark, tables_dir))


def _merged_version(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    batch = curation.write_batch(_curated(spark, tables_dir), work_dir(spark, tables_dir, "curated", "merge"))
    history, destinations = _history(spark, tables_dir), tables.destinations(spark, tables_dir)
    version = _version_name(RUN_TS, history, destinations, tables.snapshots(spark, tables_dir))
    merged, stats = curation.merge_into_version(history, batch, destinations,
                                                work_dir(spark, tables_dir, "history_versions"), version)
    return merged, stats, batch


def merge_offer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged history with refreshed geography, written as a new version."""
    merged, stats, _ = _merged_version(spark, tables_dir)
    _write_json(stats, work_dir(spark, tables_dir, "reports", "merge_stats"))
    return merged


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the history merge and distinct ids, per folder."""
    _, stats, _ = _merged_version(spark, tables_dir)
    return stats


def version_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored offer table kept as an immutable version, read back."""
    root = work_dir(spark, tables_dir, "offer_versions")
    history = _history(spark, tables_dir)
    version = _version_name(VERSION_TS, history)
    warehouse.write_version(history, root, version)
    return warehouse.read_version(spark, root, version, schema.CURATED_NAMES)


def offer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the merge changed: offers added, removed and changed between the stored versions before and after it."""
    history = _history(spark, tables_dir)
    root, version = work_dir(spark, tables_dir, "merged_history"), _version_name(VERSION_TS, history)
    warehouse.write_version(merge.merge_offers(history, history.limit(0)), root, version)
    after, _, _ = _merged_version(spark, tables_dir)
    return changes.offer_changes(warehouse.read_version(spark, root, version, schema.CURATED_NAMES), after)


# ---- export, publish, stage ---------------------------------------------------------------------------

def write_offers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers exported as fully quoted CSV per folder; rows written per folder."""
    path = work_dir(spark, tables_dir, "exports", "offers_csv")
    offers_csv.write_offers_csv(_history(spark, tables_dir), path)
    return offers_csv.rows_per_folder(spark, path)


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers published as warehouse table ``offers``; one row with the rows loaded."""
    path = work_dir(spark, tables_dir, "warehouse", warehouse.OFFERS_TABLE)
    loaded = warehouse.publish_table(_history(spark, tables_dir), warehouse.OFFERS_TABLE, path)
    return spark.createDataFrame([(warehouse.OFFERS_TABLE, loaded)], "table_name string, rows_loaded bigint")


def publish_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers published with their staging view; rows loaded per folder."""
    path = work_dir(spark, tables_dir, "warehouse", warehouse.OFFERS_TABLE)
    return curation.publish_offers(_history(spark, tables_dir), warehouse.OFFERS_TABLE, path)


def stage_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over the published offers, with a route mart materialized."""
    path = work_dir(spark, tables_dir, "warehouse", warehouse.OFFERS_TABLE)
    warehouse.publish_table(_history(spark, tables_dir), warehouse.OFFERS_TABLE, path)
    view = warehouse.stage_view(spark)
    warehouse.materialize_mart(routes.route_stats(view), "mart_route_stats",
                               work_dir(spark, tables_dir, "warehouse", "mart_route_stats"))
    return view.select(*schema.CURATED_NAMES)


def run_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate, merge into the history and publish, as one restartable application."""
    paths = curation.CurationPaths(
        curated=work_dir(spark, tables_dir, "run", "curated"),
        versions=work_dir(spark, tables_dir, "run", "versions"),
        warehouse=work_dir(spark, tables_dir, "warehouse", warehouse.OFFERS_TABLE))
    inputs = tables.snapshots(spark, tables_dir), _history(spark, tables_dir), tables.destinations(spark, tables_dir)
    return curation.run_curation(spark, *inputs, paths, _version_name(RUN_TS, *inputs))


# ---- quality ------------------------------------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(_history(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.numeric_profile(_history(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_counts(_history(spark, tables_dir))


def geo_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.geo_coverage(_history(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_history(spark, tables_dir))


def _store_failures(spark: SparkSession, tables_dir: str, history: DataFrame) -> None:
    path = work_dir(spark, tables_dir, "quality", "failing_rows")
    failing = quality.failing_rows(history).hint("rebalance", "test", "column_name")
    failing.write.mode("overwrite").partitionBy("test", "column_name").parquet(path)


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and positive tests; failing rows are stored for inspection."""
    history = _history(spark, tables_dir)
    _store_failures(spark, tables_dir, history)
    return quality.check_columns(history)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared tests with a pass flag; failing rows are stored for inspection."""
    history = _history(spark, tables_dir)
    _store_failures(spark, tables_dir, history)
    return quality.quality_gate(history)


# ---- landed raw files ---------------------------------------------------------------------------------

def _parsed_files(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    return snapshot_files.store_parsed(tables.snapshot_files(spark, tables_dir),
                                       work_dir(spark, tables_dir, job, "parsed"))


def scan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable snapshot documents; unreadable files go to the rejects table."""
    docs, rejects = snapshot_files.scan_snapshots(_parsed_files(spark, tables_dir, "scan"))
    rejects.write.mode("overwrite").parquet(work_dir(spark, tables_dir, "scan", "rejects"))
    return docs


def ingest_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw offers of the landed files, with quarantine and per-folder metrics written."""
    parsed = _parsed_files(spark, tables_dir, "ingest")
    parsed.where(F.col("reason").isNotNull()).select("file_path", "source_folder", "source_file", "reason").write \
        .mode("overwrite").parquet(work_dir(spark, tables_dir, "ingest", "quarantine"))
    _write_json(snapshot_files.ingest_metrics(parsed), work_dir(spark, tables_dir, "ingest", "metrics"))
    return snapshot_files.ingest_offers(parsed)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, errors and offers per folder and overall, saved with the error messages."""
    parsed = _parsed_files(spark, tables_dir, "ingest_metrics")
    metrics = snapshot_files.ingest_metrics(parsed)
    _write_json(metrics, work_dir(spark, tables_dir, "ingest_metrics", "metrics"))
    errors = parsed.where(F.col("reason").isNotNull() | F.col("flights").isNull()).select(
        "source_folder", "source_file", F.coalesce(F.col("reason"), F.lit("no flights list")).alias("message"))
    _write_json(errors, work_dir(spark, tables_dir, "ingest_metrics", "errors"))
    return metrics


# ---- result pages and the collection work list ----------------------------------------------------------

def _parsed_pages(spark: SparkSession, tables_dir: str, read_fields: bool = True) -> DataFrame:
    return pages.parse_pages(tables.result_pages(spark, tables_dir), read_fields)


def screen_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.screen_pages(_parsed_pages(spark, tables_dir, read_fields=False))


def extract_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_offers(_parsed_pages(spark, tables_dir))


def build_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages written as one JSON document per search; the documents' offers."""
    path = work_dir(spark, tables_dir, "search_documents")
    search_documents.write_documents(pages.search_documents(_parsed_pages(spark, tables_dir)), path)
    return search_documents.document_offers(search_documents.read_documents(spark, path))


def first_offers_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.first_offers_per_search(_parsed_pages(spark, tables_dir, read_fields=False))


def detect_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.detect_direct(_parsed_pages(spark, tables_dir))


def search_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches.search_grid(tables.destinations(spark, tables_dir), GRID_START, GRID_END, origin=ORIGIN)


def search_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches.search_urls(search_grid(spark, tables_dir), SEARCH_HOST)


def pending_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = searches.search_grid(tables.destinations(spark, tables_dir), PENDING_START, PENDING_END, origin=ORIGIN)
    return searches.pending_searches(grid, tables.snapshots(spark, tables_dir))


def collection_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid requests with their URL, minus searches already saved."""
    grid = searches.search_urls(search_grid(spark, tables_dir), SEARCH_HOST)
    return searches.pending_searches(grid, tables.snapshots(spark, tables_dir))


# ---- price model ------------------------------------------------------------------------------------------

def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of fresh offers predicted by a model trained on the history only."""
    history = _history(spark, tables_dir)
    fresh = curation.write_batch(_curated(spark, tables_dir), work_dir(spark, tables_dir, "curated", "model"))
    fitted = model.train_price_model(history)
    predictions = model.score_offers(fitted, fresh)
    report = model.error_report(predictions, model.destination_mean_baseline(history, fresh))
    _write_json(report, work_dir(spark, tables_dir, "reports", "price_model"))
    return predictions

