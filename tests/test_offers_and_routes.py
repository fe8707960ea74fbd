"""Curation, route features, geography and publication against values worked out by hand, on small made-up tables."""

import datetime as dt
import hashlib
import re

import pytest
from pyspark.errors import PySparkException

from farelens import schema
from farelens.functions import calendar
from farelens.operators import geography, offers, searches

CARD = {"departure_time": "06:00 – 07:45+1", "arrival_time": "1 escale", "duration": "14h 30min", "price": "1 191\xa0€",
        "origin_airport": "BOD", "destination_airport": " DUB ", "is_direct": "false", "checked_baggage": "1", "hand_baggage": "N/A",
        "layover_airport": "AMS", "layover_duration": "2h 10min", "airlines": ["Air One", "Air Two", "Air Three"], "fare_class": "Light"}
NOTHING = {**dict.fromkeys(CARD, "N/A"), "airlines": [], "is_direct": "true"}
HEADER = {"search_date": "2025-01-02 08:30:00", "flight_date": "2025-03-01", "origin": "BOD", "destination": "DUB"}


def table(spark, kind, rows):
    """A table of schema ``kind`` from dicts; what they lack is NULL."""
    full = lambda row, names: tuple(row.get(name) for name in names)
    rows = [{**row, "flights": row["flights"] and [full(card, schema.RAW_OFFER.names) for card in row["flights"]]} if "flights" in row else row
            for row in rows]
    return spark.createDataFrame([full(row, kind.names) for row in rows], kind)


@pytest.fixture(scope="module")
def snapshots(spark):
    place = lambda k: {**HEADER, "source_folder": "DUB_01", "source_file": f"{k}.json"}
    return table(spark, schema.SNAPSHOTS, [{**place(1), "flights": [CARD, NOTHING, CARD]}, {**place(2), "flights": []}, {**place(3), "flights": None},
                                           {**place(4), "search_date": None, "destination": "XXX", "flights": [NOTHING]}])


@pytest.fixture(scope="module")
def destinations(spark):
    return table(spark, schema.DESTINATIONS, [{"destination": "DUB", "country": "Ireland", "lat": 53.42, "lon": -6.27}])


@pytest.fixture(scope="module")
def stored(spark):
    """Offers of one route with four prices, and of routes that lack an end."""
    offer = {"source_folder": "DUB_01", "source_file": "1.json", "origin": "BOD", "destination": "DUB", "search_date": dt.date(2025, 1, 2),
             "flight_date": dt.date(2025, 3, 1), "day_of_week": "Saturday", "duration": 100}
    return table(spark, schema.CURATED, [
        {**offer, "offer_pos": 0, "price": 100.0, "airlines": "Air One"}, {**offer, "offer_pos": 1, "price": 200.0, "airlines": "Air Two"},
        {**offer, "offer_pos": 2, "price": None, "airlines": "Air One"}, {**offer, "offer_pos": 3, "price": 300.0, "duration": 0},
        {**offer, "offer_pos": 4, "price": 50.0, "destination": None}, {**offer, "offer_pos": 5, "price": 0.0, "destination": "LIS", "flight_date": None}])


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_cards_become_rows_and_repeated_cards_stay(snapshots):
    flat = offers.flatten_offers(snapshots)
    assert values(flat, "source_file", "offer_pos", "price") == [("1.json", 0, CARD["price"]), ("1.json", 1, "N/A"), ("1.json", 2, CARD["price"]),
                                                                 ("4.json", 0, "N/A")]
    assert values(offers.drop_empty_offers(flat), "source_file", "offer_pos") == [("1.json", 0), ("1.json", 2)]


def test_curated_offer_has_typed_fields_and_a_stable_id(snapshots, destinations):
    row = offers.curate_offers(snapshots, destinations).where("source_file = '1.json' and offer_pos = 2").first()
    expected = {"search_date": dt.date(2025, 1, 2), "departure_time": "06:00", "arrival_time": "07:45+1", "duration": 870, "price": 1191.0,
                "is_direct": False, "destination_airport": "DUB", "hand_baggage": None, "layover_duration": 130, "airlines": "Air One",
                "flight_connection_company": "Air Two", "flight_arrival_with_time": dt.datetime(2025, 3, 2, 7, 45), "days_until_flight": 58,
                "day_of_week": "Saturday", "second_flight_duration": 740}
    assert {name: row[name] for name in expected} == expected
    digest = hashlib.md5(b"2025-01-02_2025-03-01_BOD_DUB_06:00_07:45+1").hexdigest()
    assert row.flight_id == int(digest[:15], 16)
    assert row.distance_km == pytest.approx(1000, rel=0.1)


def test_raw_offers_need_a_complete_header(snapshots):
    assert offers.raw_offers_of_busiest_destination(snapshots).count() == 3
    with pytest.raises(PySparkException, match="missing a required field"):
        offers.raw_offers_of_busiest_destination(snapshots.where("source_file = '4.json'")).collect()


def test_geography_comes_from_the_catalog(snapshots, stored, destinations):
    assert values(geography.geocode_snapshots(snapshots, destinations), "source_file", "country", "lat")[::3] == [
        ("1.json", "Ireland", 53.42), ("4.json", None, None)]
    fresh = geography.refresh_geography(stored, destinations)
    assert values(geography.repair_geography(stored, destinations), "destination", "rows_corrected") == [("DUB", 4)]
    assert geography.repair_geography(fresh, destinations).count() == 0


def test_search_url_names_route_and_day(spark):
    grid = spark.createDataFrame([("BOD", "DUB", dt.date(2025, 3, 1))], "origin string, destination string, flight_date date")
    assert searches.search_urls(grid, "https://a%b.test").first().url == "https://a%b.test/flights/BOD-DUB/2025-03-01?sort=bestflight_a"


def test_a_clock_is_parsed_once_for_all_labels(spark):
    typed = offers.typed_offer_columns(offers.flatten_offers(table(spark, schema.SNAPSHOTS, [{**HEADER, "flights": [CARD]}])))
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(calendar.DEPARTURE_CLOCK) == 2  # for the hour and the timestamp
    row = typed.first()
    assert (row.departure_period, row.duration, row.layover_duration) == ("morning", 870, 130)
    assert (row.flight_date_with_time, row.flight_arrival_with_time) == (dt.datetime(2025, 3, 1, 6), dt.datetime(2025, 3, 2, 7, 45))


def test_code_for_offers_is_short_enough_to_be_compiled(spark, snapshots, destinations, capsys):
    # Java only interprets methods of more than 8,000 bytes, which takes twice as long
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        offers.curate_offers(snapshots, destinations).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert 0 < max(sizes) < 8000
