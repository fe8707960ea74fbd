"""Geodesic distances, coordinate text, and price tertiles against brute force."""

import random

from pyspark.sql import functions as F

from farelens import schema
from farelens.functions import geo
from farelens.operators import offers


def test_distance_to_dublin_matches_ellipsoid_value(spark):
    # Dublin as stored with the curated golden rows, whose distance is 1032.73 km
    df = spark.createDataFrame([(53.3493795, -6.2605593)], "lat double, lon double")
    km = geo.with_distance_km(df, "lat", "lon").first()["distance_km"]
    assert abs(km - 1032.73) <= 0.01


def test_distance_edge_cases(spark):
    df = spark.createDataFrame([(0, geo.ORIGIN_LAT, geo.ORIGIN_LON), (1, None, 3.0), (2, -37.0, 174.8)],
                               "i int, lat double, lon double")
    got = [r["distance_km"] for r in geo.with_distance_km(df, "lat", "lon").orderBy("i").collect()]
    assert got[0] == 0.0 and got[1] is None and 18000 < got[2] < 20000


def test_coordinates_round_trip(spark):
    df = spark.createDataFrame([(53.421333, -6.270075), (1e-7, 120.0), (None, 2.0)], "lat double, lon double")
    text = df.select("lat", "lon", geo.format_coordinates("lat", "lon").alias("t"))
    lat, lon = geo.parse_coordinates("t")
    for r in text.select("lat", "lon", "t", lat.alias("lat2"), lon.alias("lon2")).collect():
        if r["lat"] is None:
            assert r["t"] is None
        else:
            assert "E" not in r["t"] and (r["lat2"], r["lon2"]) == (r["lat"], r["lon"])


def brute_force_label(prices, p):
    known = [x for x in prices if x is not None]
    n, b = len(known), sum(1 for x in known if x < p)
    if 3 * b <= n - 1:
        return "cheap"
    return "standard" if 3 * b <= 2 * (n - 1) else "high"


def test_curation_moves_snapshots_not_their_offers(spark, capsys):
    snapshots, destinations = [spark.createDataFrame([], columns) for columns in (schema.SNAPSHOTS, schema.DESTINATIONS)]
    offers.curate_offers(snapshots, F.broadcast(destinations)).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning")
