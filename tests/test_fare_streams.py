"""Fare alerts and collection sessions: any cut into batches and any restart give the result of a plain loop."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farelens import schema
from farelens.streaming import collection_gaps, fare_alerts
from farelens.streaming.route_prices import snapshot_stream

START = dt.datetime(2025, 1, 1)


def made_up_snapshots(spark, count=120):
    """Searches in order of arrival, with repeated fares, missing prices and times, and late ones."""
    pick, rows = random.Random(7), []
    for i in range(count):
        fares = [pick.choice(["90 €", "75€", "120 €", "N/A", "60 €", "1 050 €"]) for _ in range(pick.randint(0, 3))]
        searched = START + dt.timedelta(hours=7 * i - pick.choice([0, 0, 0, 60]) + (i // 40) * 50)
        rows.append((f"f/{i:04}", START + dt.timedelta(hours=i // 2), "BOD", pick.choice(["AAA", "AAA", "BBB"]),
                     pick.choice(["2025-06-01", "2025-06-02", "soon"]), f"{searched:%Y-%m-%d %H:%M:%S}" if pick.random() > 0.05 else "today", fares))
    df = spark.createDataFrame(rows, "source_path string, landed_at timestamp, origin string, destination string, flight_date string, search_date string, prices array<string>")
    cards = F.transform("prices", lambda p: F.struct(*[(p if f.name == "price" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.RAW_OFFER]))
    missing = [F.lit(None).cast("string").alias(c) for c in ("source_folder", "source_file", "destination_city", "url")]
    return df.select("*", cards.alias("flights"), *missing).select(*schema.SNAPSHOTS.names), rows


def fare_of(prices):
    found = [float(p.replace("€", "").replace(" ", "").replace(" ", "")) for p in prices if p != "N/A"]
    return min(found, default=None)


@pytest.mark.parametrize("cuts", [[120], [31, 77, 120]])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, cuts):
    snapshots, rows = made_up_snapshots(spark)
    lows, want = {}, []
    for path, _, origin, destination, day, _, prices in rows:
        fare, key = fare_of(prices), (origin, destination, day)
        if fare is None or day == "soon":
            continue
        if fare < lows.get(key, fare):
            want.append((path, origin, destination, dt.date.fromisoformat(day), fare, lows[key]))
        lows[key] = min(fare, lows.get(key, fare))
    landing, start = f"{tmp_path}/landing", 0
    for end in cuts:  # every cut is a restart
        snapshots.where(F.col("source_path").between(f"f/{start:04}", f"f/{end - 1:04}")).repartition(3).write.mode("append").parquet(landing)
        got = fare_alerts.run_fare_alerts(spark, snapshot_stream(spark, landing, 100), f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
        start = end
    again = fare_alerts.run_fare_alerts(spark, snapshot_stream(spark, landing, 100), f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    assert len(want) > 3 and sorted(map(tuple, got.collect())) == sorted(want) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("in_order", [True, False])
def test_sessions_do_not_depend_on_arrival(spark, tmp_path, in_order):
    snapshots, rows = made_up_snapshots(spark)
    times = {}
    for _, _, _, destination, _, searched, _ in rows:
        if searched != "today":
            times.setdefault(destination, []).append(dt.datetime.fromisoformat(searched))
    want = []
    for destination, stamps in times.items():
        last = None
        for stamp in sorted(stamps):
            if last is None or stamp - last > dt.timedelta(days=1):
                want.append([destination, stamp, stamp, 0, last and (stamp - last).total_seconds() / 3600])
            want[-1][2], want[-1][3], last = stamp, want[-1][3] + 1, stamp
    landing = f"{tmp_path}/landing"
    for part in (0, 1, 2) if in_order else (2, 0, 1):
        snapshots.where(F.substring("source_path", 3, 4).cast("int").between(40 * part, 40 * part + 39)).write.mode("append").parquet(landing)
        got = collection_gaps.run_collection_gaps(spark, snapshot_stream(spark, landing), f"{tmp_path}/gaps", f"{tmp_path}/checkpoint")
    assert len(want) > 4 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want))


def test_searches_a_day_apart_share_a_session(spark):
    stamps = ["2025-01-01 10:00:00", "2025-01-02 10:00:00", "2025-01-03 10:00:01"]
    searches = spark.createDataFrame([("AAA", s) for s in stamps], "destination string, search_date string")
    got = collection_gaps.with_gaps(collection_gaps.collection_sessions(searches)).orderBy("session_start").collect()
    assert [(row.n_searches, row.gap_hours) for row in got] == [(2, None), (1, pytest.approx(24 + 1 / 3600))]
