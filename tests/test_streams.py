"""Streaming jobs: a restart neither loses nor repeats rows, and the result equals the batch job."""

import datetime as dt
import json
import uuid
from farelens.streaming import route_prices

T0 = dt.datetime(2025, 1, 1, 9, 0)


def snapshot_body(dest, day, prices):
    # made-up snapshot for the test
    return json.dumps({"search_date": f"{day} 08:00:00", "flight_date": "2025-03-01", "origin": "BOD",
                       "destination": dest, "destination_city": dest.title(), "url": "https://fares.example.test/x",
                       "flights": [{"price": p, "departure_time": "07:00 – 09:00", "duration": "2h"} for p in prices]})


def run_dirs(spark):
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    run = f"{root.rstrip('/')}/stream-tests/{uuid.uuid4().hex}"
    return f"{run}/landing", f"{run}/output", f"{run}/checkpoint"


def land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_route_prices_restart_equals_batch(spark):
    from farelens import schema
    landing, output, checkpoint = run_dirs(spark)
    names = schema.SNAPSHOTS.names
    card_fields = schema.SNAPSHOTS["flights"].dataType.elementType.names
    rows = []
    searches = [("DUB", "2025-01-01", ["100 €", "200 €"]), ("DUB", "2025-01-01", ["N/A"]), ("LIS", "2025-01-02", ["50 €"]),
                ("DUB", "2024-12-01", ["80 €"]), ("LIS", "bad day", ["70 €"]), ("LIS", "2025-01-02", []), ("OPO", "2025-01-02", [])]
    for k, (dest, day, prices) in enumerate(searches):
        cards = [{f: (p if f == "price" else None) for f in card_fields} for p in prices]
        values = {"source_path": f"f/{k}.json", "source_folder": "f", "source_file": f"{k}.json",
                  "landed_at": T0 + dt.timedelta(hours=k), "search_date": f"{day} 08:00:00",
                  "flight_date": "2025-03-01", "origin": "BOD", "destination": dest, "destination_city": dest,
                  "url": "u", "flights": cards}
        rows.append(tuple(values.get(n) for n in names))
    snaps = spark.createDataFrame(rows, schema.SNAPSHOTS)
    # the late search (old day, landed last) arrives after the restart
    land(snaps.where("landed_at < timestamp'2025-01-01 11:00:00'"), landing)
    route_prices.run_route_prices(spark, landing, output, checkpoint)
    land(snaps.where("landed_at >= timestamp'2025-01-01 11:00:00'"), landing)
    result = route_prices.run_route_prices(spark, landing, output, checkpoint)
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in result.collect()}
    assert got == {("DUB", "2025-01-01"): (3, 2, 100.0, 150.0), ("LIS", "2025-01-02"): (1, 1, 50.0, 50.0),
                   ("DUB", "2024-12-01"): (1, 1, 80.0, 80.0), ("OPO", "2025-01-02"): (0, 0, None, None)}
    batch = route_prices._summary(route_prices.route_price_state(snaps))
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, result.collect()), key=str)
