"""Fares known before a search and on nearby dates, against loops over small made-up tables."""

import datetime as dt
import random

from farelens.operators.fare_lookup import fare_known_at_search, flexible_date_fares

START = dt.datetime(2025, 1, 1)
SEARCHES = "source_path string, origin string, destination string, flight_date date, searched_at timestamp_ntz, fare double"


def test_each_search_gets_the_latest_earlier_fare(spark):
    pick = random.Random(3)
    def moment():
        return None if pick.random() < 0.05 else START + dt.timedelta(hours=6 * pick.randrange(60))
    def key():
        return "BOD", pick.choice(["AAA", "BBB"]), pick.choice([None, dt.date(2025, 6, 1), dt.date(2025, 6, 2)])
    history = [(*key(), moment(), pick.choice([None, 50.0, 60.0, 70.0])) for _ in range(70)]
    history += history[:20]
    searches = [(f"s{i}", *key(), moment(), pick.choice([None, 55.0, 65.0])) for i in range(150)]
    stored = spark.createDataFrame(history, "origin string, destination string, flight_date date, search_date_with_hour timestamp_ntz, price double")
    got = {row.source_path: tuple(row)[1:] for row in fare_known_at_search(spark.createDataFrame(searches, SEARCHES), stored).collect()}
    known = 0
    for path, origin, destination, day, at, fare in searches:
        seen = [(t, -p) for o, d, f, t, p in history if (o, d, f) == (origin, destination, day) and day and at and t and p and t < at]
        when, price = max(seen, default=(None, None))
        price = price and -price
        known += price is not None
        assert got.pop(path) == (fare, when, price, fare - price if fare and price else None)
    assert not got and known > 50


def test_nearby_dates_with_ties_and_gaps(spark):
    pick = random.Random(5)
    days = {(d, START.date() + dt.timedelta(days=n)): float(pick.randint(50, 56)) for d in ("AAA", "BBB") for n in range(80) if pick.random() < 0.7}
    fares = spark.createDataFrame([("BOD", d, day, price, "x") for (d, day), price in days.items()], "origin string, destination string, flight_date date, price double, saving string")
    got = flexible_date_fares(fares).collect()
    assert len(got) == len(days)
    for row in got:
        best = min((price, abs((day - row.flight_date).days), day) for (d, day), price in days.items()
                   if d == row.destination and abs((day - row.flight_date).days) <= 3)
        assert (row.best_price, row.best_flight_date, row.saving) == (best[0], best[2], row.price - best[0])
