"""Price factors against a direct least-squares solution, and the fare board on made-up offers."""

import datetime as dt
import random

import numpy as np
import pytest

from farelens import schema
from farelens.operators import fares

FACTORS = ["airlines", "fare_class", "checked_baggage", "is_direct", "day_of_week", "departure_period", "flight_type",
           "season", "lead_weeks"]


def test_price_factors_solve_the_penalised_least_squares(spark):
    rng = random.Random(3)
    pick = {"airlines": ["A", "B", None, "missing"], "fare_class": ["Light", "Flex"], "checked_baggage": ["0", None],
            "is_direct": [True, False], "day_of_week": ["Monday"], "departure_period": ["night", None],
            "flight_type": ["short", "long"], "days_until_flight": [-1, 3, 10, None]}
    rows = []
    for _ in range(80):
        row = {n: None for n in schema.CURATED_NAMES} | {k: rng.choice(v) for k, v in pick.items()}
        row |= {"origin": "BOD", "destination": "DUB", "price": float(rng.randint(20, 300))}
        rows.append(row)
    rows.append(rows[0] | {"price": None})
    got = fares.price_factors(spark.createDataFrame([tuple(r.values()) for r in rows], schema.CURATED)).collect()

    rows.pop()
    for row in rows:
        days = row["days_until_flight"]
        row |= {"season": None, "lead_weeks": None if days is None else str(days // 7),
                "is_direct": str(row["is_direct"]).lower()}
    levels = [(f, v) for f in FACTORS for v in {r[f] for r in rows}]
    x = np.array([[1.0] + [float(r[f] == v) for f, v in levels] for r in rows])
    y = np.array([r["price"] for r in rows]) / np.mean([r["price"] for r in rows])
    penalty = np.diag([0.0] + [1.0] * len(levels))
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ y)[1:]
    expected = {level: (sum(r[level[0]] == level[1] for r in rows), e) for level, e in zip(levels, effects)}
    assert {(r["factor"], r["level"]) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        n, effect = expected[r["factor"], r["level"]]
        assert r["n"] == n and r["effect"] == pytest.approx(effect, abs=1e-4)


def test_current_best_fare_is_the_cheapest_of_the_latest_priced_search(spark):
    early, late = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)
    day = dt.date(2025, 3, 1)
    rows = [("BOD", "DUB", day, early, 40.0, "a", 0), ("BOD", "DUB", day, late, 60.0, "c", 0),
            ("BOD", "DUB", day, late, 55.0, "c", 2), ("BOD", "DUB", day, late, 55.0, "b", 3),
            ("BOD", "DUB", day, dt.datetime(2025, 1, 3), None, "d", 0), ("BOD", None, day, early, 10.0, "e", 0),
            ("BOD", "DUB", None, late, 5.0, "f", 0)]
    offers = spark.createDataFrame(
        [(*r, "Air Test", "07:00", "09:00", 120, True, None) for r in rows],
        "origin string, destination string, flight_date date, search_date_with_hour timestamp_ntz, price double, "
        "source_path string, offer_pos int, airlines string, departure_time string, arrival_time string, duration int, "
        "is_direct boolean, fare_class string")
    got = fares.current_best_fares(offers).select("destination", "searched_at", "price", "source_path", "offer_pos")
    assert {tuple(r) for r in got.collect()} == {("DUB", late, 55.0, "b", 3), (None, early, 10.0, "e", 0)}
