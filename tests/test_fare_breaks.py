"""Level shifts against all possible cuts of short series."""

import datetime as dt
import itertools

import numpy as np

from farelens.operators.fare_breaks import cut_places, fare_breaks


def best_cuts(levels):
    n = len(levels)
    price = np.mean(np.diff(levels) ** 2) * np.log(n)
    totals = {}
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            totals[cuts] = sum(((part - part.mean()) ** 2).sum() for part in np.split(levels, cuts)) + price * k
    lowest = min(totals.values())
    return list(min((len(cuts), cuts) for cuts, total in totals.items() if total <= lowest + 1e-6)[1])


def test_cuts_are_the_best_ones():
    draw, found = np.random.default_rng(2), 0
    for n in (2, 3, 5, 8, 11):
        for _ in range(25):
            levels = draw.integers(0, 3, n) + 12.0 * (np.arange(n) >= draw.integers(0, n)) - 9.0 * (np.arange(n) >= draw.integers(0, n))
            assert cut_places(levels) == best_cuts(levels)
            found += len(best_cuts(levels))
    assert found > 40
    assert cut_places(np.full(300, 99.9)) == cut_places(np.array([5.0])) == []


def test_a_planted_shift_is_found(spark):
    day, noise = dt.date(2025, 1, 1), np.random.default_rng(1).normal(0, 3, 200)
    rows = [("BOD", "AAA", day + dt.timedelta(days=k), float(noise[k] + (100 if k < 120 else 130))) for k in range(200)]
    rows += [("BOD", "BBB", day + dt.timedelta(days=k), 0.0 if k < 20 else 50.0) for k in range(40)]
    got = {row.destination: row for row in fare_breaks(spark.createDataFrame(rows, "origin string, destination string, day date, level double")).collect()}
    assert got["AAA"].break_day == day + dt.timedelta(days=120) and abs(got["AAA"].change - 0.3) < 0.02
    assert (got["BBB"].break_day, got["BBB"].level_after, got["BBB"].change) == (day + dt.timedelta(days=20), 50.0, None)
    assert len(got) == 2
