"""Schedule price moves against a brute-force computation over built rows."""

import datetime as dt

from farelens.operators import price_moves

D = dt.date


def test_moves_match_brute_force(spark):
    cols = "origin string, destination string, flight_date date, departure_time string, arrival_time string, " \
           "airlines string, search_date date, price double"
    base = ("BOD", "DUB", D(2025, 3, 1), "07:00", "09:00", "Aurair")
    rows = [
        (*base, D(2025, 1, 1), 120.0), (*base, D(2025, 1, 1), 100.0),   # two fares on one day: the cheaper counts
        (*base, D(2025, 1, 3), 130.0), (*base, D(2025, 1, 3), 130.0),   # repeated row
        (*base, D(2025, 1, 2), None),                                   # no price: left out
        (*base, D(2025, 1, 5), 0.0), (*base, D(2025, 1, 7), 90.0),      # zero price: no percentage after it
        ("BOD", "DUB", D(2025, 3, 1), "07:00", "09:00", None, D(2025, 1, 1), 50.0),  # no carrier: left out
        ("BOD", "LIS", D(2025, 3, 2), "10:00", "12:00", "Corvair", D(2025, 1, 4), 70.0),
    ]
    got = {(r["destination"], r["search_date"]): tuple(r)[7:] for r in
           price_moves.schedule_price_moves(spark.createDataFrame(rows, cols)).collect()}
    assert got == {
        ("DUB", D(2025, 1, 1)): (59, 100.0, 2, None, None, None),
        ("DUB", D(2025, 1, 3)): (57, 130.0, 2, D(2025, 1, 1), 30.0, 30.0),
        ("DUB", D(2025, 1, 5)): (55, 0.0, 1, D(2025, 1, 3), -130.0, -100.0),
        ("DUB", D(2025, 1, 7)): (53, 90.0, 1, D(2025, 1, 5), 90.0, None),
        ("LIS", D(2025, 1, 4)): (57, 70.0, 1, None, None, None),
    }
