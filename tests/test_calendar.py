"""Dates, clocks and calendar labels."""

import datetime as dt

from pyspark.sql import functions as F

from farelens.functions import calendar


def test_search_timestamp_and_strict_date(spark):
    df = spark.createDataFrame([(0, "2025-01-03 10:20:30", "2025-01-09"), (1, "2025-01-03", "2025-02-30"),
                                (2, None, "09/01/2025"), (3, "2025-13-03 10:20:30", "")], "i int, s string, d string")
    got = [tuple(r) for r in df.orderBy("i").select(calendar.search_timestamp("s"), calendar.strict_date("d")).collect()]
    assert got == [(dt.datetime(2025, 1, 3, 10, 20, 30), dt.date(2025, 1, 9)), (None, None), (None, None), (None, None)]


def test_departure_and_arrival_timestamps(spark):
    df = spark.createDataFrame([(0, "06:05", "07:45+1"), (1, "23:59", "00:10+2"), (2, "24:00", "25:00"),
                                (3, None, "07:00")], "i int, dep string, arr string")
    day = F.lit(dt.date(2025, 2, 28))
    got = [tuple(r) for r in df.orderBy("i").select(
        calendar.departure_timestamp(day, "dep"), calendar.arrival_timestamp(day, "arr"),
        calendar.departure_hour("dep")).collect()]
    assert got == [(dt.datetime(2025, 2, 28, 6, 5), dt.datetime(2025, 3, 1, 7, 45), 6),
                   (dt.datetime(2025, 2, 28, 23, 59), dt.datetime(2025, 3, 2, 0, 10), 23),
                   (None, None, None),
                   (None, dt.datetime(2025, 2, 28, 7, 0), None)]


def test_calendar_labels(spark):
    df = spark.createDataFrame([(0, 4, 90), (1, 5, 91), (2, 12, 180), (3, 17, 360), (4, 22, 720), (5, None, 721),
                                (6, 0, None)], "i int, h int, m int")
    got = [tuple(r) for r in df.orderBy("i").select(calendar.departure_period("h"), calendar.flight_type("m")).collect()]
    assert got == [("night", "très_court"), ("morning", "court"), ("afternoon", "court"), ("evening", "moyen"),
                   ("night", "long"), (None, "très_long"), ("night", None)]


def test_days_weekdays_and_seasons(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 6), dt.date(2025, 1, 1))], "f date, s date")
    r = df.select(calendar.days_until("s", "f"), calendar.weekday_name("f"), calendar.weekday_ordinal("f"),
                  calendar.season(F.month("f")), calendar.is_weekend(F.lit("Sunday"))).first()
    assert tuple(r) == (5, "Monday", 1, "Winter", True)


def test_airborne_minutes(spark):
    df = spark.createDataFrame([(0, 300, 60, False), (1, 300, 60, True), (2, 300, None, False), (3, 50, 60, False),
                                (4, 300, 60, None)], "i int, d int, l int, direct boolean")
    got = [r[0] for r in df.orderBy("i").select(calendar.airborne_minutes("d", "l", "direct")).collect()]
    assert got == [240, None, None, None, 240]
