"""Cleaning of display text: missing markers, prices, clocks, durations, labels."""

from pyspark.sql import functions as F

from farelens.functions import text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_missing_to_null(spark):
    got = one_col(spark, [" N/A ", "", "   ", None, " Paris ", "n/a", " "], text.missing_to_null)
    assert got == [None, None, None, None, "Paris", "n/a", " "]


def test_missing_to_null_is_idempotent(spark):
    values = ["  a b ", "N/A", "x"]
    once = one_col(spark, values, text.missing_to_null)
    twice = one_col(spark, values, lambda c: text.missing_to_null(text.missing_to_null(c)))
    assert once == twice


def test_parse_price(spark):
    values = ["1 191 €", "49€", "1 234 €", "12,50 €", "N/A", "", None, "12d", "7.5 €", "€"]
    assert one_col(spark, values, text.parse_price) == [1191.0, 49.0, 1234.0, None, None, None, None, None, 7.5, None]


def test_schedule_parts(spark):
    df = spark.createDataFrame([(0, "06:00 – 07:45+1"), (1, "22:10-23:55"), (2, "06:00"), (3, "N/A"),
                                (4, "06:00 – "), (5, "1 - 2 - 3")], "i int, v string")
    dep, arr = text.schedule_parts("v")
    got = [tuple(r) for r in df.orderBy("i").select(dep, arr).collect()]
    assert got == [("06:00", "07:45+1"), ("22:10", "23:55"), (None, None), (None, None), (None, None), (None, None)]


def test_parse_minutes(spark):
    values = ["14h 30min", "1h30", "45min", "2h", "N/A", None, "0h 5min", "abc"]
    assert one_col(spark, values, text.parse_minutes) == [870, 90, 45, 120, None, None, 5, None]


def test_layover_title(spark):
    values = ["escale de 2h 10min à Paris", "Escale de 45min", "escale de 2h\n", "escale de  1h\n à\n", "direct", None]
    assert one_col(spark, values, text.layover_title) == ["2h 10min", "45min", "2h\n", "1h\n", "direct", None]


def test_strict_boolean(spark):
    values = ["true", "false", "True", "FALSE", "1", "", None]
    assert one_col(spark, values, text.strict_boolean) == [True, False, None, None, None, None, None]


def test_canonical_fare_class(spark):
    values = ["Tarif Light", "ÉCONOMIQUE", "economique", "PREMIÈRE", "  Flex ", "Saver", "N/A", "", None]
    expected = ["Light", "Economy", "Economy", "First", "Flex", "Saver", None, None, None]
    assert one_col(spark, values, text.canonical_fare_class) == expected


def test_stops_label_is_direct(spark):
    values = ["Direct", "1 escale", "2 escales", None]
    assert one_col(spark, values, text.stops_label_is_direct) == [True, False, False, True]
