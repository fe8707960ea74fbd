"""Data quality profiles and the declared column tests of the offer table.

Each profile is a single aggregation pass over the table (one ``agg`` with
one expression per column), turned into rows afterwards, so its cost does not
grow with the number of columns profiled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_PROFILE_COLUMNS = ["duration", "price", "layover_duration", "distance_km", "second_flight_duration",
                           "days_until_flight"]
GEO_COLUMNS = ["origin_coordinates", "destination_coordinates", "distance_km"]
NOT_NULL_COLUMNS = ["flight_id", "origin", "destination", "flight_date", "price"]
POSITIVE_COLUMNS = ["price", "duration"]

NULL_PROFILE_SQL_TEMPLATE = "SELECT column_name, n_null FROM ({branches}) WHERE n_null > 0"

ROW_COUNTS_SQL = """
SELECT source_folder, false AS is_total, count(*) AS n_rows FROM offer_history GROUP BY source_folder
UNION ALL SELECT NULL, true, count(*) FROM offer_history
"""

GEO_COVERAGE_SQL = """
SELECT 'origin_coordinates' AS column_name, count(origin_coordinates) AS non_null, count(*) AS total FROM offer_history
UNION ALL SELECT 'destination_coordinates', count(destination_coordinates), count(*) FROM offer_history
UNION ALL SELECT 'distance_km', count(distance_km), count(*) FROM offer_history
"""

CHECK_UNIQUE_SQL = """
SELECT flight_id, count(*) AS n FROM offer_history WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1
"""

CHECK_COLUMNS_SQL = """
SELECT 'not_null' AS test, 'flight_id' AS column_name, count(*) FILTER (WHERE flight_id IS NULL) AS failures FROM offer_history
UNION ALL SELECT 'not_null', 'origin', count(*) FILTER (WHERE origin IS NULL) FROM offer_history
UNION ALL SELECT 'not_null', 'destination', count(*) FILTER (WHERE destination IS NULL) FROM offer_history
UNION ALL SELECT 'not_null', 'flight_date', count(*) FILTER (WHERE flight_date IS NULL) FROM offer_history
UNION ALL SELECT 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM offer_history
UNION ALL SELECT 'positive', 'price', count(*) FILTER (WHERE price <= 0) FROM offer_history
UNION ALL SELECT 'positive', 'duration', count(*) FILTER (WHERE duration <= 0) FROM offer_history
"""

NUMERIC_PROFILE_SQL_TEMPLATE = """
SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM offer_history
"""


def null_profile_sql(columns: list[str]) -> str:
    branches = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null FROM offer_history"
        for c in columns)
    return NULL_PROFILE_SQL_TEMPLATE.format(branches=branches)


def numeric_profile_sql() -> str:
    return " UNION ALL ".join(NUMERIC_PROFILE_SQL_TEMPLATE.format(c=c) for c in NUMERIC_PROFILE_COLUMNS)


def _stack(wide: DataFrame, structs: list) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def null_profile(offers: DataFrame) -> DataFrame:
    """Missing count per column, for the columns that have any."""
    wide = offers.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in offers.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in offers.columns]
    return _stack(wide, rows).where(F.col("n_null") > 0)


def numeric_profile(offers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, linear quartiles, max of numeric columns."""
    columns = NUMERIC_PROFILE_COLUMNS if columns is None else columns
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"std_{c}"),
                 F.min(x).alias(f"min_{c}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q_{c}"),
                 F.max(x).alias(f"max_{c}")]
    wide = offers.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"mean_{c}").alias("mean"),
                     F.col(f"std_{c}").alias("std"), F.col(f"min_{c}").alias("min"),
                     F.col(f"q_{c}")[0].alias("q25"), F.col(f"q_{c}")[1].alias("q50"),
                     F.col(f"q_{c}")[2].alias("q75"), F.col(f"max_{c}").alias("max"))
            for c in columns]
    return _stack(wide, rows)


def row_counts(offers: DataFrame, key: str = "source_folder") -> DataFrame:
    """Rows per folder plus one grand total row (folder NULL, ``is_total``)."""
    g = offers.rollup(key).agg(F.count(F.lit(1)).alias("n_rows"), F.grouping(key).alias("_g"))
    return g.select(F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col(key)).alias(key),
                    (F.col("_g") == 1).alias("is_total"), "n_rows")


def geo_coverage(offers: DataFrame) -> DataFrame:
    wide = offers.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in GEO_COLUMNS])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"), F.col("_total").alias("total"))
            for c in GEO_COLUMNS]
    return _stack(wide, rows)


def check_unique(offers: DataFrame, key: str = "flight_id") -> DataFrame:
    """Non-NULL key values present in more than one row, with their row count."""
    return (offers.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def _column_tests() -> list[tuple[str, str, object]]:
    tests = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL_COLUMNS]
    tests += [("positive", c, F.col(c).isNotNull() & (F.col(c) <= 0)) for c in POSITIVE_COLUMNS]
    return tests


def check_columns(offers: DataFrame) -> DataFrame:
    """Failure counts of the not-null and positive tests; every test appears."""
    tests = _column_tests()
    wide = offers.agg(*[F.count_if(cond).alias(f"f{i}") for i, (_, _, cond) in enumerate(tests)])
    rows = [F.struct(F.lit(t).alias("test"), F.lit(c).alias("column_name"), F.col(f"f{i}").alias("failures"))
            for i, (t, c, _) in enumerate(tests)]
    return _stack(wide, rows)


def failing_rows(offers: DataFrame) -> DataFrame:
    """Every row that fails a column test, tagged with the test and column.

    Rows of duplicated ids are included under the ``unique`` test.
    """
    tests = _column_tests()
    tags = F.filter(F.array(*[F.when(cond, F.struct(F.lit(t).alias("test"), F.lit(c).alias("column_name")))
                              for t, c, cond in tests]), lambda x: x.isNotNull())
    by_column = offers.withColumn("_tag", F.explode(tags)).select(
        "*", F.col("_tag.test").alias("test"), F.col("_tag.column_name").alias("column_name")).drop("_tag")
    dup_ids = check_unique(offers).select(F.col("flight_id").alias("_dup"))
    dups = (offers.join(dup_ids, offers["flight_id"] == dup_ids["_dup"], "left_semi")
            .withColumns({"test": F.lit("unique"), "column_name": F.lit("flight_id")}))
    return by_column.unionByName(dups)


def quality_gate(offers: DataFrame) -> DataFrame:
    """The declared tests with failure counts and a pass flag, eight rows."""
    unique = check_unique(offers).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test"), F.lit("flight_id").alias("column"), "failures")
    cols = check_columns(offers).select("test", F.col("column_name").alias("column"), "failures")
    gate = unique.unionByName(cols)
    return gate.withColumn("passed", F.col("failures") == 0)
