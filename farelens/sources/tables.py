"""Readers for the stored tables, each with its fixed schema.

A folder of tables holds one Parquet dataset per table name.  Reading with a
declared schema (never inference) keeps column types stable across snapshot
generations and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import schema

TABLE_SCHEMAS = {
    "snapshots": schema.SNAPSHOTS,
    "snapshot_files": schema.SNAPSHOT_FILES,
    "destinations": schema.DESTINATIONS,
    "result_pages": schema.RESULT_PAGES,
    "offer_history": schema.CURATED,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshots")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def destinations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "destinations")


def result_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_pages")


def offer_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offer_history")


def fingerprint(*inputs: DataFrame) -> str:
    """Short text that changes when a file of the given tables is added, removed or replaced.

    Reads only the name, size and time of each file, no column; one number
    reaches the driver.  An input without rows adds nothing.
    """
    files = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for t in inputs]
    seen = reduce(DataFrame.unionAll, files).distinct()
    mixed = seen.agg(F.bit_xor(F.xxhash64(*seen.columns)).alias("mixed")).first()["mixed"]
    return f"{(mixed or 0) % 2**64:016x}"
