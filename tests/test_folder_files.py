"""Tables with one directory per folder: names, contents and counts."""

from datetime import datetime

from pyspark.sql import functions as F

from farelens import schema
from farelens.sources import folder_files

# made up for the test, with characters that a directory name can't hold
FOLDERS = ["DUB_01", "a/b=c %41", "été 'x'", "{1}[2]^?", None, ""]


def offers(spark):
    rows = [(i, folder, datetime(2025, 1, 1, i), None if i % 2 else "x\ny") for i, folder in enumerate(FOLDERS * 3)]
    return spark.createDataFrame(rows, "offer_pos int, source_folder string, at timestamp_ntz, text string")


def kept(df):
    return sorted((r.offer_pos, r.source_folder or None, r.at, r.text) for r in df.collect())


def test_table_reads_back_and_equals_the_layout_of_spark(spark, tmp_path):
    df = offers(spark)
    folder_files.write_table(df, str(tmp_path / "new"), "source_folder")
    folder_files.write_table(df, str(tmp_path / "new"), "source_folder")  # a second run replaces the first
    df.write.partitionBy("source_folder").parquet(str(tmp_path / "spark"))
    names = [{p.name for p in (tmp_path / kind).glob("source_folder=*")} for kind in ("new", "spark")]
    assert names[0] == names[1] and len(names[0]) == 5
    assert kept(spark.read.schema(df.schema).parquet(str(tmp_path / "new"))) == kept(df)


def test_files_are_not_created_through_hadoop_on_a_local_disk(spark, tmp_path):
    folder_files.write_table(offers(spark), str(tmp_path / "t"), "source_folder")
    files = [p.name for p in (tmp_path / "t").glob("source_folder=*/*")] + [p.name for p in (tmp_path / "t").glob("source_folder=*/.*")]
    assert files and not [name for name in files if name.endswith(".crc")]  # Hadoop adds a checksum file to each
    assert folder_files.local_path(spark, str(tmp_path / "a b")) == folder_files.local_path(spark, f"file://{tmp_path}/a b") == f"{tmp_path}/a b"


def test_a_large_folder_spreads_over_tasks_and_loses_no_row(spark, tmp_path):
    df = spark.range(40_000).select(F.when(F.col("id") % 10 > 0, "big").otherwise(F.col("id").cast("string")).alias("source_folder"), "id")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        folder_files.write_table(df, str(tmp_path / "t"), "source_folder")
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert len(list((tmp_path / "t" / "source_folder=big").glob("part-*"))) > 1
    back = spark.read.schema("source_folder string, id long").parquet(str(tmp_path / "t"))
    assert back.agg(F.count("*"), F.countDistinct("id")).first() == (40_000, 40_000)
    assert folder_files.rows_written(spark, str(tmp_path / "t")).where("folder = 'big'").first().rows == 36_000
