"""What jobs write: exact CSV exports, versions that follow their inputs, folders that outlive a session."""

from farelens import schema
from farelens.session import checkpoint_root
from farelens.sources import tables


def test_fingerprint_changes_with_the_files_of_a_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(5).write.parquet(path)
    first = tables.fingerprint(spark.read.parquet(path))
    assert tables.fingerprint(spark.read.parquet(path)) == first
    spark.range(5).write.mode("append").parquet(path)
    assert tables.fingerprint(spark.read.parquet(path)) != first


def test_work_folder_is_the_configured_one(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")
