"""Spark session helpers and the shared work folder used for written tables.

Jobs that persist data (curated batches, table versions, published tables,
quarantine files, streaming checkpoints) write below one shared root.  On a
cluster that root is the folder the cluster names in ``spark.checkpoint.dir``;
it is read from the session and never invented.  Only a local session with no
checkpoint folder configured gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # coalescing keeps at least one task per core unless partitions fall below
    # this size; small tables written into many folders still use every core
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # saved result pages are tens of kilobytes each; keep Arrow batches small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "farelens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    This is the folder that ``spark.checkpoint.dir`` names, or the one set on
    the context, without the subfolder that Spark adds for each application:
    what one application wrote, the next one finds.  A local session without
    one gets a new private folder; a cluster session without one is a
    configuration error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelens-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def work_dir(spark: SparkSession, scope: str, *parts: str) -> str:
    """A folder below the shared root, separated per input ``scope``.

    ``scope`` is usually the folder of input tables, so runs over different
    inputs never share written tables or versions.
    """
    digest = hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "farelens", digest, *parts])
