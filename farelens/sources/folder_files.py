"""Tables written with one directory per folder, where folders can number in the hundreds of thousands.

Spark's own writers create each file and directory through Hadoop.  On a local or mounted disk, Hadoop starts a process
each time, only to set permissions, which takes far longer than writing a folder's few rows.  There the tasks
write their files through Arrow.  In any other store, Spark's writers do the work.

The layout is the same either way: ``<column>=<folder>`` directories that Spark's readers turn back into a column.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import chain, groupby
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS = "_rows/per_folder"  # hidden from readers of the table
NO_FOLDER = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

Write = Callable[[pa.RecordBatch], None]


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let this session list many directories with a few tasks per core, not with up to 10,000 tasks.

    Starting so many tasks takes longer than listing.  The setting stays, because a table is listed once it is read.
    """
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it isn't on a local or mounted disk."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = urlparse(store.makeQualified(folder).toUri().toString())
    return unquote(full.path) if full.scheme == "file" else None


def directory_name(column: str, folder: str | None) -> str:
    """The directory of ``folder``, as Spark names it."""
    return f"{column}={ESCAPED.sub(lambda found: f'%{ord(found[0]):02X}', folder) if folder else NO_FOLDER}"


@contextmanager
def parquet_file(path: str, schema: pa.Schema) -> Iterator[Write]:
    with pq.ParquetWriter(path, schema, store_schema=False) as out:
        yield out.write_batch


def text_file(header: str) -> Callable[[str, pa.Schema], AbstractContextManager[Write]]:
    """Files of text lines, from batches with one column, below a ``header`` line."""
    @contextmanager
    def opened(path: str, schema: pa.Schema) -> Iterator[Write]:
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f"{header}\n")
            yield lambda batch: out.writelines(f"{line}\n" for line in batch[0].to_pylist())

    return opened


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Slices of ``batches`` with one folder each, without its column."""
    for batch in batches:
        runs, rows, start = pc.run_end_encode(batch[column]), batch.drop_columns([column]), 0
        for folder, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield folder, rows.slice(start, end - start)
            start = end


def write_folders(df: DataFrame, root: str, column: str, suffix: str = ".parquet",
                  opened: Callable[[str, pa.Schema], AbstractContextManager[Write]] = parquet_file) -> None:
    """Add the rows of ``df`` to the directories of their folders below the local path ``root``, and count them per folder.

    The rebalance hint gathers a folder in few tasks and splits a very large one.  A task that runs again replaces its own
    files.  A file gets its final name once it is complete, and readers skip it before.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, counts = TaskContext.get(), Counter()
        # an empty name and a missing one share a directory
        for folder, runs in groupby(_runs(batches, column), lambda run: run[0] or None):
            first = next(runs)
            directory = f"{root}/{directory_name(column, folder)}"
            os.makedirs(directory, exist_ok=True)
            hidden = f"{directory}/_{task.taskAttemptId()}{suffix}"
            with opened(hidden, first[1].schema) as add:
                for name, rows in chain([first], runs):
                    add(rows)
                    counts[name] += rows.num_rows
            os.replace(hidden, f"{directory}/part-{task.partitionId():05d}{suffix}")
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["folder", "rows"])

    gathered = df.hint("rebalance", column).sortWithinPartitions(column)
    gathered.mapInArrow(write, "folder string, rows long").write.mode("overwrite").parquet(f"file://{quote(root)}/{COUNTS}")


def write_table(df: DataFrame, path: str, column: str) -> None:
    """Replace the Parquet table at ``path`` by ``df``, partitioned by ``column``."""
    root = local_path(df.sparkSession, path)
    rows = df.limit(0) if root else df.hint("rebalance", column)
    rows.write.mode("overwrite").partitionBy(column).parquet(path)
    if root:
        write_folders(df, root, column)


def rows_written(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ``folder`` below ``root``, as counted by :func:`write_folders`."""
    counts = spark.read.schema("folder string, rows long").parquet(f"file://{quote(root)}/{COUNTS}")
    return counts.groupBy("folder").agg(F.sum("rows").alias("rows"))
