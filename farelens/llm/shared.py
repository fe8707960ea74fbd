"""Tables written below the cluster's shared folder, and arrays summed over all rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelens.session import checkpoint_root

#: White space of all word and line rules: space and the control characters tab to carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
FREQUENT = 1000


def shared_path(df: DataFrame, name: str) -> str:
    """A new folder below the shared root, used by no other run."""
    return f"{checkpoint_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    What was computed survives lost executors, later steps read only the columns they need, and
    Spark knows the table's true size when it chooses a join.
    """
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, row_id: str) -> DataFrame:
    """All of ``docs`` with a unique number per row, fixed by writing the table once."""
    return stored(docs.withColumn(row_id, F.monotonically_increasing_id()), "numbered")


def summed(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type = float) -> np.ndarray:
    """The sum of the arrays that ``measure`` gives for the batches of ``df``.

    ``shape`` is their common shape, which must not depend on the number of rows: every task adds up its own
    batches, Spark adds up the tasks cell by cell, and one array reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += measure(batch)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    cells = df.mapInArrow(add, f"cell long, value {'double' if kind is float else 'long'}")
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, kind)
    total.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total


def portions(texts: list[str], characters: int) -> Iterator[list[str]]:
    """``texts`` in order, in lists of at most so many characters together; a longer text stands alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > characters:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per ``key`` and says in ``times`` how many rows hold it.

    A key with more than one in ``FREQUENT`` of the ``total`` rows would fill a task of its own.  There are at most
    ``FREQUENT`` such keys, so these groups go to every task; all others are joined by a shuffle.
    """
    frequent = F.col("times") * FREQUENT > total
    few = F.broadcast(groups.where(frequent).drop("times"))
    others = rows.join(few.select(key), key, "left_anti").join(groups.where(~frequent).drop("times").hint("merge"), key)
    return rows.join(few, key).unionByName(others)
