"""Whitening of vectors by the covariance of their distinct values and how often each occurs.

Equal vectors are grouped first.  The covariance is a weighted product of the centred distinct vectors,
each weighing as often as it occurs, or once.  Every distinct vector is projected once, and the rows get
their result by a join.  Vectors are whole numbers, so equality, means and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelens.llm.shared import join_groups, stored, summed

COMPONENTS = 32
#: Embedding entries are cut to steps of 1/64 and shifted to positive numbers.
STEPS, SHIFT = 64, 1_000_000
#: A component whose variance is below this share of the largest one has none.
NO_VARIANCE = 1e-13


def _grid(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The lists of ``column`` as rows of a matrix."""
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums`` in whole numbers, without the large product ``n * x``."""
    return n * (x - sums // n) - sums % n


def _squares(rows: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of each row."""
    largest = int(np.abs(rows).max(initial=0))
    if largest**2 * rows.shape[1] >= 1 << 63:
        rows = rows.astype(object)
    return [Decimal(int(total)) for total in (rows * rows).sum(axis=1)]


def _covariance(vectors: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], n: int, width: int) -> np.ndarray:
    """The covariance of weighted ``vectors``, whose distances from their mean ``centred`` gives."""
    def product(batch: pa.RecordBatch) -> np.ndarray:
        rows = centred(batch)
        return (rows * batch["weight"].to_numpy()[:, None]).T @ rows

    return summed(vectors, product, (width, width)) / n


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, repeats_count: bool = True) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``x`` array<bigint>) with its whitened components.

    Components are the unit eigenvectors of the covariance with the largest eigenvalues, at most ``components``,
    in falling order.  With ``repeats_count`` a repeated vector weighs as often as it occurs, else once.  Null
    vectors, those with a null entry, and those of another length than most (the longer one on ties) are left
    out.  Repeated rows give repeated results; other columns are ignored.  A component without variance is
    NULL in ``whitened``.  An empty table gives an empty result.

    Returns ``vec_id``, ``n`` (total weight), ``deviation`` (squared distance of ``n * x`` from the sum of all vectors),
    ``whitened`` and ``explained`` (arrays with an entry per component; the latter are shares of the total
    variance) and ``identity_error``, the largest deviation of the result's own covariance from the identity.
    """
    spark = vectors.sparkSession
    # two hashes with different seeds, 128 bits together, name a vector in the last join
    name = F.struct(F.xxhash64("x"), F.xxhash64(F.lit("second"), "x"))
    rows = stored(vectors.where("x is not null and not exists(x, entry -> entry is null)").select("vec_id", "x", name.alias("name")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    result = f"vec_id {dict(vectors.dtypes)['vec_id']}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if lengths is None or not lengths["width"]:
        return spark.createDataFrame([], result)
    width = lengths["width"]
    distinct = rows.where(F.size("x") == width).groupBy("name", "x").agg(F.count("*").alias("times"))
    distinct = stored(distinct.withColumn("weight", F.col("times") if repeats_count else F.lit(1).cast("long")), "distinct")

    def total(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch["weight"].to_numpy()
        return np.append(weight @ _grid(batch, "x"), weight.sum())

    *sums, n = summed(distinct, total, (width + 1,), int).tolist()
    sums = np.array(sums)

    covariance = _covariance(distinct, lambda batch: _deviations(_grid(batch, "x"), n, sums) / n, n, width)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    explained = (values / np.trace(covariance) if covariance.any() else np.zeros(len(values))).tolist()
    real = values > NO_VARIANCE * max(values[0], np.finfo(float).tiny)
    scaled = directions[:, real] / np.sqrt(values[real])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = _deviations(_grid(batch, "x"), n, sums)
            whitened = np.full((len(batch), len(values)), np.nan)
            whitened[:, real] = deviations / n @ scaled
            lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel(), from_pandas=True), len(values)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["name"], batch["times"], batch["weight"], pa.array(_squares(deviations), pa.decimal128(38)), lists],
                                             ["name", "times", "weight", "deviation", "whitened"])

    kept = distinct.schema["name"].dataType.simpleString()
    projected = stored(distinct.mapInArrow(project, f"name {kept}, times long, weight long, deviation decimal(38,0), whitened array<double>"), "whitened")

    def real_part(batch: pa.RecordBatch) -> np.ndarray:
        return _grid(batch, "whitened")[:, real].astype(float)

    mean = summed(projected, lambda batch: batch["weight"].to_numpy() @ real_part(batch), (int(real.sum()),)) / n

    own = _covariance(projected, lambda batch: real_part(batch) - mean, n, len(mean))
    error = float(np.abs(own - np.eye(len(mean))).max(initial=0))

    rows = rows.where(F.size("x") == width).select("vec_id", "name")
    joined = join_groups(rows, projected.drop("weight"), "name", distinct.agg(F.sum("times")).first()[0])
    return joined.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """Whitened components of every embedding without missing or infinite entries, one row each."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where("not exists(embedding, entry -> isnan(entry) or abs(entry) = double('infinity'))")
    steps = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS) + SHIFT)
    whitened = whiten_vectors(table.select("vec_id", steps.alias("x")))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return whitened.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
