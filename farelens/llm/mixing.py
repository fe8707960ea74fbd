"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words.  As long as a whole pass over the source fits into what is left of
its target, every document is taken once (an epoch).  The rest is drawn: each document gets an
exponential key, divided by its quality weight, and documents are taken in key order until their
prefix sum fills the budget.  One more document, the one that fits the gap best, then closes it.

Keys are binned, so only the rows of the bin where a source's budget ends are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from farelens.llm.shared import WORD, stored

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
KEY_BINS = 1024
SEED = 17


def source_targets(sizes: DataFrame, share: float = SHARE, most_epochs: int = MOST_EPOCHS,
                   weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the ``target`` of each source in words.

    Sources in code-point order, null last, have the ``weights`` in turn and divide ``share`` times the
    total size.  A target stops at ``most_epochs`` times its source's size, and the others divide the
    excess by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    sizes = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
             .withColumn("most", F.col("source_size") * F.lit(most_epochs)))
    # sources fill up in the order of most / weight; the first that isn't full sets the
    # level for all, and it is the highest of those that stay below their own source's limit
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_ = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(whole) * F.lit(float(share))
    sizes = sizes.withColumn("level", (budget - full) / open_)
    level = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(whole)
    return (sizes.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def _exponential_key(seed: int, weight: Column, *identity: str) -> Column:
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / weight


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, row_id: str | None = None,
                share: float = SHARE, most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``) with how often the mix takes it.

    ``quality`` (``doc_id``, ``quality`` 0 or 1) makes documents known to be good twice as likely, and
    known to be bad half as likely, as all others in the drawn part.  Sizes are words; a null text has
    none.  A null source is a source of its own.  Rows repeated with the same id and text share a key and
    are drawn one after the other.  Other columns are ignored.  An empty table gives an empty result, and
    the same input always gives the same mix.

    Returns ``row_number`` (the column ``row_id`` of the input if named), ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``times``.
    """
    number = F.col(row_id) if row_id else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row_number"), "doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("content"))
    weight = F.lit(1.0)
    if quality is not None:
        known = quality.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        rows = rows.join(known, "doc_id", "left")
        weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    key = _exponential_key(seed, weight, "doc_id", "content")
    rows = rows.withColumn("key", key).withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS).cast("int"))
    rows = stored(rows.select("row_number", "doc_id", "source", "size", "key", "bin"), "sizes")

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), share, most_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))

    # the bin in which each source's budget ends, and what is left of the budget there
    by_source = lambda *order: Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ends = (rows.groupBy("source", "bin").agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(by_source("bin"))).alias("b")
            .join(targets.alias("t"), F.expr("b.source <=> t.source"))
            .where("upto > budget").groupBy("t.source")
            .agg(F.min(F.struct("bin", (F.col("budget") - F.col("upto") + F.col("size")).alias("left"))).alias("end")))
    plan = stored(targets.alias("t").join(ends.alias("e"), F.expr("t.source <=> e.source"), "left")
                  .select("t.*", "end.bin", "end.left").withColumnsRenamed({"source": "of", "bin": "end_bin"}), "targets")
    rows = rows.join(plan, F.expr("source <=> of")).drop("of")
    cut = (rows.where("bin = end_bin")
           .withColumn("upto", F.sum("size").over(by_source("key", "row_number")))
           .where("upto <= left").select("row_number", "source", "size"))
    cut = stored(cut, "last-bin")

    # one more document closes the gap that whole documents leave
    filled = cut.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("filled"))
    gap = F.col("left") - F.coalesce("filled", F.lit(0))
    closing = (rows.where("bin >= end_bin and size > 0").join(cut.select("row_number"), "row_number", "left_anti")
               .join(filled, F.expr("source <=> of"), "left")
               .where(F.abs(F.col("size") - gap) < gap)
               .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - gap), "key", "row_number")).alias("best"))
               .select("best.row_number"))
    drawn = stored(cut.select("row_number").unionByName(closing).withColumn("drawn", F.lit(1)), "drawn")
    extra = F.when(F.col("size") == 0, 0).when(F.col("bin") < F.col("end_bin"), 1).otherwise(F.coalesce("drawn", F.lit(0)))
    return rows.join(drawn, "row_number", "left").select(
        "row_number", "doc_id", "source", "size", "source_size", "target", (F.col("epochs") + extra).cast("int").alias("times"))


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mix = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
