"""Exact deduplication by block naming.

Every text is cut into blocks of fixed size and the distinct blocks are sorted into integer names.
Adjacent names are then paired and the pairs named the same way, until one name stands for the whole
text.  Equal names mean equal texts: no two different blocks or pairs ever share a name.

To name at scale, distinct blocks are dealt to 2^47 shelves by hash and sorted within their shelf.  A
name is the shelf's number followed by the place on it.  Almost every shelf holds one block, so only
the few crowded shelves are kept and looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from farelens.llm.shared import SPACE, stored

BLOCK_BYTES = 8192
SHELF_BITS = 47
PLACE_BITS = 16


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    runs = rf"[{SPACE}]{{2,}}|[\x09-\x0D]"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _blocks(text: Column) -> Column:
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(text) / BLOCK_BYTES).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: data.substr(i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))


def _named(items: DataFrame, key: list[str], shelf_bits: int, level: int) -> DataFrame:
    """``items`` with a ``name`` per distinct ``key`` (columns without nulls) in place of the key."""
    items = items.withColumn("shelf", F.shiftrightunsigned(F.xxhash64(*key), 64 - shelf_bits))
    crowded = (items.groupBy("shelf").agg(F.sort_array(F.collect_set(F.struct(*key))).alias("sorted"))
               .where(F.size("sorted") > 1)
               .select("shelf", F.posexplode("sorted").alias("place", "item"))
               .select("shelf", "place", "item.*"))
    found = items.join(stored(crowded, f"crowded-{level}"), ["shelf", *key], "left")
    place = F.coalesce("place", F.lit(0))
    place = F.when(place < 1 << PLACE_BITS, place).otherwise(
        F.raise_error(F.lit("too many different blocks on one shelf: use more shelves")))
    name = F.shiftleft("shelf", PLACE_BITS) + place
    return found.withColumn("name", name).drop("shelf", "place", *key)


def label_exact_copies(docs: DataFrame, row_id: str | None = None, shelf_bits: int = SHELF_BITS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of equal texts it belongs to.

    Texts are equal when they are identical after replacing each run of white space by one space; null
    counts as empty.  The row with the smallest ``doc_id`` stays (null ids last); of rows repeated with
    that id, one stays.  Other columns are ignored.  An empty table gives an empty result.

    Returns ``row_number`` (the column ``row_id`` of the input if named), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.
    """
    text = normalised(F.col("text"))
    number = F.col(row_id) if row_id else F.monotonically_increasing_id()
    cut = (docs.select(number.alias("row_number"), "doc_id", text.alias("text"))
           .select("row_number", "doc_id", F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text")).alias("blocks"))
           .select("row_number", "doc_id", "text_sha256", F.size("blocks").alias("parts"),
                   F.posexplode("blocks").alias("part", "block")))
    first = stored(_named(cut, ["block"], shelf_bits, 0), "names-0")

    whole = "row_number", F.lit(0).alias("level"), "name"
    level, names = 0, first
    longest = first.agg(F.max("parts")).first()[0] or 1
    tops = None
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        half = lambda side: F.max(F.when(F.col("part") % 2 == side, F.col("name")))
        pairs = (names.where("parts > 1")
                 .groupBy("row_number", F.shiftright("part", 1).alias("part"))
                 .agg(half(0).alias("left"), F.coalesce(half(1), F.lit(-1)).alias("right"),
                      F.ceil(F.max("parts") / 2).cast("int").alias("parts")))
        names = stored(_named(pairs, ["left", "right"], shelf_bits, level), f"names-{level}")
        done = names.where("parts = 1").select("row_number", F.lit(level).alias("level"), "name")
        tops = done if tops is None else tops.unionByName(done)

    heads = first.where("part = 0")
    labelled = heads.where("parts = 1").select(*whole, "doc_id", "text_sha256")
    if tops is not None:
        long = heads.where("parts > 1").select("row_number", "doc_id", "text_sha256")
        labelled = labelled.unionByName(long.join(tops, "row_number"))

    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number")
    groups = stored(labelled.groupBy("level", "name")
                    .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "groups")
    return labelled.join(groups, ["level", "name"], "left").select(
        "row_number", "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row_number") == F.col("row_number"), F.lit(True)).alias("kept"),
        "text_sha256")


def document_copies(spark, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    labels = label_exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return labels.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
