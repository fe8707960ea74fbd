"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many places on a ring.  A row belongs to the shard at the next place clockwise from
its own point.  No shard takes more than its share of the rows: what overflows a full shard continues
clockwise to the next free space.  So shard sizes differ by one row at most, and only the overflow
leaves the shard that plain consistent hashing would give it.

The overflow is settled on counts per ring slot, a table of fixed size.  Rows then only need their rank
within their slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from farelens.llm.shared import stored

RING_SLOTS = 16384
VIRTUAL_NODES = 100


def _before(column: Column | str, *order: str, by: str | None = None) -> Column:
    """Sum of ``column`` over the rows before this one."""
    window = Window.partitionBy(by).orderBy(*order) if by else Window.orderBy(*order)
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _segments(counts: DataFrame, total: int, shards: int, virtual_nodes: int, slots: int) -> DataFrame:
    """Where the rows of each slot go.

    Rows ``rank_from`` up to ``rank_to`` (not included) of ``slot`` fill ``shard`` from ``first_place`` on.
    """
    spark = counts.sparkSession
    share = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    nodes = spark.range(0, shards * virtual_nodes, 1, 1).select(
        F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"), (F.col("id") % virtual_nodes).alias("turn"))
    point = F.xxhash64(F.lit("node"), "shard", "turn")
    nodes = nodes.withColumn("point", point).withColumn("slot", F.pmod("point", F.lit(slots)))
    at_slot = nodes.groupBy("slot").agg(F.min_by("shard", "point").alias("node"))
    ahead = Window.orderBy("slot").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ring = (spark.range(0, slots, 1, 1).withColumnRenamed("id", "slot")
            .join(at_slot, "slot", "left").join(counts, "slot", "left")
            .select("slot", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce(F.first("node", True).over(ahead), F.first("node", True).over(whole)).alias("shard")))

    # a full shard keeps its first rows in ring order
    room = F.greatest(share - _before("rows", "slot", by="shard"), F.lit(0))
    ring = stored(ring.withColumn("stay", F.least("rows", room)), "ring")

    # the others offer their free space, spread over their virtual nodes
    loads = ring.groupBy("shard").agg(F.sum("stay").alias("load"))
    turn = F.col("turn")
    left = share - F.coalesce("load", F.lit(0))
    free = (nodes.join(loads, "shard", "left")
            .withColumn("free", F.floor(left * (turn + 1) / virtual_nodes) - F.floor(left * turn / virtual_nodes))
            .where("free > 0").select("slot", "shard", "point", "free"))
    leaving = ring.where("rows > stay").select("slot", "stay", (F.col("rows") - F.col("stay")).alias("excess"))

    # from the ring's emptiest point on, no free space comes before the overflow that fills it
    change = (leaving.select("slot", F.col("excess").alias("change"))
              .unionByName(free.select("slot", (-F.col("free")).alias("change")))
              .groupBy("slot").agg(F.sum("change").alias("change"))
              .select("slot", F.sum("change").over(Window.orderBy("slot")).alias("level")))
    lowest = change.agg(F.min(F.struct("level", "slot")).alias("low")).first()["low"]
    place = F.pmod(F.col("slot") - (lowest["slot"] + 1 if lowest else 0), F.lit(slots))

    # the k-th row that overflows takes the k-th free space: cut both rows of intervals at each other's ends
    leaving = leaving.withColumn("place", place).withColumn("at", _before("excess", "place"))
    free = free.withColumn("place", place).withColumn("at", _before("free", "place", "point"))
    marks = (leaving.select("at", F.struct("slot", (F.col("stay") - F.col("at")).alias("shift"),
                                           (F.col("at") + F.col("excess")).alias("end")).alias("source"),
                            F.lit(None).cast("int").alias("to"))
             .unionByName(free.select("at", F.lit(None).cast("struct<slot:bigint,shift:bigint,end:bigint>").alias("source"),
                                      F.col("shard").alias("to")))
             .groupBy("at").agg(F.max("source").alias("source"), F.max("to").alias("to")))
    order = Window.orderBy("at")
    moves = (marks.select("at", F.lead("at").over(order).alias("next"), F.last("source", True).over(order).alias("source"),
                          F.last("to", True).over(order).alias("shard"))
             .select("source.slot", (F.col("at") + F.col("source.shift")).alias("rank_from"),
                     (F.coalesce("next", "source.end") + F.col("source.shift")).alias("rank_to"), "shard"))
    stays = ring.where("stay > 0").select("slot", F.lit(0).cast("long").alias("rank_from"), F.col("stay").alias("rank_to"), "shard")
    return stays.unionByName(moves).withColumn(
        "first_place", _before(F.col("rank_to") - F.col("rank_from"), "slot", "rank_from", by="shard"))


def assign_shards(docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES, slots: int = RING_SLOTS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its shard, 0 to ``shards`` - 1.

    Row counts of the shards differ by one at most.  ``slot`` numbers the rows of a shard from 0 without
    gaps.  A row's point on the ring comes from its id and text, so rows repeated with another text spread.
    Null ids and texts are placed like any value.  Other columns are ignored.  An empty table gives an
    empty result.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16, null text: 16), ``text_crc32``, ``shard``, ``slot``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    point = F.xxhash64("doc_id", "text_crc32", "size")
    rows = stored(rows.withColumn("point", point).withColumn("ring_slot", F.pmod("point", F.lit(slots))), "points")
    counts = stored(rows.groupBy(F.col("ring_slot").alias("slot")).agg(F.count("*").alias("rows")), "slot-rows")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    # at most three segments per slot and virtual node, whatever the size of the input
    segments = F.broadcast(stored(_segments(counts, total, shards, virtual_nodes, slots), "segments")
                           .withColumnsRenamed({"slot": "ring_slot"}))
    rank = F.row_number().over(Window.partitionBy("ring_slot").orderBy("point", "doc_id")) - 1
    return (rows.withColumn("rank", rank).join(segments, "ring_slot")
            .where("rank >= rank_from and rank < rank_to")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_place") + F.col("rank") - F.col("rank_from")).cast("long").alias("slot")))


def document_shards(spark, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    rows = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
