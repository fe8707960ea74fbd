"""Near copies: documents whose sets of word shingles overlap.

1. Documents with equal sets become one node.
2. Shingles have a global order, rare ones first.  Two similar sets share several of their first
   shingles, so only nodes with enough shared first shingles go on, connected by those.
3. Each connected block is searched with a signature tree on the full sets.  A block too large for one
   task is cut by set size, and then into slices of which each pair has a task.

No step drops a similar pair, whatever the order of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from farelens.llm.components import connected_components
from farelens.llm.shared import stored
from farelens.llm.signature_tree import similar_groups
from farelens.llm.words import mix, shingle_hashes, word_hashes

COUNTERS = 1 << 20
CHUNKS = 64
SLICE_NODES = 2048

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes: A-Z lower-cased, runs of ``length`` words, or all words if fewer."""
    words = word_hashes((text or b"").translate(_LOWER))
    return np.unique(shingle_hashes(words, min(length, len(words)) or 1))


def _node(shingles: np.ndarray) -> int | None:
    """A number for the whole set."""
    if not len(shingles):
        return None
    return int(mix(shingles.sum(keepdims=True) + mix(shingles[:1]) * np.uint64(len(shingles))).view(np.int64)[0])


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The counter that each shingle falls on."""
    return (shingles >> np.uint64(44)).astype(np.int64)


def _least_overlap(size, percent: int):
    """The least intersection with any similar set."""
    return (size * percent + 99) // 100


def _least_shared(size):
    """How many of their first shingles two similar sets of this size share at least."""
    return 1 + size // 20


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.col("text").cast("binary").alias("text"))


def _members(docs: DataFrame, length: int, ids: list[str]) -> DataFrame:
    """Each document's node and set size, and per partition how often shingles fall on each counter, in chunks."""
    names = [*ids, "n_shingles", "node", "chunk", "counts"]
    schema = "".join(f"`{name}` {dict(docs.dtypes)[name]}, " for name in ids)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kinds = np.zeros(COUNTERS, np.int32), None
        for batch in batches:
            sets = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), length)
                sets.append((len(shingles), _node(shingles)))
                np.add.at(counts, _counter(shingles), 1)
            kinds = [batch[name].type for name in ids]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ids), pa.array([s[0] for s in sets], pa.int64()),
                 pa.array([s[1] for s in sets], pa.int64()), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())], names)
        if kinds is not None:
            chunks = [part.tobytes() for part in np.split(counts, CHUNKS)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(CHUNKS, kind) for kind in (*kinds, pa.int64(), pa.int64())),
                 pa.array(np.arange(CHUNKS)), pa.array(chunks, pa.binary())], names)

    return _texts(docs, *ids).mapInArrow(members, schema + "n_shingles long, node long, chunk long, counts binary")


def _counts(members: DataFrame) -> np.ndarray:
    """The counters of all partitions, added up."""
    def add(chunk: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // CHUNKS, np.int64)
        for counts in chunk["counts"]:
            total += np.frombuffer(counts.as_py(), np.int32)
        return pa.table({"chunk": chunk["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = members.where("counts is not null").select("chunk", "counts").groupBy("chunk").applyInArrow(add, "chunk long, counts binary")
    total = np.zeros((CHUNKS, COUNTERS // CHUNKS), np.int64)
    for chunk, counts in parts.collect():  # a fixed number of counters
        total[chunk] = np.frombuffer(counts, np.int64)
    return total.ravel()


def _first_shingles(docs: DataFrame, length: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The first shingles of each node in the global order: rare counters first, then by hash."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, parts = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), length)
                if size := len(shingles):
                    count = min(size, size - _least_overlap(size, percent) + _least_shared(size))
                    order = np.lexsort((shingles, counts[_counter(shingles)]))[:count]
                    nodes.append(_node(shingles))
                    sizes.append(size)
                    parts.append(shingles[order])
            if parts:
                times = [len(part) for part in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), times)),
                     pa.array(np.repeat(np.array(sizes, np.int64), times))], ["shingle", "node", "size"])

    return _texts(docs).mapInArrow(first, "shingle long, node long, size long")


def _blocks(first: DataFrame, percent: int) -> DataFrame:
    """Nodes that may have a similar one, with the ``block`` in which all their similar nodes are."""
    # a shingle's nodes in order: the last row of each node stays, if another node has the shingle too
    nodes = Window.partitionBy("shingle").orderBy("node")
    following, lowest = F.lead("node").over(nodes), F.first("node").over(nodes)
    links = first.select("*", following.alias("following"), lowest.alias("lowest"))
    links = stored(links.where("(following is null or following != node) and (following is not null or lowest != node)")
                   .select("shingle", "node", "size"), "first-shared")
    # a similar set has at least the size of the least overlap
    smallest = F.floor((F.col("size") * percent + 99) / 100)
    enough = links.groupBy("node", "size").agg(F.count("*").alias("times")).where(F.col("times") >= 1 + F.floor(smallest / 20))
    links = links.join(stored(enough.select("node"), "enough").hint("merge"), "node", "left_semi")
    hubs = links.select("node", F.min("node").over(Window.partitionBy("shingle")).alias("hub"))
    blocks = connected_components(hubs)
    return blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct()).withColumnRenamed("component", "block")


def _with_tasks(nodes: DataFrame, percent: int, slice_nodes: int) -> DataFrame:
    """``nodes`` (``node``, ``block``, ``size``) with the ``tasks`` in which each meets all that may be similar.

    A block of more than ``slice_nodes`` nodes is cut by size: a task has two neighbouring bands, and sizes of
    similar sets are at most one band apart.  If these are too many still, each pair of slices has a task.
    """
    width = math.log(100 / percent) * 1.0001 if percent < 100 else 1e-9
    band = F.floor(F.log("size") / width)
    large = stored(nodes.groupBy("block").agg(F.count("*").alias("nodes")).where(F.col("nodes") > slice_nodes), "large-blocks")
    placed = (nodes.join(large, "block", "left")
              .withColumn("band", F.explode(F.when(F.col("nodes").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array(band - 1, band)))))
    slices = placed.groupBy("block", "band").agg(F.ceil(F.count("*") / slice_nodes).alias("slices")).where("slices > 1")
    placed = placed.join(stored(slices, "slices"), ["block", "band"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda other: other != own)
    task = lambda *slice_: F.xxhash64("block", "band", *slice_)
    tasks = F.when(F.col("slices") == 1, F.array(task())).otherwise(
        F.transform(others, lambda other: task(F.least(own, other), F.greatest(own, other))))
    return placed.withColumn("tasks", tasks).groupBy("node").agg(F.flatten(F.collect_list("tasks")).alias("tasks"))


def _sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The full shingle set of each node of ``wanted`` (``of_id``, ``of_node``, ``tasks``), read again from one text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), length) for text in batch["text"]]
            same = pa.array([_node(s) == node for s, node in zip(found, batch["of_node"].to_pylist(), strict=True)], pa.bool_())
            rows = pa.RecordBatch.from_arrays([batch["of_node"], batch["tasks"], pa.array([s.tobytes() for s in found], pa.binary())],
                                              ["node", "tasks", "shingles"])
            yield rows.filter(same)  # ids may repeat with another text

    # a shuffle of the texts at every size: how many nodes are wanted grows with them
    texts = _texts(docs, "doc_id").join(wanted.hint("merge"), F.expr("doc_id <=> of_id")).select("text", "of_node", "tasks")
    return texts.mapInArrow(sets, "node long, tasks array<long>, shingles binary")


def label_near_copies(docs: DataFrame, length: int = 5, percent: int = 80, row_id: str | None = None,
                      slice_nodes: int = SLICE_NODES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of near copies it belongs to.

    Two documents are linked if their sets of ``length``-word shingles have an intersection of at least
    ``percent`` of their union; groups are what links connect.  A text with fewer words has one shingle, all
    its words.  A text without words, or null, is linked with nothing.  Documents with null or repeated ids
    take part like any other.  Other columns are ignored.  An empty table gives an empty result.

    Returns the column ``row_id`` of the input if named, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the group; the own one if it is linked with nothing) and ``component`` (a number
    for the group, null without words).
    """
    ids = [*([row_id] if row_id else []), "doc_id"]
    both = stored(_members(docs, length, ids), "members")
    members = both.where("counts is null").drop("chunk", "counts")
    blocks = stored(_blocks(_first_shingles(docs, length, percent, _counts(both)), percent), "blocks")

    nodes = stored(members.join(blocks, "node").groupBy("node", "block")
                   .agg(F.min("doc_id").alias("of_id"), F.max("n_shingles").alias("size")), "nodes")
    wanted = nodes.select("node", "of_id").join(_with_tasks(nodes, percent, slice_nodes), "node").withColumnRenamed("node", "of_node")
    sets = _sets(docs, stored(wanted, "wanted"), length).select(F.explode("tasks").alias("task"), "node", "shingles")

    def search(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
        group_of = similar_groups([np.frombuffer(group["shingles"][i].as_py(), np.uint64) for i in first.tolist()], percent)
        _, start, which = np.unique(group_of, return_index=True, return_inverse=True)  # nodes are sorted: the first is the lowest
        lowest = nodes[start[which]]
        return pa.table({"a": nodes[nodes != lowest], "b": lowest[nodes != lowest]})

    links = sets.groupBy("task").applyInArrow(search, "a long, b long")
    found = connected_components(stored(links, "links"))
    grouped = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(stored(lowest, "lowest-ids"), "component", "left")
            .select(*ids, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"))


def document_near_copies(spark, tables_dir: str) -> DataFrame:
    """The group of near copies of every document: four-word shingles, similarity 0.85."""
    return label_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), 4, 85).drop("component")
