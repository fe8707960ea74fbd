"""Aligning the tokens of two tokenizers by the bytes they cover.

In each text, every token points to the token that reaches farthest right among those it overlaps.
Following the pointers of pointers doubles their reach each time, until each token points to the last one
of its group: groups are the shortest stretches that both tokenizers end together.  Overlapping tokens are
links; links of the same two ids are counted over the whole corpus, which shows the usual partner of each id.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from farelens.llm.byte_pairs import PATTERN
from farelens.llm.shared import portions, stored

TEXT_AT_ONCE = 1 << 19  # characters
#: So many pairs of ids, those with the most links, are looked up by each task; all others are joined.
COMMON_PAIRS = 1 << 16
#: Distinct pairs that a task gathers before it hands their counts over.
PAIRS_AT_ONCE = 1 << 21
_SIDE = 1 << 20  # a pair of ids, all smaller than this, is one number: this times the first, plus the second


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabularies of byte-level tokenizers."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TokenPair:
    """A byte-level tokenizer, a sentence-piece tokenizer, and the bytes of their tokens."""

    def __init__(self, bytes_file: str, pieces_file: str):
        with open(bytes_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        entries, alphabet = model["vocab"], _byte_alphabet()
        merged = [entries["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer must follow the order of its merges")
        # special tokens are no merges, so without them their strings are plain text
        learned = set(merged)
        ranks = {bytes(map(alphabet.__getitem__, entry)): token for entry, token in entries.items() if len(entry) == 1 or token in learned}
        self.first = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for data, token in ranks.items():
            self.first_bytes[token] = data
        self.second = pieces = SentencePieceProcessor(model_file=pieces_file)
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace("▁", " ").encode()
                             for k in range(len(pieces)) for piece in [pieces.id_to_piece(k)]]
        self.lengths = [np.array([len(data) for data in side]) for side in (self.first_bytes, self.second_bytes)]
        self.size = max(len(self.first_bytes), len(self.second_bytes))
        self.written = [f"{token}{mark}" for mark in ",|;" for token in range(self.size)]  # an id and what follows it

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both lists of ids for each text, empty if the bytes of the second aren't those of a space and the text.

        The first tokenizer's tokens always spell the text.
        """
        for text, second in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            same = text and f" {text}".encode() == b"".join(map(self.second_bytes.__getitem__, second))
            yield (self.first.encode_ordinary(f" {text}"), second) if same else ([], [])

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The group of each token of both sides, and the places of the tokens of every link.

        Several texts can be aligned in one go, since both sides end with each text.
        """
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        starts_a, starts_b = ends_a - self.lengths[0][a], ends_b - self.lengths[1][b]
        # how many tokens have begun at each byte; both sides have the same bytes
        begun_a, begun_b = (np.cumsum(np.bincount(starts, minlength=ends_a.max(initial=0))) for starts in (starts_a, starts_b))
        last_b, last_a = begun_b[ends_a - 1] - 1, begun_a[ends_b - 1] - 1  # the last token to begin inside each token
        here_a, here_b = np.arange(len(a)), len(a) + np.arange(len(b))
        # of two tokens that end together, the one of a is the last
        to = np.concatenate([np.where(ends_b[last_b] > ends_a, len(a) + last_b, here_a),
                             np.where(ends_a[last_a] >= ends_b, last_a, here_b)])
        while not np.array_equal(further := to[to], to):
            to = further
        last = np.zeros(len(to) + 1, np.int64)
        last[to + 1] = 1
        group = np.cumsum(last)[to]  # the last tokens are tokens of a, in order
        first_b = begun_b[starts_a] - 1
        times = last_b - first_b + 1
        link_a = np.repeat(here_a, times)
        link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(times) - times - first_b, times)
        return group[: len(a)], group[len(a) :], link_a, link_b

    def write(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """The groups as text ``a1,a2|b1;a3|b2,b3;``, a string per token."""
        ids, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        ends_a, ends_b = (1 + np.flatnonzero(np.diff(group, append=-1)) for group in (group_a, group_b))
        # within a group, the tokens of a come first
        ids[np.arange(len(a)) + np.append(0, ends_b)[group_a]] = a
        ids[np.arange(len(b)) + ends_a[group_b]] = b
        mark[ends_a + np.append(0, ends_b)[:-1] - 1] = 1
        mark[ends_a + ends_b - 1] = 2
        return list(map(self.written.__getitem__, (mark * self.size + ids).tolist()))


@functools.lru_cache(maxsize=2)
def token_pair(bytes_file: str, pieces_file: str) -> TokenPair:
    """The two tokenizers, read once per process."""
    return TokenPair(bytes_file, pieces_file)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *parts])))


def _align_texts(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Sizes and groups of each row of ``docs`` (``row``, ``doc_id``, ``text``), its linked pairs of ids and their links."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(bytes_file, pieces_file)
        for batch in batches:
            done = 0
            for texts in portions([text or "" for text in batch["text"].to_pylist()], TEXT_AT_ONCE):
                first, second = zip(*tokens.encode(texts), strict=True)
                n_a, n_b = (np.array(list(map(len, side))) for side in (first, second))
                a, b = (np.fromiter(itertools.chain.from_iterable(side), np.int64) for side in (first, second))
                group_a, group_b, link_a, link_b = tokens.align(a, b)
                written = tokens.write(a, b, group_a, group_b)
                ends = np.append(0, np.cumsum(n_a + n_b))
                digests = [hashlib.sha256("".join(written[start:end])[:-1].encode()).hexdigest() if end > start else ""
                           for start, end in itertools.pairwise(ends.tolist())]
                ends_a = np.append(0, np.cumsum(n_a))
                n_groups = np.diff(np.append(0, group_a + 1)[ends_a])
                link_ends = np.searchsorted(link_a, ends_a)
                linked = np.sort(np.repeat(np.arange(len(texts)), np.diff(link_ends)) * _SIDE**2 + a[link_a] * _SIDE + b[link_b])
                distinct = np.flatnonzero(np.diff(linked, prepend=-1))
                pair_ends = pa.array(np.searchsorted(distinct, link_ends).astype(np.int32))
                pairs, links = (pa.ListArray.from_arrays(pair_ends, pa.array(part))
                                for part in (linked[distinct] % _SIDE**2, np.diff(distinct, append=len(linked))))
                columns = [pa.array(column) for column in (n_a, n_b, n_groups, np.diff(link_ends))] + [pa.array(digests, pa.string())]
                ids = [batch[name].slice(done, len(texts)) for name in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*ids, *columns, pairs, links], list(kinds))
                done += len(texts)

    kinds = dict(row="long", doc_id=dict(docs.dtypes)["doc_id"], n_a="long", n_b="long", n_groups="long", n_links="long",
                 groups_sha256="string", pairs="array<long>", links="array<long>")
    return docs.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links each pair of ids has, and whether no other partner of its second id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)

        def seen() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

        for batch in batches:
            pairs, place = np.unique(np.concatenate([pairs, batch["pairs"].flatten().to_numpy()]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, batch["links"].flatten().to_numpy()]), len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS_AT_ONCE:
                yield seen()
                pairs, times = pairs[:0], times[:0]
        yield seen()

    counts = aligned.select("pairs", "links").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    counts = stored(counts.withColumn("second", F.col("pair") % _SIDE), "pair-counts")
    most = counts.groupBy("second").agg(F.max("times").alias("most"))
    return stored(counts.join(most, "second").select("pair", "times", (F.col("times") == F.col("most")).alias("best")), "pairs")


def align_tokenizers(docs: DataFrame, bytes_file: str, pieces_file: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) that sums up how two tokenizers cut its text.

    The first tokenizer encodes a space and the text, the second the text, to which it adds the space itself.
    Special tokens written in a text are plain text.  Null and empty texts have no tokens, nor have texts that a
    tokenizer changes, so that the bytes of its tokens differ.  Repeated rows count each time.  Other columns are
    ignored.  An empty table gives an empty result.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is
    the most frequent, or one of them, for its second id), ``count_sum`` (the corpus-wide count of its pair,
    added up over links) and ``groups_sha256``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = stored(_align_texts(rows, bytes_file, pieces_file), "aligned")
    pairs = _count_pairs(aligned)
    common = pairs.orderBy(F.desc("times"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    # a pair that no text has comes last, so that there is always one
    known, times, best = (np.append(common[name].to_numpy(), last).astype(np.int64) for name, last in (("pair", 1 << 62), ("times", 0), ("best", 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the common pairs of each row, and the other pairs with their number of links."""
        for batch in batches:
            best_links, sums, others, numbers = [], [], [], []
            for found, links in zip(batch["pairs"], batch["links"], strict=True):
                found, links = found.values.to_numpy(), links.values.to_numpy()
                place = np.searchsorted(known, found).clip(max=len(known) - 1)
                there = known[place] == found
                best_links.append(links[there] @ best[place[there]])
                sums.append(links[there] @ times[place[there]])
                others.append(found[~there])
                numbers.append(links[~there])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(best_links, pa.int64()), pa.array(sums, pa.int64()), _lists(others), _lists(numbers)],
                                             ["row", "n_best", "count_sum", "pairs", "links"])

    looked_up = aligned.select("row", "pairs", "links").mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, links array<long>")
    looked_up = stored(looked_up, "looked-up")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select("row", F.col("l.pairs").alias("pair"), "l.links")
    rare = rare.join(pairs, "pair").select("row", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"),
                                           (F.col("links") * F.col("times")).alias("count_sum"))
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "links").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the two tokenizers in ``folder``, by default that in TOKENIZER_DIR, cut every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
