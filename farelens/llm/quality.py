"""Quality filter: does a text look more like trusted documents than like the corpus at large?

Byte n-grams are hashed into a fixed number of buckets.  Their counts in trusted documents and in the
whole corpus give two multinomials.  A document's score is the mean log ratio of the two over its
n-grams, and documents below a fixed threshold are rejected.  Simple rules on length and repetition
come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelens.llm.words import IS_SPACE, SPACES, shingle_hashes, word_hashes

NGRAM = 3
BUCKETS = 1 << 16
SMOOTHING = 1.0
MIN_SCORE = -0.35
MAX_TRUSTED = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each byte n-gram of ``text``, in order."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < NGRAM:
        return np.empty(0, np.uint32)
    code = np.zeros(len(data) - NGRAM + 1, np.uint32)
    for k in range(NGRAM):
        code = code << np.uint32(8) | data[k : k + len(code)]
    return code * np.uint32(0x9E3779B1) >> np.uint32(16)


def text_counts(text: bytes) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, and words in three-word runs found twice or more."""
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    _, which, times = np.unique(shingle_hashes(words, 3), return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3 if len(again) else 0):
        covered[k : k + len(again)] |= again
    starts_character = (data & 0xC0) != 0x80
    return (len(words), int(np.count_nonzero(starts_character & ~IS_SPACE[data])), int(np.count_nonzero(_SYMBOL[data])),
            len(lines) - len(set(lines)), int(np.count_nonzero(covered)))


def fit_ratios(docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """Log ratio of each bucket's share in trusted documents to its share in all of ``docs``.

    Trusted are the documents with ``quality`` 1 in ``labels``, at most ``max_trusted`` of them, chosen by
    a hash of their id.  Without any, all ratios are 0.
    """
    good = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted))
    trusted = frozenset(row.doc_id for row in good.collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                buckets, times = np.unique(ngram_buckets(text.as_py() or b""), return_counts=True)
                counts[0, buckets] += times
                if doc_id in trusted:
                    counts[1, buckets] += times
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])],
                                         ["bucket", "corpus", "trusted"])

    counted = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
               .mapInArrow(count, "bucket long, corpus long, trusted long")
               .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect())  # a row per bucket at most
    totals = np.zeros((2, BUCKETS))
    for bucket, corpus, good in counted:
        totals[:, bucket] = corpus, good
    if not totals[1].any():
        return np.zeros(BUCKETS)
    shares = (totals + SMOOTHING) / (totals + SMOOTHING).sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
                  max_trusted: int = MAX_TRUSTED, row_id: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its counts, score and verdict.

    ``labels`` (``doc_id``, ``quality``) names trusted documents.  A null text is an empty one; texts too
    short for an n-gram score 0.  Repeated rows are judged alike.  Other columns are ignored.  An empty
    table gives an empty result.

    Returns the column ``row_id`` of the input if named, ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``score``, ``kept``.
    """
    ratios = fit_ratios(docs, labels, max_trusted)
    ids = [row_id] if row_id else []

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or b""
                buckets = ngram_buckets(text)
                rows.append((*text_counts(text), float(ratios[buckets].mean()) if len(buckets) else 0.0))
            columns = [batch[name] for name in (*ids, "doc_id")] + [
                pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * 6,
                                                               [pa.int64()] * 5 + [pa.float64()], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [*ids, "doc_id", *_COUNTS, "score"])

    texts = docs.select(*ids, "doc_id", F.col("text").cast("binary").alias("text"))
    schema = "".join(f"`{name}` {dict(docs.dtypes)[name]}, " for name in (*ids, "doc_id"))
    judged = texts.mapInArrow(judge, schema + ", ".join(f"{name} long" for name in _COUNTS) + ", score double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))
