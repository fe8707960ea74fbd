"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit, one classifier decides whether a text is in one of
the languages with a 1 there: it adds up log ratios of the text's byte n-grams between the two groups of
languages.  Decoding compares the classifiers' outputs with all codewords.  Each bit's loss weighs as much
as its classifier was right about that language's texts, so that a few wrong bits don't change the answer.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelens.llm.shared import summed

NGRAM = 4
BUCKETS = 1 << 16
SMOOTHING = 0.5
UNKNOWN = "und"
#: Texts whose best language scores less are flagged.
CLEAR_SCORE = 0.9
#: A longer text counts as so many n-grams like its own: parts in two languages leave it ambiguous at any length.
EVIDENCE = 50
EXHAUSTIVE = 7  # up to so many languages, all ways to split them are bits

#: Bytes of n-grams: ASCII other than lower-case letters counts as a space.
_LETTERS = np.where((np.arange(256) < 128) & ~((np.arange(256) >= 97) & (np.arange(256) <= 122)), 32, np.arange(256)).astype(np.uint8)


def codewords(languages: int) -> np.ndarray:
    """A row of bits per language; any two rows differ in many places.

    Few languages get every split into two groups.  For more, the splits are drawn at random, about ten for each
    doubling of their number, and the draw whose closest rows differ most is kept.
    """
    if languages <= EXHAUSTIVE:
        splits = [(0, *rest) for rest in itertools.product((0, 1), repeat=languages - 1) if any(rest)]
        return np.array(splits, np.int8).reshape(-1, languages).T
    draw = np.random.default_rng(languages)
    best, distance = None, -1
    for _ in range(200):
        code = draw.integers(0, 2, (languages, 10 * languages.bit_length()), np.int8)
        signs = 2.0 * code[:, (code.min(axis=0) != code.max(axis=0))] - 1
        closest = ((signs.shape[1] - signs @ signs.T) / 2 + np.eye(languages) * signs.shape[1]).min()
        if closest > distance:
            best, distance = ((signs + 1) / 2).astype(np.int8), closest
    return best


def _buckets(text: bytes | None) -> np.ndarray:
    """The bucket of each n-gram of ``text``, in order; runs of other characters than letters count as one space."""
    data = _LETTERS[np.frombuffer(b" " + (text or b"") + b" ", np.uint8)]
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))].astype(np.uint64)
    if len(data) < NGRAM:
        return np.empty(0, np.int64)
    code = np.zeros(len(data) - NGRAM + 1, np.uint64)
    for k in range(NGRAM):
        code = code << np.uint64(8) | data[k : k + len(code)]
    return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


class LanguageCodes:
    """Classifiers for all bits, the codewords, and how far each classifier is trusted for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
        ones = [shares[bits == 1].mean(axis=0) for bits in self.code.T]
        zeros = [shares[bits == 0].mean(axis=0) for bits in self.code.T]
        # n-grams overlap, so each counts as its part of the text
        self.ratios = np.log(np.array(ones) / np.array(zeros)).T.reshape(BUCKETS, -1) / NGRAM
        self.trust = np.ones(self.code.shape)

    def outputs(self, text: bytes | None) -> np.ndarray:
        """The log odds of a 1 for each bit."""
        buckets = _buckets(text)
        return self.ratios[buckets].sum(axis=0) * (EVIDENCE / max(EVIDENCE, len(buckets)))

    def decode(self, text: bytes | None) -> tuple[str, float]:
        """The language of the nearest codeword and its share of the likelihood, from 0 to 1."""
        signs = 2.0 * self.code - 1
        loss = (self.trust * np.logaddexp(0, -signs * self.outputs(text))).sum(axis=1)
        return self.languages[loss.argmin()], float(1 / np.exp(np.maximum(loss.min() - loss, -700)).sum())


def fit_languages(texts: DataFrame) -> LanguageCodes | None:
    """Learn the languages of all ``texts`` (``text``, ``lang``); null texts and languages are left out.

    The number of n-grams per language and bucket is all that leaves the tasks.  Without texts there is no model.
    """
    texts = texts.where("text is not null and lang is not null").select("lang", F.lower("text").cast("binary").alias("text"))
    languages = sorted(row.lang for row in texts.select("lang").distinct().collect())
    if not languages:
        return None
    place = {lang: k for k, lang in enumerate(languages)}

    def count(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((len(place), BUCKETS), np.int64)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            counts[place[lang]] += np.bincount(_buckets(text.as_py()), minlength=BUCKETS)
        return counts

    model = LanguageCodes(languages, summed(texts, count, (len(languages), BUCKETS), int))

    def right(batch: pa.RecordBatch) -> np.ndarray:
        found = np.zeros((2, *model.code.shape), np.int64)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            bits = model.code[place[lang]]
            found[0, place[lang]] += (model.outputs(text.as_py()) > 0) == (bits == 1)
            found[1, place[lang]] += 1
        return found

    hits, times = summed(texts, right, (2, *model.code.shape), int)
    trust = (hits + 1) / (times + 2)
    model.trust = trust / trust.mean(axis=1, keepdims=True) if trust.size else trust
    return model


def identify_languages(docs: DataFrame, model: LanguageCodes | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs`` (``text`` and the columns ``keep``) with the predicted ``lang_pred``, its ``score`` and ``ambiguous``.

    Whole texts are read.  Null texts, those without a letter, and all texts if nothing was learned, get ``und``
    and score 0.  A text that fits two languages equally gets the first by name.  ``ambiguous`` marks scores below
    ``CLEAR_SCORE``.  Repeated rows get equal results; an empty table gives an empty result.
    """
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text").cast("binary"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(UNKNOWN, 0.0) if model is None or text is None else model.decode(text) for text in batch["letters"].to_pylist()]
            columns = [pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), *columns], [*keep, "lang_pred", "score"])

    kinds = dict(docs.dtypes)
    schema = "".join(f"`{name}` {kinds[name]}, " for name in keep)
    found = docs.select(*keep, readable.alias("letters")).mapInArrow(predict, schema + "lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < CLEAR_SCORE)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    return identify_languages(docs, fit_languages(docs.where("not held_out")), ("doc_id", "held_out"))
