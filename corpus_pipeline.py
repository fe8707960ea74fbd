"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

Each stage takes the documents that the stage before it left, and returns documents with the same
columns; the last returns token ids.  Between stages the documents are written as Parquet, so a job that
is stopped can go on from the last stage that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from farelens.llm import byte_pairs, exact_copies, mixing, near_copies, quality
from farelens.llm.shared import numbered, stored


def _new_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a row number, and the name of its column."""
    name = _new_name(docs)
    return numbered(docs, name), name


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts don't.  Repeated rows are judged alike; an empty table stays empty.
    """
    name = _new_name(docs)
    # each row travels whole with its text, so the verdicts need no join
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias(name))
    verdicts = quality.judge_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), row_id=name)
    return verdicts.where("kept").select(f"{name}.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest id, and one row of it if it is repeated.

    Null texts count as empty ones.  An empty table stays empty.
    """
    rows, row = _numbered(docs)
    copies = exact_copies.label_exact_copies(rows, row_id=row).where("not kept")
    copies = stored(copies.select(F.col("row_number").alias(row)), "copies")
    return rows.join(copies, row, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id (rows without an id come last).

    Documents without words are no near copies and stay.  An empty table stays empty.
    """
    rows, row = _numbered(docs)
    labels = stored(near_copies.label_near_copies(rows, row_id=row).where("component is not null"), "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    first = labels.groupBy("component").agg(F.min(order)["row"].alias("first"), F.count("*").alias("size")).where("size > 1")
    copies = stored(labels.join(stored(first, "first"), "component").where(F.col(row) != F.col("first")).select(row), "copies")
    return rows.join(copies, row, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Documents without a source are a source of their own.  An empty table stays empty.
    """
    rows, row = _numbered(docs)
    mix = mixing.mix_sources(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), row_id=row).where("times > 0")
    taken = stored(mix.select(F.col("row_number").alias(row), F.sequence(F.lit(1), "times").alias("copies")), "taken")
    whole = rows.select(row, F.struct(*docs.columns).alias("document")).join(taken.hint("merge"), row)  # most documents are taken
    return whole.select("document", F.explode("copies")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number; none for a null or empty text."""
    ids = byte_pairs.encode_texts(docs, byte_pairs.ranks_file())
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_poor_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
