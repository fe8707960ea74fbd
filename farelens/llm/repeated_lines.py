"""Removing passages that repeat across documents, by windows of three consecutive lines.

A long line is a window of its own, and so is a whole text of fewer than three lines.  Each window gets a
hash.  Where a window occurs again, in a later document or further down, its lines are
covered; overlapping windows merge into longer passages.  Covered lines are removed: each still
stands at an earlier place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farelens.llm.shared import SPACE, join_groups, numbered, stored

WINDOW = 3
LONG_LINE = rf"^(?:[{SPACE}]*+[^{SPACE}]++){{51}}"  # over 50 words


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) without the passages that came before.

    The first occurrence is that with the smallest ``doc_id`` (null ids last).  Lines end at line feeds and
    must be identical.  Windows without a word don't count, and null texts stay as they are.  A text whose
    lines all came before is left empty.  Other columns are ignored.  An empty table gives an empty result.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text``.
    """
    rows = numbered(docs.select("doc_id", "text"), "row")
    lines = F.split("text", "\n")
    size = F.size("lines")

    def window(at, length):
        part = F.slice("lines", at + 1, length)
        return F.when(F.exists(part, lambda line: line.rlike(f"[^{SPACE}]")),
                      F.struct(at.alias("at"), length.alias("length"), F.xxhash64(part).alias("window")))

    length = F.least(size, F.lit(WINDOW))
    long = F.filter(F.sequence(F.lit(0), size - 1), lambda at: (size > 1) & F.get("lines", at).rlike(LONG_LINE))
    found = F.concat(F.transform(F.sequence(F.lit(0), size - length), lambda at: window(at, length)),
                     F.transform(long, lambda at: window(at, F.lit(1))))
    windows = stored(rows.where("text is not null").select("row", "doc_id", lines.alias("lines"))
                     .select("row", "doc_id", F.explode(found).alias("found")).where("found is not null").select("row", "doc_id", "found.*"), "windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "at")
    repeated = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                      .where("times > 1").select("window", "times", F.col("first.row").alias("first_row"), F.col("first.at").alias("first_at")), "repeated")
    later = (F.col("row") != F.col("first_row")) | (F.col("at") != F.col("first_at"))
    places = F.sequence("at", F.col("at") + F.col("length") - 1)
    found = join_groups(windows, repeated, "window", windows.count()).where(later).groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list(places))).alias("covered"))
    found = stored(found, "covered")

    # the outer call splits the text once, not once per line
    left = F.transform(F.array(lines), lambda all_lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "covered"), lambda at: F.get(all_lines, at)))[0]
    # one plan at every size: the texts are shuffled once, whether or not few of them repeat
    return rows.join(found.hint("merge"), "row", "left").select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))


def document_passages(spark, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
