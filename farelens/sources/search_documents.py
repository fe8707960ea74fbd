"""Searches kept as JSON documents: one line of UTF-8 text per search, in a folder per destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import schema
from farelens.sources.warehouse import balanced

FOLDER = "folder"
DOCUMENT = T.StructType([*[T.StructField(f, T.StringType()) for f in schema.HEADER_FIELDS],
                         T.StructField("flights", T.ArrayType(schema.SNAPSHOT_CARD))])


def write_documents(documents: DataFrame, path: str) -> None:
    """Replace the documents at ``path``; many searches of one destination share a file."""
    placed = documents.withColumn(FOLDER, F.col("destination"))
    balanced(placed, FOLDER).write.mode("overwrite").partitionBy(FOLDER).option("encoding", "UTF-8").json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents at ``path``, with their header and the list ``flights``."""
    return spark.read.schema(DOCUMENT).option("encoding", "UTF-8").json(path)


def document_offers(documents: DataFrame) -> DataFrame:
    """One row per offer of each document, with its position and the header repeated."""
    cards = documents.select(*schema.HEADER_FIELDS, F.posexplode("flights").alias("offer_pos", "card"))
    return cards.select("url", "search_date", "offer_pos", "flight_date", "origin", "destination", "destination_city",
                        *[F.col("card")[f].alias(f) for f in [*schema.RAW_OFFER_TEXT_FIELDS, "airlines"]])
