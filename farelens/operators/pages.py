"""Saved result pages: screening and offer-card extraction.

Spark's XPath functions need well-formed XML, which saved pages are not
(unclosed ``img`` tags, stray end tags), so pages are parsed on the executors
with the standard library's ``html.parser``.  They reach Python a few at a
time, so a worker's memory doesn't grow with the pages of its partition.  The
parser is a small tree builder; field rules are applied per card and never
look outside the card.  Everything else (duplicate pages, fare class names,
layover titles, the direct flag) is done with Spark expressions.

Large pages are parsed once, where they are stored, into one row per page with
its list of cards.  Duplicate rows of one page are resolved afterwards by a
hash of the page text, so the HTML itself is never shuffled.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens import schema
from farelens.functions import text
from farelens.operators import card_reader
from farelens.operators.card_reader import CHALLENGE_PHRASES, MAX_CARDS, PARSED_PAGE
from farelens.operators.offers import is_empty_offer

cloudpickle.register_pickle_by_value(card_reader)

PAGE_KEY = ["url", "search_date"]


def parse_pages(pages: DataFrame, read_fields: bool = True) -> DataFrame:
    """One row per (url, search_date) with its card count, block signs and cards.

    Of rows with the same key but different text, the smallest text hash
    counts.  Without ``read_fields`` the cards are only counted.
    """
    lowered = F.lower(F.col("html"))
    challenge = F.lit(False)
    for phrase in CHALLENGE_PHRASES:
        challenge = challenge | F.coalesce(lowered.contains(phrase), F.lit(False))
    prepared = pages.select("url", "search_date", "destination", "origin", "destination_city", "flight_date",
                            F.xxhash64("html").alias("page_hash"), challenge.alias("challenge_text"), "html")
    parse = card_reader.parse_page
    # an Arrow batch holds thousands of pages of any length; plain functions get a hundred rows at most
    read = F.udf(lambda html: parse(html, read_fields), PARSED_PAGE, useArrow=False)
    parsed = prepared.withColumn("parsed", read("html")).select(*[c for c in prepared.columns if c != "html"], "parsed.*")
    values = [c for c in parsed.columns if c not in PAGE_KEY]
    chosen = parsed.groupBy(*PAGE_KEY).agg(F.min_by(F.struct(*values), "page_hash").alias("page"))
    return chosen.select(*PAGE_KEY, "page.*")


def page_status_column():
    challenge = F.col("challenge_text") | F.col("has_block_class")
    return (F.when(challenge, F.lit("challenge")).when(F.col("n_cards") == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def screen_pages(parsed: DataFrame) -> DataFrame:
    """Per page: ``challenge``, ``empty`` (no cards) or ``ok``, with the card count."""
    return parsed.select("url", "search_date", "destination", page_status_column().alias("page_status"), "n_cards")


def first_offers_per_search(parsed: DataFrame, max_cards: int = MAX_CARDS) -> DataFrame:
    """Usable pages with their card count and the number of cards kept."""
    screened = screen_pages(parsed).where(F.col("page_status") == "ok")
    return screened.select("url", "search_date", "n_cards",
                           F.least(F.col("n_cards"), F.lit(max_cards)).cast("int").alias("n_kept"))


def _cards(parsed: DataFrame) -> DataFrame:
    return parsed.select(*PAGE_KEY, "origin", F.posexplode("cards").alias("offer_pos", "card"))


def _offer_fields(card: Column) -> list[Column]:
    """The raw offer fields of one result card, besides the page's origin."""
    shown = ["departure_time", "arrival_time", "duration", "price", "destination_airport", "is_direct", "checked_baggage",
             "hand_baggage", "layover_airport"]
    return [*[card[name].alias(name) for name in shown], text.layover_title(card["layover_title"]).alias("layover_duration"),
            text.canonical_fare_class(card["fare_label"]).alias("fare_class"), card["airlines"].alias("airlines")]


def extract_offers(parsed: DataFrame) -> DataFrame:
    """Raw offers of the saved pages, one row per card."""
    offers = _cards(parsed).select(*PAGE_KEY, "offer_pos", F.col("origin").alias("origin_airport"), *_offer_fields(F.col("card")))
    return offers.select(*PAGE_KEY, "offer_pos", *schema.RAW_OFFER_TEXT_FIELDS, "airlines")


def search_documents(parsed: DataFrame) -> DataFrame:
    """One document per usable page, in the nested form in which searches are kept.

    The header is that of the page and ``flights`` lists its offers in page order, without empty ones.  Pages without
    any other offer give no document.
    """
    origin = F.col("origin").alias("origin_airport")
    offer = F.transform("cards", lambda card: F.struct(origin, *_offer_fields(card)))
    found = F.filter(offer, lambda card: ~is_empty_offer(card.getField))
    ordered = F.transform(found, lambda card: F.struct(*[card[f.name].alias(f.name) for f in schema.SNAPSHOT_CARD]))
    header = {"flight_date": F.date_format("flight_date", "yyyy-MM-dd"), "flights": ordered}
    usable = parsed.where(page_status_column() == "ok").withColumns(header)
    return usable.where(F.size("flights") > 0).select(*schema.HEADER_FIELDS, "flights")


def detect_direct(parsed: DataFrame) -> DataFrame:
    """Direct flag of every card, from its stops label."""
    return _cards(parsed).select("url", "search_date", "offer_pos", (F.col("card.is_direct") == "true").alias("is_direct"))
