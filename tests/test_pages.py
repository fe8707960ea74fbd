"""Saved result pages: screening and card extraction on small made-up pages."""

import datetime as dt
import json

from farelens.operators import pages
from farelens.sources import search_documents

DIRECT = """<div class="nrc6 x"><div class="vmXl">07:00 – 09:05</div><div class="vmXl">direct</div>
<div class="xdW8">2h 05min</div><div class="f8F1">49 €</div><div class="nrc6-inner">not a card</div>
<div class="c5iUd-leg-carrier"><img alt="Air Test"></div></div>"""
CONNECTING = """<div class="nrc6"><div class="vmXl">10:00 – 18:00</div><div class="vmXl">1 escale</div>
<div class="JWEO"><div class="c_cgF"><span title="Escale de 2h 10min à Town">XYZ</span></div></div></div>"""


def result_pages(spark):
    # made-up pages for the test
    html = {"two": DIRECT + CONNECTING, "many": DIRECT * 40, "none": "<p>no results</p>", "blocked": "<p>CAPTCHA</p>" + DIRECT,
            "null": None}
    rows = [("BOD", "DUB", dt.date(2025, 2, 1), url, None, "2025-01-01 08:00:00", text) for url, text in html.items()]
    return spark.createDataFrame(rows + rows[:1], "origin string, destination string, flight_date date, url string, "
                                                  "destination_city string, search_date string, html string")


def test_pages_are_screened_by_block_signs_and_cards(spark):
    counted = pages.parse_pages(result_pages(spark), read_fields=False)
    got = {r["url"]: (r["page_status"], r["n_cards"]) for r in pages.screen_pages(counted).collect()}
    assert got == {"two": ("ok", 2), "many": ("ok", 40), "none": ("empty", 0), "blocked": ("challenge", 1),
                   "null": ("empty", 0)}
    kept = {r["url"]: (r["n_cards"], r["n_kept"]) for r in pages.first_offers_per_search(counted).collect()}
    assert kept == {"two": (2, 2), "many": (40, 25)}


def test_every_card_of_a_page_is_read_once(spark):
    parsed = pages.parse_pages(result_pages(spark))
    offers = pages.extract_offers(parsed)
    assert offers.where("url = 'many'").count() == 40
    columns = ["offer_pos", "departure_time", "arrival_time", "duration", "price", "origin_airport", "is_direct",
               "layover_airport", "layover_duration", "airlines"]
    assert [tuple(r) for r in offers.where("url = 'two'").orderBy("offer_pos").select(*columns).collect()] == [
        (0, "07:00 – 09:05", "direct", "2h 05min", "49 €", "BOD", "true", None, None, ["Air Test"]),
        (1, "10:00 – 18:00", None, None, None, "BOD", "false", "XYZ", "2h 10min", [])]
    direct = pages.detect_direct(parsed).where("url = 'two'").orderBy("offer_pos").collect()
    assert [r["is_direct"] for r in direct] == [True, False]


def test_documents_hold_the_offers_of_usable_pages(spark, tmp_path):
    empty_card = '<div class="nrc6"></div>'  # made up: nothing to read
    html = {"mixed": empty_card + DIRECT + empty_card + CONNECTING, "empty": empty_card * 2, "blocked": "<p>captcha</p>" + DIRECT}
    rows = [("BOD", "DUB", dt.date(2025, 2, 1), url, "Saint-Émile", f"2025-01-0{day} 08:00:00", text)
            for url, text in html.items() for day in (1, 2)]
    parsed = pages.parse_pages(spark.createDataFrame(rows, result_pages(spark).schema))
    path = str(tmp_path / "documents")
    search_documents.write_documents(pages.search_documents(parsed), path)
    lines = [json.loads(line) for file in (tmp_path / "documents" / "folder=DUB").glob("*.json") for line in file.read_text("utf-8").splitlines()]
    assert sorted((doc["search_date"], doc["url"], doc["destination_city"], doc["flight_date"], len(doc["flights"])) for doc in lines) == [
        (f"2025-01-0{day} 08:00:00", "mixed", "Saint-Émile", "2025-02-01", 2) for day in (1, 2)]
    got = search_documents.document_offers(search_documents.read_documents(spark, path))
    kept = {1: 0, 3: 1}  # positions of the cards with content, and their place in the document
    want = [row for row in pages.extract_offers(parsed).where("url = 'mixed'").collect() if row["offer_pos"] in kept]
    shared = [c for c in want[0].asDict() if c not in ("offer_pos", "url", "search_date")]
    assert sorted([r["search_date"], r["offer_pos"], *[r[c] for c in shared]] for r in got.collect()) == sorted(
        [r["search_date"], kept[r["offer_pos"]], *[r[c] for c in shared]] for r in want)


def test_a_worker_holds_few_pages_at_a_time(spark, capsys):
    for read_fields in (True, False):
        pages.parse_pages(result_pages(spark), read_fields).explain()
        plan = capsys.readouterr().out
        assert "BatchEvalPython" in plan and "InPandas" not in plan and "InArrow" not in plan
