"""Offer-card reader for saved result pages, run on one page at a time.

A small lenient tree builder on the standard library's ``html.parser``: void
tags never open, stray end tags are ignored, and character references are
decoded.  Field rules are applied per card and never look outside the card.
The module imports only the standard library and Spark's types, so it is shipped
to executors by value and needs no installation there.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import types as T

CARD_CLASS = "nrc6"
BLOCK_CLASS = "WZTU-wrap"
CHALLENGE_PHRASES = ["captcha", "verify you're a human"]
MAX_CARDS = 25

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}
ASCII_SPACE = " \t\n\r\f\v"

CARD_FIELDS = ["departure_time", "arrival_time", "duration", "price", "destination_airport", "is_direct",
               "checked_baggage", "hand_baggage", "layover_airport", "layover_title", "fare_label"]

CARD = T.StructType([*[T.StructField(f, T.StringType()) for f in CARD_FIELDS],
                     T.StructField("airlines", T.ArrayType(T.StringType()))])

PARSED_PAGE = T.StructType([T.StructField("n_cards", T.IntegerType()), T.StructField("has_block_class", T.BooleanType()),
                            T.StructField("cards", T.ArrayType(CARD))])


class _Node:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, _Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, _Node))

    def texts(self):
        """Descendant text pieces in document order."""
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, _Node):
                stack.extend(reversed(item.children))
            else:
                yield item

    def text(self) -> str:
        return "".join(self.texts()).strip(ASCII_SPACE)

    def find(self, tag: str | None = None, cls: str | None = None):
        return [e for e in self.elements() if (tag is None or e.tag == tag) and (cls is None or cls in e.classes)]


class _TreeBuilder(HTMLParser):
    """Lenient tree builder: void tags never open, stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]
        self.cards: list[_Node] = []
        self.has_block_class = False

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if BLOCK_CLASS in node.classes:
            self.has_block_class = True
        if tag == "div" and CARD_CLASS in node.classes:
            self.cards.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _first_text(card: _Node, tag: str, cls: str):
    found = card.find(tag, cls)
    return found[0].text() if found else None


def _label(card: _Node, cls: str):
    for holder in card.find(None, cls):
        for piece in holder.texts():
            if piece.strip(ASCII_SPACE):
                return piece.strip(ASCII_SPACE)
    return None


def _baggage(card: _Node):
    holders = card.find("div", "ac27")
    if not holders:
        return None, None
    entries = [c for c in holders[0].children if isinstance(c, _Node)]

    def second_div(entry):
        divs = [c for c in entry.children if isinstance(c, _Node) and c.tag == "div"]
        return divs[1].text() if len(divs) > 1 else None

    hand = second_div(entries[0]) if len(entries) > 0 else None
    checked = second_div(entries[1]) if len(entries) > 1 else None
    return hand, checked


def read_card(card: _Node) -> dict:
    """The raw fields of one offer card, read inside the card only."""
    clocks = card.find("div", "vmXl")
    departure = clocks[0].text() if clocks else None
    stops = clocks[1].text() if len(clocks) > 1 else None
    direct = not (stops is not None and "escale" in stops)
    hand, checked = _baggage(card)
    infos = card.find("span", "jLhY-airport-info")
    airport = None
    if infos:
        spans = infos[-1].find("span")
        airport = spans[0].text() if spans else None
    airlines = []
    for holder in card.find(None, "c5iUd-leg-carrier"):
        for img in holder.find("img"):
            alt = (img.attrs.get("alt") or "").strip(ASCII_SPACE)
            if alt:
                airlines.append(alt)
    layover_airport = layover_title = None
    if not direct:
        for box in card.find(None, "JWEO"):
            for leg in box.find(None, "c_cgF"):
                spans = leg.find("span")
                titled = [s for s in spans if "title" in s.attrs]
                chosen = titled[0] if titled else (spans[0] if spans else None)
                if chosen is not None:
                    layover_airport = chosen.text()
                    layover_title = chosen.attrs.get("title")
                    break
            if layover_airport is not None:
                break
    fare = _label(card, "M_JD-large-display")
    if fare is None:
        fare = _label(card, "DOum-name")
    return {
        "departure_time": departure, "arrival_time": stops if direct else None,
        "duration": _first_text(card, "div", "xdW8"), "price": _first_text(card, "div", "f8F1"),
        "destination_airport": airport, "is_direct": "true" if direct else "false",
        "checked_baggage": checked, "hand_baggage": hand, "layover_airport": layover_airport,
        "layover_title": layover_title, "fare_label": fare, "airlines": airlines,
    }


def parse_page(html: str | None, read_fields: bool = True) -> tuple[int, bool, list[dict]]:
    """Card count, block-class flag and, if ``read_fields``, the fields of every card."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    cards = [read_card(c) for c in builder.cards] if read_fields else []
    return len(builder.cards), builder.has_block_class, cards
