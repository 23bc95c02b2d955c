"""Product records from stored catalogue pages.

Pages are parsed as markup with the standard library's ``html.parser``
inside ``mapInArrow``: each task parses its own pages, few at a time, so the
work scales with the number of partitions and memory stays bounded. Script and
style contents and comments are not markup, so cards inside them are not
counted. The number is read natively in Spark afterwards.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tabula.functions.text import parse_price

PIECE_ROWS = 256  # pages that are turned into Python strings at once
CARD_SCHEMA = "page_id long, position int, title string, price_text string, star_rating string"


def _card_batches(batches):
    """Per-partition parser; self-contained so that executors need nothing but the standard library."""
    from html.parser import HTMLParser

    import pandas as pd

    class CardParser(HTMLParser):
        """Collects product cards inside the first ``ol`` of a page."""

        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.ol_depth = 0          # nesting depth inside the first ol
            self.ol_done = False       # the first ol has been closed
            self.li_depth = 0
            self.card = None           # open card: dict of fields
            self.card_li_depth = 0
            self.cards = []
            self.price_depth = 0       # >0 while inside the price paragraph
            self.p_depth = 0

        def _close_card(self):
            if self.card is not None:
                self.cards.append(self.card)
                self.card = None
                self.price_depth = 0

        def handle_starttag(self, tag, attrs):
            if self.ol_done:
                return
            if tag == "ol":
                self.ol_depth += 1
                return
            if self.ol_depth == 0:
                return
            classes = (dict(attrs).get("class") or "").split()
            if tag == "li":
                self.li_depth += 1
            elif tag == "article" and "product_pod" in classes:
                self._close_card()
                self.card = {"title": None, "price": None, "star": None, "seen_img": False, "seen_p": False}
                self.card_li_depth = self.li_depth
            elif self.card is not None:
                if tag == "img" and not self.card["seen_img"]:
                    self.card["seen_img"] = True
                    self.card["title"] = dict(attrs).get("alt")
                elif tag == "p":
                    if self.price_depth:
                        self.p_depth += 1
                    if not self.card["seen_p"]:
                        self.card["seen_p"] = True
                        self.card["star"] = classes[1] if len(classes) > 1 else None
                    if "price_color" in classes and self.card["price"] is None and not self.price_depth:
                        self.card["price"] = ""
                        self.price_depth = 1
                        self.p_depth = 0

        def parse_marked_section(self, i, report=1):
            # Like a browser, read "<![...>" as a comment, whatever word it holds.
            return self.parse_bogus_comment(i)

        def handle_endtag(self, tag):
            if self.ol_done or self.ol_depth == 0:
                return
            if tag == "ol":
                self.ol_depth -= 1
                if self.ol_depth == 0:
                    self._close_card()
                    self.ol_done = True
            elif tag == "li":
                if self.card is not None and self.li_depth <= self.card_li_depth:
                    self._close_card()
                self.li_depth = max(self.li_depth - 1, 0)
            elif tag == "article":
                self._close_card()
            elif tag == "p" and self.price_depth:
                if self.p_depth:
                    self.p_depth -= 1
                else:
                    self.price_depth = 0

        def handle_data(self, data):
            if self.card is not None and self.price_depth:
                self.card["price"] += data

    for pdf in batches:
        out = {"page_id": [], "position": [], "title": [], "price_text": [], "star_rating": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            parser = CardParser()
            try:
                parser.feed(html or "")
                parser.close()
            except Exception as error:
                raise ValueError(f"page {page_id} cannot be parsed") from error
            parser._close_card()
            for i, card in enumerate(parser.cards, start=1):
                out["page_id"].append(page_id)
                out["position"].append(i)
                out["title"].append(card["title"])
                out["price_text"].append(card["price"])
                out["star_rating"].append(card["star"])
        yield pd.DataFrame(out).astype({"page_id": "int64", "position": "int32"})


def _cards_in_pieces(batches):
    """The cards of Arrow batches, of which only a few pages at a time become Python strings."""
    import pyarrow as pa

    kinds = pa.schema([("page_id", pa.int64()), ("position", pa.int32()), ("title", pa.string()),
                       ("price_text", pa.string()), ("star_rating", pa.string())])
    pieces = (batch.slice(start, PIECE_ROWS).to_pandas() for batch in batches for start in range(0, batch.num_rows, PIECE_ROWS))
    for cards in _card_batches(pieces):
        yield pa.RecordBatch.from_pandas(cards, schema=kinds, preserve_index=False)


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per product card in the first list of each page, with the price as written (``price_text``).

    ``pages`` has ``page_id, html``; pages stored twice under one id count
    once. Pages are parsed where they are stored and the (small) records
    are deduplicated afterwards, so page markup is never shuffled.
    """
    # Ship this module's parser with the task so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cards = pages.select("page_id", "html").mapInArrow(_cards_in_pieces, CARD_SCHEMA)
    return cards.dropDuplicates(["page_id", "position"])


def extract_products(pages: DataFrame) -> DataFrame:
    """The product cards of ``extract_cards`` with the price as a number: ``page_id, position, title, price, star_rating``."""
    return extract_cards(pages).select("page_id", "position", "title", parse_price("price_text").alias("price"), "star_rating")
