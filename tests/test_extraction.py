"""Product card extraction from hand-written pages covering the awkward markup cases."""

from __future__ import annotations

from tabula.operators.extraction import extract_products

# All pages are made up for the test.
MINIMAL = """<ol><li><article class="product_pod">
  <img alt="Salt &amp; Stone"><p class="star-rating Four"></p><p class="price_color">£12.50</p>
</article></li></ol>"""

NO_LIST = """<html><body><article class="product_pod"><img alt="Loose"><p class="price_color">£1.00</p></article>
</body></html>"""

TWO_LISTS = """<div><article class="product_pod"><img alt="Before list"></article>
<ol class="row">
 <li><article class="product_pod featured"><div><a><img alt="First" class="thumbnail"></a></div>
   <p class="star-rating Three extra"><i></i></p><h3>First</h3><div><p class="price_color">€7.25</p></div></article></li>
 <li><article class="product_pod"><img alt="No price"><p class="star-rating"></p></article></li>
 <li><article class="product_pod"><img alt="Unclosed"><p class="star-rating Two"></p><p class="price_color">£3.10</p></li>
 <li><article class="other"><img alt="Not a card"></article></li>
 <li><article class="product_pod"><p class="price_color">£n/a</p></article></li>
</ol>
<ol><li><article class="product_pod"><img alt="Second list"></article></li></ol></div>"""

SCRIPT_AND_COMMENT = """<head><script>var t = '<ol><li><article class="product_pod"><img alt="Script"></article></li></ol>';</script>
</head><body><!-- <ol><li><article class="product_pod"><img alt="Comment"></article></li></ol> -->
<ol><li><article class="product_pod"><img alt="Caf&eacute; &quot;Noir&quot;"><p class="star-rating One"></p>
<p class="price_color">£0.99</p></article></li></ol></body>"""


def test_extract_products(spark):
    pages = spark.createDataFrame(
        [(1, MINIMAL), (2, NO_LIST), (3, TWO_LISTS), (4, SCRIPT_AND_COMMENT), (1, MINIMAL), (5, None)],
        "page_id long, html string",
    )
    rows = sorted(tuple(r) for r in extract_products(pages).collect())
    assert rows == [
        (1, 1, "Salt & Stone", 12.5, "Four"),
        (3, 1, "First", 7.25, "Three"),
        (3, 2, "No price", None, None),
        (3, 3, "Unclosed", 3.1, "Two"),
        (3, 4, None, None, None),
        (4, 1, 'Café "Noir"', 0.99, "One"),
    ]
    assert extract_products(pages).columns == ["page_id", "position", "title", "price", "star_rating"]


def test_extraction_count_on_stored_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/catalog_pages.parquet")
    out = extract_products(pages)
    assert out.count() > 0
    per_page = out.groupBy("page_id").count().collect()
    assert all(r["count"] <= 20 for r in per_page)
    # Positions run 1..k on every page.
    from pyspark.sql import functions as F

    gaps = out.groupBy("page_id").agg(F.max("position").alias("m"), F.count("*").alias("n")).where("m != n")
    assert gaps.count() == 0


def test_export_round_trip(spark, tmp_path):
    from tabula.plans.catalog import EXPORT_SCHEMA, export_catalog
    from tabula.sources.tables import csv_scan

    pages = spark.createDataFrame([(2, TWO_LISTS), (1, MINIMAL), (4, SCRIPT_AND_COMMENT)], "page_id long, html string")
    products = extract_products(pages)
    export_catalog(products, str(tmp_path / "export"))
    back = sorted(tuple(r) for r in csv_scan(spark, str(tmp_path / "export"), EXPORT_SCHEMA).collect())
    expected = sorted(products.collect(), key=lambda r: (r.page_id, r.position))
    assert back == [(i, r.title, r.price, r.star_rating) for i, r in enumerate(expected)]


def test_unreadable_page_is_reported():
    import pandas as pd
    import pytest

    from tabula.operators.extraction import _card_batches

    pages = pd.DataFrame({"page_id": [7], "html": [5]})
    with pytest.raises(ValueError, match="page 7"):
        list(_card_batches([pages]))


def test_odd_marked_section_is_a_comment(spark):
    pages = spark.createDataFrame([(1, "<![odd[ x ]]>" + MINIMAL)], "page_id long, html string")
    assert [r.title for r in extract_products(pages).collect()] == ["Salt & Stone"]


def test_large_batches_are_parsed_a_few_pages_at_a_time(monkeypatch):
    import pyarrow as pa

    from tabula.operators import extraction

    html = '<ol><li><article class="product_pod"><img alt="A"><p class="price_color">£1</p></article></li></ol>'
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": [html] * 1000})
    sizes, parse = [], extraction._card_batches
    monkeypatch.setattr(extraction, "_card_batches", lambda pieces: parse(sizes.append(len(p)) or p for p in pieces))
    cards = pa.Table.from_batches(extraction._cards_in_pieces([pages])).to_pydict()
    assert max(sizes) <= extraction.PIECE_ROWS < 1000
    assert cards["page_id"] == list(range(1000)) and set(cards["price_text"]) == {"£1"}
