"""Main text of made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from tabula.llm import main_text as m

LONG = "The harbour was quiet when the first boats came in, and nobody had heard the news yet. "

PAGES = {
    None: "",
    "": "",
    "<p></p> \n <script>var a = '<p>no</p>';</script>": "",
    # marked up by meaning, with unclosed elements, references and white space
    "<nav><a href=/>Home</a></nav><article><h1>Fish &amp; chips</h1><p><b>One\n two.<br>three<p>&eacute;&#33;<div class=ad>Buy now!</div>"
    "<p>Be.</article><footer>&copy; 2024</footer>": "Fish & chips\nOne two. three\né!\nBe.",
    # by class names only, reader comments and notices inside the article
    f"<div id=header>Site</div><div class='cookie-notice'>{LONG}</div><div class='post-body'><p>{LONG}</p><h2>Then</h2><p>{LONG}</p>"
    f"<div class=comments><p>{LONG}</p></div></div><div class=sidebar><p>{LONG}</p></div>": f"{LONG.strip()}\nThen\n{LONG.strip()}",
    # no names at all: the texts themselves and their neighbours decide
    "<div><a href=1>Home</a></div><div><a href=2>News</a></div><div><a href=3>Sport</a></div>"
    f"<div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><div><a href=4>About</a> | <a href=5>Help</a></div>":
        f"{LONG.strip()}\nYes.\n{LONG.strip()}",
    # forms, header and heading of the article, comment articles, a cut-off end
    f"<header>Shop</header><main><article><header><h1>Title</h1></header><form><label>Mail</label></form><p>{LONG}</p>"
    f"<section id=comments><article class=comment><p>{LONG}</p></article></section><p>{LONG}<a href='x": f"Title\n{LONG.strip()}\n{LONG.strip()}",
    # comments, quoted angle brackets, capital letters, a stray end tag
    f"<!-- <p>no</p> --><ARTICLE><P title='a>b'>{LONG}</P></SPAN><TEXTAREA><p>no</TEXTAREA></ARTICLE>": LONG.strip(),
}


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_pages(number):
    page, expected = list(PAGES.items())[number]
    assert m.main_text(page or "") == expected


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 8)
        leaning = [rng.choice([-2, -1, -0.5, 0, 0.5, 1, 2]) * rng.random() for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.random()) for _ in range(rng.randint(0, 2 * n))]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(sides):
            return sum(-x if s else x for x, s in zip(leaning, sides)) / 2 + sum(c for a, b, c in edges if sides[a] != sides[b])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(m.minimum_cut(leaning, edges)) == pytest.approx(best, abs=1e-9)


def test_very_long_and_deeply_nested_pages():
    page = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article><footer>" + "<div>x</div>" * 20_000
    assert m.main_text(page).count("\n") == 19_999
    assert m.main_text("<div>" * 50_000 + LONG + "</b></p>" * 50_000) == LONG.strip()
    assert m.main_text("<p x=\"" * 20_000) == ""


def test_whole_tables(spark):
    plain = f"<nav><ul><li><a>News</a><li><a>Sport</a></ul></nav><article><p>{LONG * 3}<p>Yes.</article><footer>&copy; Us</footer>"
    told = PAGES | {plain: f"{(LONG * 3).strip()}\nYes."}
    pages = [(i, "u", page, "x") for i, page in enumerate([*PAGES, *[plain] * 30])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, main_text string")
    weights = m.train(table)
    assert len(weights) == len(m.USUAL_WEIGHTS) and weights != m.USUAL_WEIGHTS
    found = {r["page_id"]: r["main_text"] for r in m.extract_main_text(table, weights).collect()}
    assert found == {i: told[page] for i, _, page, _ in pages}
    none = table.where("false")
    assert m.train(none) == m.USUAL_WEIGHTS and m.extract_main_text(none).isEmpty()
