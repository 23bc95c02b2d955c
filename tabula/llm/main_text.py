"""The main text of web pages, told from menus, adverts and comments by a minimum cut.

A page is read as a row of text blocks. A classifier says for each block how far
it looks like content; that becomes a capacity to one of two terminals. Blocks
that follow each other, and blocks that share a parent, are tied by smoothness
edges. The cheapest cut between the terminals labels all blocks of a page at once.

The classifier learns from the pages' own markup: text inside ``article`` or
``main`` against text inside ``nav``, ``footer`` and the like.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow, pieces, texts_of, with_columns
from tabula.sources.tables import read_table

TRAINING_PAGES = 2_000
TRAINING_BLOCKS = 200  # of each training page

# Elements that start a block of their own, those without an end tag, those whose text is not shown, and those without markup inside.
BLOCKS = frozenset(
    "address article aside blockquote body button canvas caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript object ol optgroup option p "
    "pre script search section select style summary svg table tbody td template textarea tfoot th thead title tr ul".split())
VOID = frozenset(["hr"])
HIDDEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
RAW = {tag: re.compile(f"</{tag}(?![a-z0-9-])", re.I) for tag in ("iframe", "script", "style", "textarea", "title")}
# An opening element ends open ones of these kinds, up to the given ones around it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
LISTS = frozenset("ul ol menu dir dl table select".split())
CELLS = frozenset("td th caption button object table".split())

# What elements, and words in their class, id or role, say about the text inside.
CONTENT_TAGS, OTHER_TAGS = frozenset(["article", "main"]), frozenset("nav footer aside menu dialog search".split())
CONTENT_WORDS = frozenset("article content entry main maincontent post postbody story".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "copyright disclaimer discussion disqus footer header legal login masthead menu nav navbar navigation newsletter notice "
    "pagination pager popup privacy promo promoted promotion recommended related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split())
NEGATIONS = frozenset(["has", "no", "with", "without"])
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# A comment, a declaration, an end tag or a start tag with its attributes; what is cut off by the page's end counts as well.
_MARK = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?|/([a-z][^\s/>]*+)?[^>]*+>?|"""
    r"""([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""", re.I | re.S)

UNKNOWN, CONTENT, OTHER, FORM = range(4)
# Log-odds for content that the markup around a block adds to those of its text.
MARKUP = (0.0, 4.0, -5.0, -3.0)
TEXT_LIMIT = 2.5
FOLLOWS, SHARES_PARENT = 0.4, 0.4

FEATURES = ("constant", "length", "links", "sentence end", "list item", "heading", "short", "symbols")
# Where a table's pages do not say which text is content, these weights stand.
USUAL_WEIGHTS = (-1.5, 0.8, -3.0, 1.0, -0.5, 0.5, -0.5, -1.0)


class Frame:
    """An open element: its tag, the kind of text it holds, and whether it hides it."""

    __slots__ = ("tag", "kind", "hidden", "number")

    def __init__(self, tag: str, kind: int, hidden: bool, number: int):
        self.tag, self.kind, self.hidden, self.number = tag, kind, hidden, number


def kind_of(tag: str, attributes: str, above: int) -> int:
    """The kind of text in an element. Nothing inside a menu, footer or comment list turns into content again."""
    if above == OTHER or tag in ("html", "body"):
        return above
    if tag in OTHER_TAGS or (tag == "header" and above != CONTENT):
        return OTHER
    if attributes:
        words = {word.lower() for value in _NAMES.findall(attributes) for word in _WORDS.findall(value)}
        content, other = words & CONTENT_WORDS, words & OTHER_WORDS
        if other and not words & NEGATIONS and not (content and other == {"header"}):
            return OTHER
        if content:
            return CONTENT
    if tag in CONTENT_TAGS:
        return CONTENT
    if tag == "form":  # one around the whole page may hold the article, one inside the article does not
        return OTHER if above == CONTENT else FORM
    return above


class PageReader:
    """Collects a page's blocks as (text, share of it in links, tag, kind, parent)."""

    def __init__(self):
        self.open = [Frame("", UNKNOWN, False, 0)]
        self.count, self.elements = Counter(), 0
        self.blocks: list[tuple] = []
        self.parts: list[str] = []
        self.linked, self.link = 0, 0

    def read(self, page: str) -> list[tuple]:
        """All blocks of the page, in order."""
        at = 0
        while at < len(page):
            mark = _MARK.search(page, at)
            self.add(page[at:mark.start() if mark else len(page)])
            if not mark:
                break
            at = mark.end()
            end, start, attributes = mark.groups()
            if end:
                self.end(end.lower())
            elif start:
                start = start.lower()
                self.start(start, attributes)
                if start in RAW:
                    closing = RAW[start].search(page, at)
                    at = closing.start() if closing else len(page)
        self.end_block()
        return self.blocks

    def add(self, text: str) -> None:
        if text and not self.open[-1].hidden:
            if "&" in text:
                text = html.unescape(text)
            self.parts.append(text)
            if self.link:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                frame, parent = self.open[-1], self.open[-2] if len(self.open) > 1 else self.open[-1]
                self.blocks.append((text, min(1.0, self.linked / len(text)), frame.tag, frame.kind, parent.number))
            self.parts, self.linked = [], 0

    def close(self, tags: set[str], stops: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these kinds, unless one of ``stops`` lies between."""
        if not any(map(self.count.get, tags)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                for frame in self.open[depth:]:
                    self.count[frame.tag] -= 1
                del self.open[depth:]
                if self.link > depth:
                    self.link = 0
                return
            if self.open[depth].tag in stops:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append("\n")
        elif tag == "a":
            self.link = len(self.open)
        if tag not in BLOCKS:
            return
        self.end_block()
        self.close({"p"}, CELLS)
        if tag in ENDS:
            self.close(ENDS[tag], LISTS)
        elif tag == "body":
            self.close({"head"})
        if tag not in VOID and not (tag == "svg" and attributes.endswith("/")):
            above = self.open[-1]
            self.elements += 1
            self.open.append(Frame(tag, kind_of(tag, attributes, above.kind), above.hidden or tag in HIDDEN, self.elements))
            self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        elif tag in BLOCKS:
            self.end_block()
            self.close({tag})


def page_blocks(page: str) -> list[tuple]:
    """The text blocks of a page in their order; white space inside each is one space."""
    return PageReader().read(page)


def block_features(block: tuple) -> tuple[float, ...]:
    """What the text of a block says, apart from the markup around it."""
    text, linked, tag, _, _ = block
    length = len(text)
    return (1.0, math.log10(length), linked, float(text[-1] in ".!?:\"”»…"), float(tag in ("li", "td", "th", "dd", "dt")),
            float(tag in ("h1", "h2", "h3")), float(length < 25), float(any(c in text for c in "©|·»›")))


def minimum_cut(leaning: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut parts it from the sink.

    A node with a positive ``leaning`` is tied to the source by that capacity, one
    with a negative leaning to the sink. ``edges`` (a, b, capacity) hold both ways.
    Flow is sent along shortest paths. What a node without a way to the sink
    still reaches lies on the source's side for good, and is not searched again.
    """
    left = list(leaning)
    room: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    source_side = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-12 and not source_side[start]:
            came, waiting, sink = {start: start}, deque([start]), None
            while waiting and sink is None:
                node = waiting.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-12 and other not in came:
                        came[other] = node
                        if left[other] < -1e-12:
                            sink = other
                            break
                        waiting.append(other)
            if sink is None:
                for node in came:
                    source_side[node] = True
                break
            path = [sink]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[sink], *(room[a][b] for a, b in steps))
            left[start] -= flow
            left[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return source_side


def smoothness(blocks: list[tuple]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and between blocks of one parent however much lies between them."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if block[4] in last:
            edges.append((last[block[4]], i, SHARES_PARENT))
        last[block[4]] = i
    return edges


def main_text(page: str, weights: tuple[float, ...] = USUAL_WEIGHTS) -> str:
    """The blocks that the cut leaves with the content, one to a line."""
    blocks = page_blocks(page)
    leaning = []
    for block in blocks:
        said = sum(w * x for w, x in zip(weights, block_features(block)))
        leaning.append(max(-TEXT_LIMIT, min(TEXT_LIMIT, said)) + MARKUP[block[3]])
    kept = minimum_cut(leaning, smoothness(blocks))
    return "\n".join(block[0] for block, keep in zip(blocks, kept) if keep)


def _labelled(batches):
    """The features of blocks whose markup says what they are."""
    for batch in pieces(batches, "html"):
        found = [(block_features(b), b[3] == CONTENT) for page in texts_of(batch, "html")
                 for b in page_blocks(page)[:TRAINING_BLOCKS] if b[3] in (CONTENT, OTHER)]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.float64())), pa.array([y for _, y in found], pa.bool_())],
                                         names=["features", "content"])


def train(pages: DataFrame, key: str = "page_id") -> tuple[float, ...]:
    """Weights of the block classifier, by logistic regression drawn towards the usual ones.

    It sees the first ``TRAINING_BLOCKS`` blocks of ``TRAINING_PAGES`` pages, chosen by a hash of their key.
    Both kinds of text weigh the same.
    """
    chosen = pages.select(key).where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(TRAINING_PAGES).distinct()
    rows = map_arrow(pages.select(key, "html").join(F.broadcast(chosen), key, "left_semi").select("html"), _labelled,
                     "features array<double>, content boolean").toPandas()
    usual = np.array(USUAL_WEIGHTS)
    if rows["content"].nunique() < 2:
        return USUAL_WEIGHTS
    x, y = np.array(rows["features"].tolist()), rows["content"].to_numpy(float)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    pull = 0.01 * len(y)
    found = usual.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weight * (y - chance)) - pull * (found - usual)
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + pull * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(found.tolist())


def _extract(batches, weights: tuple[float, ...], keep: list[str]):
    for batch in pieces(batches, "html"):
        texts = [main_text(page, weights) for page in texts_of(batch, "html")]
        yield with_columns(batch, keep, main_text=pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame, weights: tuple[float, ...] = USUAL_WEIGHTS, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and ``main_text`` of each page; NULL, empty and textless pages give an empty text.

    Rows are worked on one by one, so repeated pages stay repeated. Other columns are dropped.
    """
    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep) + "main_text string"
    return map_arrow(pages.select(*keep, "html"), _extract, schema, weights, list(keep))


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages")
    return extract_main_text(pages, train(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
