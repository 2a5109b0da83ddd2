"""Main text of web pages: text blocks classified by a decision tree.

A page is cut into flat blocks of text at its block elements. Each block is described by its own and
its neighbours' word count and link density, and by whether the markup around it names a
purpose (navigation, advert, comments; or the article). A decision tree learned from the blocks of a few
labelled pages tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.workers import ship_package
from shopstream.session import table_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|title|iframe|object|svg|math|head)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    # A quoted value may hold the sign that ends a tag.
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?+)*+)(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_ELEMENTS = frozenset("nav footer aside form header menu dialog".split())
ARTICLE_ELEMENTS = frozenset("article main".split())
# Words in class, id and role names that tell what a part of a page is for.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo "
                        "cookie cookies copyright dialog disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
                        "notices notification pagination popup promo promoted promotion recommended related replies respond search share sharing "
                        "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_PLAIN, _ARTICLE, _ASIDE = 0, 1, 2

FEATURES = ("zone", "words", "link density", "words before", "link density before", "words after", "link density after")
# Labelled pages, their blocks in order. A block's letter tells its zone: a lies in an element named as the article, s in
# one named as something beside it. Then come its words, after a slash those inside links, and a star for main text.
LABELLED_PAGES = (
    # News: menu, crumbs, headline, paragraphs, a pointer to another story, tags, related stories, footer.
    "s1/1 s1/1 s2/2 s1/1 s3/3 a11* a38* a65* a52/4* a9/9* a71* a33* s2/2 s1/1 s9/9 s11/11 s8/8 s2/2 s1/1 s7",
    "s1/1 s1/1 s1/1 s12 a8* a4* a90* a120/3* a45* a18* s1/1 s1/1 s6/6 s14",
    # One paragraph or two between menu and links.
    "s1/1 s2/2 s1/1 a64* s1/1 s2/2 s1/1", "s2/2 s1/1 a26* s3/3 s1/1", "a30* s1/1 s1/1", "a180/9* s2/2 s1/1 s1/1", "s1/1 a7* a48* s1/1 s1/1 s1/1",
    "a23* a62* a60* s1/1 s1/1 s1/1 s26 s1/1 s2/2",
    # Nothing after the article, or nothing but it.
    "s1/1 a5* a30* a9*", "s2/2 s1/1 a3* a25*", "a4* a2*", "a12*", "a1*", "s1/1 s6 a8* a36* a1*", "a31* a6*", "s7 a2* a3*",
    # Lists of links inside the article.
    "s1/1 s1/1 a6* a61* a2/2 a3/3 a2/2 a60* a66* s1/1 s1/1", "a5* a3/3 a4/4 a3/3 a80* a5* a55* a4* a70* s5", "a65* a1/1 a1/1 a1/1 a65* a65*",
    # Headlines and lines that are links.
    "s1/1 s1/1 a8/8* a55* a70* s2/2 s1/1", "a5/5* a24* a61* a12/12* a44* s1/1", "s1/1 a11/11* a90*", "s3/3 a7/7* a3* a48* a6/6* a52* a9/8* a75* s1/1 s2/2",
    # Blog: a long menu, short and long paragraphs, notes, comments.
    "s4/4 s1/1 s1/1 s1/1 s1/1 s1/1 a5* a3* a14* a29* a3* a41/7* a1* a77* a16* s2 s31 s2 s58 s2 s12 s1/1 s6",
    # Recipe and reference: many short blocks.
    "s1/1 s1/1 a4* a22* a2* a3* a4* a3* a5* a2* a31* a27* a35* s2/2 s2/2 s4",
    "s2/2 s3/3 s1/1 a2* a17* a6* a9* a2* a12/2* a44* a3* a50/10* s1/1 s3/3 s6/1",
    # Notices, forms and adverts around it.
    "s24/1 s1/1 s1/1 s1/1 s9 a12* a57* s8 a49* a83* s15 s3 s1/1 s27 s1/1 s1/1", "s30 s1/1 a40* a40* s45 s110 s3/3", "s5 s6 a3* a2* s4 s70 s28 s1/1 s1/1",
    "s1/1 s1/1 s4 s27 s1/1 s2/2 s1/1", "s1/1 s1/1 s3 s2/2 s2/2 s5",
)


def labelled_blocks() -> np.ndarray:
    """The features and label of every block of the labelled pages, with their zones and, as if nothing were named, without.

    Without names, text beside the article is left out if it is as long as a paragraph: nothing tells it apart.
    """
    rows = []
    for page in LABELLED_PAGES:
        blocks = [(_ARTICLE if kind == "a" else _ASIDE, int(words), int(linked or 0) / int(words), star == "*")
                  for kind, words, linked, star in re.findall(r"([as])(\d+)(?:/(\d+))?(\*?)", page)]
        around = [(0, 0.0), *((words, density) for _, words, density, _ in blocks), (0, 0.0)]
        for i, (zone, words, density, main) in enumerate(blocks):
            features = [words, density, *around[i], *around[i + 2], main]
            rows.append([zone, *features])
            if main or words < 12 or density > 0.5:
                rows.append([_PLAIN, *features])
    return np.array(rows, float)


SMALLEST_SPLIT = 6


@dataclass
class Node:
    """A split (``feature`` below or equal to ``limit`` goes left) or, without children, a decision."""

    main: bool
    feature: int = 0
    limit: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def decide(self, features: np.ndarray) -> np.ndarray:
        if self.left is None:
            return np.full(len(features), self.main)
        below = features[:, self.feature] <= self.limit
        result = np.empty(len(features), bool)
        result[below], result[~below] = self.left.decide(features[below]), self.right.decide(features[~below])
        return result


def learn_tree(features: np.ndarray, labels: np.ndarray) -> Node:
    """A decision tree grown by Gini impurity until its leaves are pure or hold less than ``SMALLEST_SPLIT`` blocks."""
    node = Node(bool(labels.mean() >= 0.5))
    if labels.min() == labels.max() or len(labels) < SMALLEST_SPLIT:
        return node
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] <= limit
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, limit, below)
    if best:
        _, node.feature, node.limit, below = best
        node.left, node.right = learn_tree(features[below], labels[below]), learn_tree(features[~below], labels[~below])
    return node


@lru_cache(maxsize=1)
def block_classifier() -> Node:
    table = labelled_blocks()
    return learn_tree(table[:, :-1], table[:, -1])


def _names_article(value: str) -> bool:
    """Whether class, id or role names tell of the article, as ``post`` or ``content-sidebar-wrap`` do, but not ``post-comments``."""
    for name in value.lower().split():
        parts = re.findall("[a-z]+", name)
        known = [part for part in parts if part in ASIDE_NAMES or part in ARTICLE_NAMES]
        if known and known[0] in ARTICLE_NAMES and parts[-1] not in ASIDE_NAMES:
            return True
    return False


def _zone(name: str, attributes: str, around: int, open_elements: list[tuple[str, int]]) -> int:
    if around == _ASIDE:
        return _ASIDE
    if name in ASIDE_ELEMENTS:
        # An article's own header holds its headline.
        return _ARTICLE if name == "header" and around == _ARTICLE else _ASIDE
    if attributes:
        if _HIDDEN.search(attributes):
            return _ASIDE
        names = {part for value in _NAMED.findall(attributes) for part in re.split(r"[^a-z]+", value.lower())}
        if names & ASIDE_NAMES and name not in ("html", "body"):
            if any(_names_article(value.strip("\"'")) for value in _NAMED.findall(attributes)):
                # A frame around the article and something beside it: the elements inside tell them apart.
                return _ARTICLE if name in ARTICLE_ELEMENTS else around
            # An article inside another is a reader's comment or a pointer to a further article.
            return _ARTICLE if name in ARTICLE_ELEMENTS and all(outer != "article" for outer, _ in open_elements) else _ASIDE
        if names & ARTICLE_NAMES:
            return _ARTICLE
    return _ARTICLE if name in ARTICLE_ELEMENTS else around


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The page's blocks in order: text, number of words, words inside links, and zone."""
    blocks, texts, linked, in_link, zone, at = [], [], [], 0, _PLAIN, 0
    open_elements: list[tuple[str, int]] = []

    def close_block() -> None:
        if texts and (words := "".join(texts).split()):
            blocks.append((" ".join(words), len(words), min(len(words), len("".join(linked).split())), zone))
        texts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            texts.append(html.unescape(text))
            linked.append(texts[-1] if in_link else " ")

    for markup in _MARKUP.finditer(page):
        add(page[at:markup.start()])
        at = markup.end()
        name = (markup[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = 0 if markup[2] else 1
        elif name == "br":
            add(" ")
        if name not in INLINE:
            close_block()
            in_link = in_link and name != "p"
        if name in EMPTY:
            continue
        if not markup[2]:
            inner = _zone(name, markup[4], zone, open_elements)
            open_elements.append((name, zone))
            if inner != zone:
                close_block()
                zone = inner
        elif name not in INLINE or zone == _ASIDE:
            # Ends the nearest open element of this name and all that were left open in it.
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    if open_elements[depth][1] != zone:
                        close_block()
                    zone = open_elements[depth][1]
                    del open_elements[depth:]
                    break
    add(page[at:])
    close_block()
    return blocks


def main_texts(pages: list[str | None]) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    cut = [text_blocks(page) if page else [] for page in pages]
    sizes = np.array([len(blocks) for blocks in cut], int)
    numbers = np.array([block[1:] for blocks in cut for block in blocks], float).reshape(-1, 3)
    own = np.stack([numbers[:, 0], numbers[:, 1] / np.maximum(numbers[:, 0], 1)], 1)
    page = np.repeat(np.arange(len(cut)), sizes)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (page[1:] == page[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    main = block_classifier().decide(np.concatenate([numbers[:, 2:], own, before, after], 1)).tolist()
    chosen = iter(main)
    return ["\n".join(block[0] for block in blocks if next(chosen)) for blocks in cut]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The pages with ``text``, their main text, in place of ``html``, and its length ``n_chars``.

    Main text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments. Character references are decoded, white space in a block becomes one space, and blocks are
    joined by line feeds. A null or empty page has an empty text. Broken markup is read as far as it goes.
    Input columns named ``text`` or ``n_chars`` are replaced.
    """
    ship_package(pages)
    rows = pages.drop("text", "n_chars").withColumn("html", F.col("html").cast("string"))
    others = [name for name in rows.columns if name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in others), pa.array(main_texts(part.column("html").to_pylist()), pa.string())],
                    [*others, "text"])

    return rows.mapInArrow(run, rows.select(*others).schema.add("text", "string")).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url", "html"))
