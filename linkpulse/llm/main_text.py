"""The main text of web pages.

A page is cut into flat blocks of text. Each block is described by its number of
words and the share of them in links, by the same figures of its neighbours, and
by the elements around it. A decision tree, trained on the small labelled table
below, tells blocks of the article from menus, notices and the like.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
SILENT = frozenset("head script style noscript template svg math iframe object canvas video audio select textarea button title".split())
#: Elements that surround the article rather than being part of it.
AROUND = frozenset("nav header footer aside menu dialog".split())
#: Words in class, id or role that mark such surroundings. A wrapper of the whole page can have one too, and so can a form be such a wrapper.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal "
    "newsletter subscribe signup login search menu nav navbar navigation breadcrumb breadcrumbs sidebar aside footer header masthead comment comments "
    "reply replies disqus share sharing social related recommended widget toolbar pagination pager contentinfo complementary copyright disclaimer "
    "colophon".split()
)
HIDDEN = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
#: Elements that end an open one of the same group when they start; a paragraph ends where any block starts.
FOLLOWERS = {tag: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("thead", "tbody", "tfoot")) for tag in group}
#: A block of so many words, mostly outside links, can be the text that marked elements surround.
TEXT_WORDS = 10

FEATURES = ("around", "in_article", "words", "linked", "words_beside", "linked_beside")
#: Labelled blocks. ``around``: inside an element that surrounds articles; a half where all text of the page is
#: marked as much. ``in_article``: 1 inside an article
#: element, 0 on a page without one, -1 elsewhere on a page with one. ``linked``: share of words in links.
#: ``beside``: the longer neighbour's words and the neighbours' mean share in links. Last: part of the main text.
EXAMPLES = (
    (0, 1, 6, 0.0, 80, 0.00, 1), (0, 1, 80, 0.0, 60, 0.00, 1), (0, 1, 2, 0.0, 40, 0.00, 1), (0, 1, 45, 0.1, 2, 0.00, 1),
    (0, 1, 1, 0.0, 1, 0.50, 1), (0, 1, 12, 1.0, 90, 0.00, 1), (0, 1, 30, 0.5, 3, 0.50, 1), (0, 1, 300, 0.0, 8, 1.00, 1),
    (1, 1, 3, 1.0, 3, 1.00, 0), (1, 1, 25, 0.0, 70, 0.00, 0), (1, 1, 120, 0.0, 15, 0.00, 0), (1, 1, 8, 0.0, 90, 0.10, 0),
    (1, 0, 4, 1.0, 4, 1.00, 0), (1, 0, 60, 0.0, 90, 0.00, 0), (1, 0, 14, 0.2, 50, 0.00, 0), (1, 0, 200, 0.0, 30, 0.00, 0),
    (1, -1, 1, 1.0, 1, 1.00, 0), (1, -1, 9, 0.0, 6, 0.50, 0), (1, -1, 70, 0.0, 40, 0.00, 0), (1, -1, 150, 0.1, 9, 0.00, 0),
    (0, -1, 3, 1.0, 3, 1.00, 0), (0, -1, 12, 0.0, 60, 0.00, 0), (0, -1, 50, 0.0, 80, 0.00, 0), (0, -1, 110, 0.3, 20, 0.50, 0),
    (0, 0, 40, 0.0, 60, 0.00, 1), (0, 0, 90, 0.1, 5, 0.50, 1), (0, 0, 25, 0.0, 8, 0.00, 1), (0, 0, 15, 0.2, 12, 0.10, 1),
    (0, 0, 7, 0.0, 70, 0.00, 1), (0, 0, 3, 0.0, 45, 0.00, 1), (0, 0, 2, 0.0, 20, 0.00, 1), (0, 0, 180, 0.0, 4, 1.00, 1),
    (0, 0, 5, 1.0, 5, 1.00, 0), (0, 0, 30, 0.9, 4, 1.00, 0), (0, 0, 12, 0.8, 60, 0.00, 0), (0, 0, 2, 0.6, 40, 0.00, 0),
    (0, 0, 4, 0.0, 3, 1.00, 0), (0, 0, 6, 0.0, 5, 0.50, 0), (0, 0, 3, 0.0, 6, 0.00, 0), (0, 0, 8, 0.1, 4, 0.90, 0),
    (0.5, 0, 40, 0.0, 60, 0.00, 1), (0.5, 0, 90, 0.1, 5, 0.50, 1), (0.5, 0, 15, 0.2, 12, 0.10, 1), (0.5, 0, 3, 0.0, 45, 0.00, 1),
    (0.5, 0, 5, 1.0, 5, 1.00, 0), (0.5, 0, 30, 0.9, 4, 1.00, 0), (0.5, 0, 4, 0.0, 3, 1.00, 0), (0.5, 0, 3, 0.0, 6, 0.00, 0),
)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks in page order, one per line, without
    anything around it. Character references are decoded and white space inside
    a block becomes one space. Null or empty HTML and pages without main text
    give an empty text; broken markup is read as far as it can be. Pages of any
    length are read whole. Repeated rows are answered each. Other columns are
    not used.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


class Element(NamedTuple):
    """An open element and what holds for the text in it."""

    tag: str
    silent: bool = False
    around: bool = False  # inside an element that surrounds articles
    marks: int = 0  # elements it is in that a name, or being a form, marks as such
    article: bool = False
    linked: bool = False
    block: int = 0  # where the innermost open element that isn't inline stands


class BlockParser(HTMLParser):
    """Collects the text blocks of a page: ``(text, words, linked words, around, marks, in article)``.

    Every element is opened and closed once, and none is searched for among the
    open ones, so the time grows with the length of the page however it is nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, int, bool]] = []
        self.open = [Element("")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parts: list[str] = []
        self.linked = 0
        self.has_article = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.end_before(("p",), ())
            self.end_before(FOLLOWERS.get(tag, ()), ("p", *FOLLOWERS))
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        if tag == "body":  # whatever was left open in the head
            self.close_from(1)
        _, silent, around, marks, article, linked, block = self.open[-1]
        if not silent and tag != "body" and tag != "html":
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            marked = not AROUND_WORDS.isdisjoint(re.split(r"[^a-z]+", named))
            if tag in ("article", "main") and not around and not marked and not self.has_article:
                marks = 0  # the wrapper was named after something else it holds
            around = around or tag in AROUND
            marks += marked or tag == "form"
            silent = tag in SILENT or any(k == "hidden" or k == "style" and v and HIDDEN.search(v) for k, v in attrs)
            article = article or tag in ("article", "main")
            self.has_article |= article
        at = len(self.open)
        self.places[tag].append(at)
        self.open.append(Element(tag, bool(silent), around, marks, article, linked or tag == "a", block if tag in INLINE else at))

    def close_from(self, at: int) -> None:
        for element in self.open[at:]:
            self.places[element.tag].pop()
        del self.open[at:]

    def end_before(self, tags: Sequence[str], inside: Sequence[str]) -> None:
        """End the innermost open element of ``tags``, if only inline elements and those of ``inside`` are open in it."""
        at = self.open[-1].block
        while tags and at:
            if self.open[at].tag in tags:
                return self.close_from(at)
            if self.open[at].tag not in inside:
                return
            at = self.open[at - 1].block

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.places[tag] and (tag not in INLINE or self.places[tag][-1] > self.open[-1].block):
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.parts.append(data)
            if self.open[-1].linked:
                self.linked += len(data.split())

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                last = self.open[-1]
                self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), last.around, last.marks, last.article))
            self.parts, self.linked = [], 0


def blocks_of(html: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page and one row of ``FEATURES`` for each."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if not parser.blocks:
        return [], np.empty((0, len(FEATURES)))
    texts, words, linked, around, marks, article = zip(*parser.blocks, strict=True)
    words, marks, around = np.array(words, float), np.array(marks), np.array(around)
    linked = np.array(linked) / words
    # Marks that all text has belong to wrappers of the page; only further ones set a block apart.
    candidates = marks[~around & (words >= TEXT_WORDS) & (linked < 0.5)]
    usual = 0 if parser.has_article else candidates.min(initial=marks.max())
    around = np.where(around | (marks > usual), 1, np.minimum(marks, 1) / 2)
    article = np.array(article, int) if not parser.has_article else np.where(article, 1, -1)
    before, after = np.concatenate([[0], words[:-1]]), np.concatenate([words[1:], [0]])
    linked_beside = (np.concatenate([[0], linked[:-1]]) + np.concatenate([linked[1:], [0]])) / 2
    return list(texts), np.column_stack([around, article, words, linked, np.maximum(before, after), linked_beside])


def train_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree as nested ``(feature, limit, below or equal, above)``; leaves are the share of positive labels."""
    if labels.min() == labels.max():
        return float(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(labels[side].size * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit
    if best is None:
        return float(labels.mean())
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, limit, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def apply_tree(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, apply_tree(low, rows), apply_tree(high, rows))


@lru_cache(maxsize=1)
def _tree():
    table = np.array(EXAMPLES, float)
    return train_tree(table[:, :-1], table[:, -1])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html in batch.column("html"):
            blocks, rows = blocks_of(html.as_py() or "")
            texts.append("\n".join(b for b, main in zip(blocks, apply_tree(_tree(), rows) > 0.5, strict=True) if main))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )
