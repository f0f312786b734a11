"""Main text of web pages, found by a graphical model over the elements of each page.

Every block element of a page is either content or not. Its tag, its class names
and its own text speak for one or the other, and so do its parent and children,
since content stands together: each parent and child share a potential, a
weaker one where the child is a region of its own rather than a plain paragraph. The
elements form a tree, so messages passed up to the root and down again
(sum-product) give the exact probability of each one.

The weights are learned from pages whose authors mark the article by an element
of its own. To make the model work without that mark too, their texts are also
set anew in other layouts, with the usual menus, notices, forms, adverts and
comments around and within the article.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import blocks

LABELLED_PAGES = 400
LABELLED_PAGE_CHARS = 200_000
NEW_LAYOUTS = 3
FEATURES = 4096
EPOCHS = 150

# Elements that stand within a line of text; all others begin a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head noscript script style template title".split())
IN_HEAD = UNSEEN | set("base link meta".split())
# Open elements that a new one of the given name ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# What authors call the article, and elements that are never part of it.
ARTICLE = {"article", "main"}
APART = {"aside", "footer", "form", "nav"}
MARK = "data-content"
# Elements that divide a page, which may differ from what is around them.
REGIONS = ARTICLE | APART | {"div", "header", "section"}
CONTENT_NAMES = ["article", "main", "div", "section", "div content", "div post-body", "div article-text", "section entry", "div main story", "div id-text"]
LINK_NAMES = ["nav", "div menu", "div breadcrumb", "ul nav-list", "div share social", "aside related", "div sidebar widget", "div tags", "header"]
PROSE_NAMES = ["header site-header", "div header", "aside", "div sidebar", "div cookie-notice", "div notice popup", "div ad", "div advert banner",
               "div promo sponsored", "form", "form newsletter subscribe", "div login-form", "section comments", "div comment", "div comment-list",
               "ol replies", "footer", "div footer", "div copyright"]


class Page(HTMLParser):
    """Block elements of a page in order, and the runs of text in them."""

    def __init__(self, source: str):
        super().__init__()
        self.kind: list[tuple[str, str]] = []
        self.parent: list[int] = []
        self.mark: list[str | None] = []
        self.text: list[tuple[int, list[str]]] = []
        self.linked: Counter = Counter()
        self.stack: list[int] = []
        self.opened: Counter = Counter()
        self.unseen = self.in_link = 0
        self.same_block = False
        self._open("html", {})
        self.feed(source)
        self.close()

    def _open(self, tag: str, attributes: dict) -> None:
        self.parent.append(self.stack[-1] if self.stack else -1)
        self.stack.append(len(self.kind))
        self.kind.append((tag, " ".join(attributes.get(n) or "" for n in ("class", "id", "role"))))
        self.mark.append(attributes.get(MARK))
        self.opened[tag] += 1
        self.unseen += tag in UNSEEN
        self.same_block = False

    def _close(self) -> str:
        tag = self.kind[self.stack.pop()][0]
        self.opened[tag] -= 1
        self.unseen -= tag in UNSEEN
        self.same_block, self.in_link = False, 0
        return tag

    def _top(self) -> str:
        return self.kind[self.stack[-1]][0]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        if self._top() == "p" or (self._top() == "head" and tag not in IN_HEAD):
            self._close()
        while self._top() in ENDS.get(tag, ()):
            self._close()
        if tag in VOID or tag == "html":
            self.same_block = False
        else:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        elif tag not in INLINE and tag != "html" and self.opened[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        node = self.stack[-1]
        if not self.same_block:
            self.text.append((node, []))
            self.same_block = True
        self.text[-1][1].append(data)
        if self.in_link:
            self.linked[node] += len(data)

    def runs(self) -> list[tuple[int, str]]:
        """Element and text of each run, white space made single blanks, empty ones left out."""
        tidy = ((node, " ".join("".join(parts).split())) for node, parts in self.text)
        return [(node, text) for node, text in tidy if text]

    def labels(self) -> list[bool]:
        """Whether each element belongs to the article, as the page marks it."""
        inside: list[bool] = []
        for (tag, _), parent, mark in zip(self.kind, self.parent, self.mark):
            within = parent >= 0 and inside[parent]
            inside.append(mark == "yes" if mark else (within or tag in ARTICLE) and tag not in APART)
        return inside


@lru_cache(10_000)
def _name_features(tag: str, names: str) -> tuple[int, ...]:
    words = {f"tag {tag}", *(f"name {w}" for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))}
    return tuple(sorted({zlib.crc32(w.encode()) % FEATURES for w in words}))


class Trees(NamedTuple):
    """The elements of many pages: parents, depths, whether each is a region, and its features."""

    parent: np.ndarray
    depth: np.ndarray
    region: np.ndarray
    feature: np.ndarray
    node: np.ndarray


def trees(pages: list[Page]) -> Trees:
    parent, depth, region, feature, node = [], [], [], [], []
    for page in pages:
        first = len(parent)
        size, ends = Counter(), Counter()
        for at, text in page.runs():
            size[at] += len(text)
            ends[at] += text[-1] in ".!?…"
        for i, (kind, up) in enumerate(zip(page.kind, page.parent)):
            parent.append(first + up if up >= 0 else -1)
            depth.append(depth[first + up] + 1 if up >= 0 else 0)
            region.append(kind[0] in REGIONS or kind[1].strip() != "")
            own = f"text {min(size[i].bit_length() // 2, 5)} {4 * page.linked[i] // (size[i] + 1)}", f"sentence {ends[i] > 0}"
            found = _name_features(*kind) + tuple(zlib.crc32(w.encode()) % FEATURES for w in own)
            feature += found
            node += [first + i] * len(found)
    return Trees(*(np.array(x, np.int64) for x in (parent, depth, region, feature, node)))


def marginals(t: Trees, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content for each element, and the expected count of each
    combination of a parent's and a child's state.

    ``pair[r, a, b]`` is the log potential of a parent in state a and a child in b,
    which is a region if r is 1.
    """
    n = len(t.parent)
    up = np.zeros((n, 2))
    up[:, 1] = np.bincount(t.node, weights[t.feature], n)
    order = np.argsort(t.depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(t.depth[order])) + 1)
    sent = np.zeros((n, 2))
    for level in reversed(levels[1:]):
        sent[level] = np.logaddexp.reduce(up[level, None, :] + pair[t.region[level]], axis=2)
        np.add.at(up, t.parent[level], sent[level])
    belief, together = up.copy(), np.zeros((2, 2, 2))
    for level in levels[1:]:
        above = belief[t.parent[level]] - sent[level]
        joint = above[:, :, None] + pair[t.region[level]] + up[level, None, :]
        belief[level] = np.logaddexp(joint[:, 0], joint[:, 1])
        joint = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
        for r in (0, 1):
            together[r] += joint[t.region[level] == r].sum(axis=0)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), together


def fit(t: Trees, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and potentials by gradient ascent on the likelihood of the labels."""
    weights, pair = np.zeros(FEATURES), np.zeros((2, 2, 2))
    squares, pair_squares = np.full(FEATURES, 1e-3), np.full((2, 2, 2), 1e-3)
    child = np.flatnonzero(t.parent >= 0)
    seen = np.bincount(4 * t.region[child] + 2 * labels[t.parent[child]] + labels[child], minlength=8).reshape(2, 2, 2)
    for _ in range(EPOCHS if len(labels) else 0):
        p, together = marginals(t, weights, pair)
        step = np.bincount(t.feature, (labels - p)[t.node], FEATURES) - 0.1 * weights
        pair_step = seen - together - 0.1 * pair
        squares += step**2
        pair_squares += pair_step**2
        weights += 0.5 * step / np.sqrt(squares)
        pair += 0.5 * pair_step / np.sqrt(pair_squares)
    return weights, pair


def in_new_layout(article: list[str], rest: list[str], rng: random.Random) -> str:
    """The same texts on a made-up page without the author's mark, with other parts around and within the article."""
    def element(name: str, mark: str, inner: str) -> str:
        tag, _, names = name.partition(" ")
        return f'<{tag} class="{names}" {MARK}="{mark}">{inner}</{tag}>'

    def aside() -> str:
        if rng.random() < 0.4:
            words = " ".join(rng.sample(rest, min(3, len(rest)))).split() or ["a"]
            return element(rng.choice(LINK_NAMES), "no", "".join(f"<li><a>{html.escape(w)}</a></li>" for w in words[:12]))
        texts = [html.escape(rng.choice(article + rest)) for _ in range(rng.randint(1, 3))]
        return element(rng.choice(PROSE_NAMES), "no", texts[0] if rng.random() < 0.4 else "".join(f"<p>{t}</p>" for t in texts))

    body = [f"<h{rng.randint(1, 3)}>{html.escape(article[0])}</h1>", *(f"<p>{html.escape(t)}</p>" for t in article[1:])]
    if rng.random() < 0.5:
        body.insert(rng.randint(1, len(body)), aside())
    parts = [aside() for _ in range(rng.randint(1, 4))] + [element(rng.choice(CONTENT_NAMES), "yes", "".join(body))]
    parts += [aside() for _ in range(rng.randint(1, 4))]
    return "<body>" + (f"<div class='wrapper'>{''.join(parts)}</div>" if rng.random() < 0.5 else "".join(parts)) + "</body>"


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "html"):
        pages = []
        for source in batch.column("html").to_pylist():
            page = Page(source)
            inside = page.labels()
            texts: tuple[list[str], list[str]] = ([], [])
            for node, text in page.runs():
                texts[inside[node]].append(text)
            pages.append(page)
            if texts[1]:
                rng = random.Random(zlib.crc32(source.encode()))
                pages += [Page(in_new_layout(texts[1], texts[0] or texts[1], rng)) for _ in range(NEW_LAYOUTS)]
        columns = (*trees(pages), np.array([x for p in pages for x in p.labels()], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([c.astype(np.int32).tobytes()], pa.binary()) for c in columns], names=[*Trees._fields, "labels"])


def learn(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Weights and potentials from at most ``labelled_pages`` pages that mark their article.

    Those with the smallest hash of their source are taken, so a rerun takes the same ones.
    Longer pages than ``LABELLED_PAGE_CHARS`` are not learned from.
    """
    marked = F.col("html").rlike(f"(?i)<({'|'.join(sorted(ARTICLE))})[ >]") & (F.length("html") <= LABELLED_PAGE_CHARS)
    prints = F.xxhash64("html")
    chosen = pages.where(marked).select(prints.alias("print")).distinct().orderBy("print").limit(labelled_pages)
    rows = pages.where(marked).withColumn("print", prints).join(F.broadcast(chosen), "print").dropDuplicates(["print"]).select("html")
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
    nodes = 0
    for row in stored(rows.mapInArrow(_labelled, ", ".join(f"{n} binary" for n in (*Trees._fields, "labels"))), "labelled-pages").collect():
        parent, depth, region, feature, node, labels = (np.frombuffer(x, np.int32).astype(np.int64) for x in row)
        for part, values in zip(parts, (np.where(parent >= 0, parent + nodes, -1), depth, region, feature, node + nodes, labels)):
            part.append(values)
        nodes += len(parent)
    *columns, labels = (np.concatenate(p) for p in parts)
    return fit(Trees(*columns), labels)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` holds the blocks of the article in order, one a line. A null or empty
    page, or one without an article, gives an empty text. If no page of the table
    marks its article there is nothing to learn from, and all visible text is
    returned. Repeated rows get equal texts and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    weights, pair = learn(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            parsed = [Page(source or "") for source in batch.column("html").to_pylist()]
            likely, _ = marginals(trees(parsed), weights, pair)
            texts, first = [], 0
            for page in parsed:
                texts.append("\n".join(text for node, text in page.runs() if likely[first + node] >= 0.5))
                first += len(page.kind)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    types = dict(pages.dtypes)
    return pages.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages`` with its length in characters."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
