"""The main text of web pages, chosen block by block with boosted trees.

A page becomes a tree of block elements; inline markup just adds to the text of its block. Each block is
described by its text and link density, depth, siblings and the words in its tag, class, id and role.
The trees learn from pages whose markup names its parts (``article``, ``nav``, ``class="comments"``), once
with those words and once without, so that they also judge pages that name nothing. Choices are then made
for whole branches: a block is kept only inside kept blocks, where that gives the best total.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendcheck.llm import boosting
from spendcheck.llm.storage import corpus_table

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
UNSEEN = frozenset("head title script style template noscript iframe object svg foreignobject math select datalist".split())
# Start tags show where unseen elements without an end tag end: a head at what cannot stand in it, a drawing at these.
IN_HEAD = frozenset("html head base link meta title style script noscript template".split())
NOT_DRAWN = frozenset("blockquote center div dl h1 h2 h3 h4 h5 h6 hr li menu ol p pre table ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an opening tag closes without an end tag, and the elements within which it looks for it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = frozenset("ul ol dl table body html".split())

MAIN = frozenset("article main content post entry story articlebody maincontent".split())
ASIDE = frozenset(
    "nav menu footer aside sidebar ad ads advert advertisement banner promo promotion sponsor sponsored cookie "
    "cookies consent gdpr notice popup modal newsletter subscribe signup form comment comments respond reply "
    "discussion related share sharing social breadcrumb breadcrumbs pagination pager widget search login toolbar".split()
)
HEAD = frozenset("header masthead topbar".split())  # of the page, unless inside its main part
# Names such as "right-sidebar" on these, and on other blocks around the main part, tell of the layout; the latter tags mean what they say.
FRAME = frozenset("html body main".split())
BESIDE = frozenset("nav aside footer header".split())

TRAINING_PAGES = 400
TRAINING_BLOCKS = 80_000
PROSE_LENGTH, PROSE_LINKS = 60, 0.3  # characters and share of link text that tell main text on pages that name nothing
# Parts that many sites have but a sample may lack; set around text of the page itself.
ADDED_PARTS = (
    ("<body>", '<body><div class="cookie-notice"><p>{}</p></div><header><div>{}</div></header><div><div>'),
    ("</article>", '<section class="comments"><div><p>{}</p></div><form><p>{}</p></form></section></article>'),
    ("</body>", '<aside class="sidebar"><div><p>{}</p></div></aside></body>'),
)
TEXTS = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
BLOCKS = pa.schema({"features": pa.list_(pa.float32()), "main": pa.float64()})


class PageBlocks(HTMLParser):
    """Block elements of a page in order, and its text in pieces of (block, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.words, self.pieces = [-1], [""], [frozenset()], []
        # Open elements know how many unseen ones were open before them: those that came later end with them.
        self._open: list[tuple[str, int, int]] = [("", 0, 0)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # of open elements, by tag
        self._inline: defaultdict[str, list[int]] = defaultdict(list)
        self._unseen: list[str] = []
        self._links = 0
        self.links = [0]
        self._new = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and not self._places["body"]:
            self._unseen.clear()
        while self._unseen and self._ends_unseen(tag):
            self._unseen.pop()
        if tag in UNSEEN:
            self._unseen.append(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag in INLINE and tag not in EMPTY:
            self._inline[tag].append(len(self._unseen))
            self._links += tag == "a"
        if tag in INLINE or tag in UNSEEN or tag in EMPTY:
            self._new |= tag == "hr"
            return
        if self._open[-1][0] == "p":
            self._open.pop()
            self._places["p"].pop()
        if ended := CLOSES.get(tag):
            within = max((self._places[name][-1] for name in HOLDS if self._places[name]), default=0)
            later = [at for name in ended for at in self._places[name][bisect_right(self._places[name], within) :][:1]]
            if later:
                self._close(min(later))
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.parent.append(self._open[-1][1])
        self.tags.append(tag)
        self.words.append(frozenset(re.split(r"[^a-z]+", f"{tag} {named}".lower())))
        self.links.append(0)
        self._places[tag].append(len(self._open))
        self._open.append((tag, len(self.parent) - 1, len(self._unseen)))
        self._links, self._new = 0, True

    def _ends_unseen(self, tag: str) -> bool:
        last = self._unseen[-1]
        return tag not in IN_HEAD if last == "head" else last in ("svg", "math") and tag in NOT_DRAWN

    def _close(self, at: int) -> None:
        del self._unseen[self._open[at][2] :]
        for tag, *_ in self._open[at:]:
            self._places[tag].pop()
        del self._open[at:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections that HTML doesn't have, such as ``<![foo[x]]>``, are skipped like comments."""
        end = self.rawdata.find(">", i)
        return end + 1 or len(self.rawdata)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            if tag in self._unseen:
                while self._unseen.pop() != tag:
                    pass
        elif tag in INLINE:
            if self._inline[tag]:
                del self._unseen[self._inline[tag].pop() :]
            if tag == "a":
                self._links = max(0, self._links - 1)
        else:
            if self._places[tag]:
                self._close(self._places[tag][-1])
            self._new = True

    def handle_data(self, data: str) -> None:
        if self._unseen == ["head"] and data.strip():
            self._unseen.clear()
        if self._unseen:
            return
        block = self._open[-1][1]
        if self._links:
            self.links[block] += len(data)
        if self._new or self.pieces[-1][0] != block:
            self.pieces.append((block, [data]))
            self._new = False
        else:
            self.pieces[-1][1].append(data)

    def texts(self) -> list[tuple[int, str]]:
        """The pieces with white space joined to single spaces, without empty ones."""
        found = ((block, " ".join("".join(parts).split())) for block, parts in self.pieces)
        return [(block, text) for block, text in found if text]


def block_features(page: PageBlocks, texts: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each block, and the characters that stand in it directly."""
    n = len(page.parent)
    own, marks = np.zeros(n), np.zeros(n)
    for block, text in texts:
        own[block] += len(text)
        marks[block] += text.count(".") + text.count(",")
    size, links, blocks = own.copy(), np.array(page.links, float), np.ones(n)
    main, aside, head = ([not words.isdisjoint(names) for words in page.words] for names in (MAIN, ASIDE, HEAD))
    part = np.zeros(n)  # size of the largest main part inside
    for i in range(n - 1, 0, -1):
        up, tag = page.parent[i], page.tags[i]
        size[up] += size[i]
        links[up] += links[i]
        blocks[up] += blocks[i]
        is_part = tag == "main" or (main[i] and not aside[i] and tag not in FRAME)
        part[up] = max(part[up], part[i], size[i] if is_part else 0)
    depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
    named = np.zeros((n, 5))
    for i in range(1, n):
        up = page.parent[i]
        depth[i], place[i] = depth[up] + 1, children[up]
        children[up] += 1
        inside = named[up, 3] > 0 or named[up, 0] > 0
        layout = page.tags[i] in FRAME or (part[i] > part[0] / 2 and page.tags[i] not in BESIDE)
        beside = not layout and (aside[i] or (not inside and head[i]))
        prose = not page.words[i].isdisjoint(("p", "h1", "h2", "h3", "blockquote", "pre"))
        named[i] = main[i], beside, prose, inside, named[up, 4] or named[up, 1]
    up = np.maximum(page.parent, 0)
    siblings = np.maximum(children[up], 1)
    mean = np.maximum(size[up] / siblings, 1)
    shape = [
        np.log1p(own),
        np.log1p(size / blocks),
        np.minimum(links / np.maximum(size, 1), 1),
        marks / np.maximum(own, 1),
        depth,
        siblings,
        place / siblings,
        size / np.maximum(size[up], 1),
        np.log1p(size / mean),
        np.log1p(size[up]),
    ]
    # What the names say in sum: 1 for main text, -1 for what stands beside it, 0 for nothing.
    beside = np.maximum(named[:, 1], named[:, 4])
    says = np.where(beside > 0, -1, np.maximum(named[:, 0], named[:, 3]))
    return np.column_stack([*shape, named[:, 2], says]).astype(np.float32), own


def choose_blocks(parent: list[int], gain: np.ndarray) -> np.ndarray:
    """Which blocks to keep for the largest total gain, when a block needs its parent kept."""
    total = gain.copy()
    for i in range(len(parent) - 1, 0, -1):
        total[parent[i]] += max(0.0, total[i])
    kept = np.ones(len(parent), bool)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and total[i] > 0
    return kept


def plain_lessons(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of a page whose markup names nothing: long texts with few links are main text."""
    page = PageBlocks(html)
    x, own = block_features(page, page.texts())
    x, own = x[own > 0], own[own > 0]
    return x, ((own >= PROSE_LENGTH) & (x[:, 2] < PROSE_LINKS)).astype(float)


def lessons(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a page's blocks with text, where its markup names a main part.

    The page teaches as it is, with a short main part and with nothing else, each time without and
    with ``ADDED_PARTS``.
    """
    some = re.sub(r"<[^>]*>?", " ", html[len(html) // 2 :][:400])
    short = re.sub(r"(?s)(<article.*?</p>.*?)(<p.*)(</article>)", r"\1\3", html, count=1)
    bare = re.sub(r"(?s)^.*?(<article.*</article>).*$", r"\1", short, count=1)
    xs, ys = [], []
    for page in (html, short, bare):
        more = page
        for mark, part in ADDED_PARTS:
            more = more.replace(mark, part.replace("{}", some), 1)
        for version in (page, more):
            blocks = PageBlocks(version)
            x, own = block_features(blocks, blocks.texts())
            x = x[own > 0]
            if (x[:, -1] > 0).any():
                unnamed = x.copy()
                unnamed[:, -1] = 0
                xs += [x, unnamed]
                ys += [x[:, -1] > 0] * 2
    if not xs:
        return np.empty((0, 0), np.float32), np.empty(0)
    return np.concatenate(xs), np.concatenate(ys).astype(float)


def train(pages: DataFrame, n_pages: int = TRAINING_PAGES, n_blocks: int = TRAINING_BLOCKS) -> boosting.BoostedTrees:
    """Trees for the log-odds that a block is main text.

    They learn from at most ``n_pages`` pages, chosen by a hash, and ``n_blocks`` of their blocks. Where
    none of these pages names a main part, the length and the links of the blocks teach.
    """

    def taught_by(lesson) -> pa.Table:
        def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for html in batch.column(0).to_pylist():
                    x, y = lesson(html)
                    yield pa.RecordBatch.from_arrays([pa.array(list(x), BLOCKS.field(0).type), pa.array(y)], schema=BLOCKS)

        return sample.mapInArrow(teach, from_arrow_schema(BLOCKS)).limit(n_blocks).toArrow()

    sample = pages.where("html is not null").select("html").orderBy(F.xxhash64("html")).limit(n_pages)
    taught = taught_by(lessons)
    if not taught.num_rows:
        taught = taught_by(plain_lessons)
    width = block_features(PageBlocks(""), [])[0].shape[1]
    x = np.array(taught.column("features").combine_chunks().flatten(), np.float32).reshape(-1, width)
    return boosting.fit(x, taught.column("main").to_numpy(), trees=60, rate=0.3)


def extract_main_text(pages: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """(page_id, url, text) of all ``pages`` (page_id, url, html), blocks joined by line feeds.

    A null or empty page, and one without main text, has an empty text; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                found = pa.array(main_texts(part.column(2).to_pylist(), model), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], schema=TEXTS)

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return columns.mapInArrow(extract, from_arrow_schema(TEXTS))


def main_texts(htmls: list[str | None], model: boosting.BoostedTrees) -> list[str]:
    pages = [PageBlocks(h or "") for h in htmls]
    texts = [p.texts() for p in pages]
    described = [block_features(p, t) for p, t in zip(pages, texts, strict=True)]
    odds = model.log_odds(np.concatenate([x for x, _ in described]))
    out, at = [], 0
    for page, text, (_, own) in zip(pages, texts, described, strict=True):
        kept = choose_blocks(page.parent, odds[at : at + len(own)] * np.log1p(own))
        at += len(own)
        out.append("\n".join(t for block, t in text if kept[block]))
    return out


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = corpus_table(spark, tables_dir, "pages")
    texts = extract_main_text(pages, train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
