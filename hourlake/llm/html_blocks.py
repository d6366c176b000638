"""Main text of web pages by classifying flat blocks of text.

A page is read once as a flat row of text blocks.  Each block is described by
its own word count and link density, those of its neighbours, and the kind of
page area it stands in.  A decision tree, grown from a small labelled table of
such rows, says which blocks belong to the article.

Defined results for odd input: a null, empty or textless page gives an empty
text; broken or unclosed markup is read as far as it goes; repeated pages give
repeated rows; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.sources.tables import read_table

#: Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody"
    " td tfoot th thead title tr ul".split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset(
    "audio button canvas embed head iframe noscript object script select style svg template textarea title video".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out, and what then ends them.
OPTIONAL_END = {
    "p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
#: Areas beside the article, by element, role and words in class or id.
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Of these, what may as well wrap a whole page; text in it is judged by its length, links and neighbours.
WRAPPER_TAGS = frozenset(["form"])
WRAPPER_NAMES = re.compile(r"(?:^|[\s_-])(?:menu|nav|navbar|sidebar|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Within an article these may as well be its topic ("market-share"), so text decides there too.
TOPIC_NAMES = re.compile(r"(?:^|[\s_-])(?:share|sharing|social)(?:$|[\s_-])", re.IGNORECASE)
#: Names that say what an element has, allows or is about, not what it is: "with-sidebar", "comments-open", "tag-cookies".
HAVING = re.compile(
    r"(?:^|(?<=\s))(?:(?:has|no|with|without|category|tag|topic)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?=\s|$)", re.IGNORECASE
)
MAIN_TAGS = frozenset(["article", "main"])
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.IGNORECASE)

#: A comment, declaration or tag; a quoted value may hold ">", unless its quote is never closed.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[/a-zA-Z][^>]*\Z""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
TELLING = re.compile(r"class|id|role|hidden", re.IGNORECASE)
#: Elements whose content holds no markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

ASIDE, WRAPPER, NONE, ARTICLE = range(4)
#: Labelled blocks: words and link density of the previous block, of the block and of the next one, whether the block
#: stands in an area beside the article (0), in one that may wrap a page (1), in none (2) or in the article's (3), and
#: whether it is main text.
LABELLED = (
    (0, 0.0, 9, 0.0, 60, 0.0, 3, 1), (9, 0.0, 60, 0.0, 45, 0.0, 3, 1), (60, 0.0, 1, 0.0, 80, 0.1, 3, 1),
    (80, 0.1, 2, 0.0, 0, 0.0, 3, 1), (2, 0.0, 3, 1.0, 40, 0.0, 3, 1), (5, 0.0, 12, 0.6, 8, 0.0, 3, 1),
    (3, 1.0, 300, 0.0, 6, 0.0, 3, 1), (1, 1.0, 4, 0.0, 90, 0.0, 3, 1), (40, 0.0, 25, 0.0, 3, 1.0, 3, 1),
    (0, 0.0, 1, 1.0, 1, 1.0, 0, 0), (1, 1.0, 2, 1.0, 1, 1.0, 0, 0), (2, 1.0, 14, 0.0, 9, 0.0, 0, 0),
    (40, 0.0, 12, 0.1, 0, 0.0, 0, 0), (25, 0.0, 90, 0.0, 60, 0.0, 0, 0), (90, 0.0, 45, 0.0, 70, 0.0, 0, 0),
    (7, 0.0, 3, 0.0, 5, 0.0, 0, 0), (3, 0.0, 150, 0.2, 4, 1.0, 0, 0), (12, 0.0, 6, 0.5, 2, 1.0, 0, 0),
    (0, 0.0, 8, 0.0, 70, 0.0, 2, 1), (8, 0.0, 70, 0.0, 55, 0.1, 2, 1), (70, 0.0, 55, 0.1, 30, 0.0, 2, 1),
    (55, 0.1, 30, 0.0, 2, 1.0, 2, 1), (30, 0.0, 4, 0.0, 65, 0.0, 2, 1), (2, 1.0, 40, 0.0, 35, 0.0, 2, 1),
    (0, 0.0, 120, 0.0, 0, 0.0, 2, 1), (0, 0.0, 5, 0.0, 0, 0.0, 2, 1), (65, 0.0, 18, 0.2, 22, 0.0, 2, 1),
    (1, 1.0, 1, 1.0, 2, 1.0, 2, 0), (2, 1.0, 3, 0.9, 2, 1.0, 2, 0), (30, 0.0, 5, 1.0, 3, 1.0, 2, 0),
    (3, 1.0, 12, 0.8, 10, 0.7, 2, 0), (2, 1.0, 2, 0.5, 1, 1.0, 2, 0), (4, 1.0, 6, 0.7, 40, 0.0, 2, 0),
    # lists of links within the article's area
    (40, 0.0, 2, 1.0, 3, 1.0, 3, 0), (2, 1.0, 3, 1.0, 2, 1.0, 3, 0), (3, 1.0, 2, 1.0, 40, 0.0, 3, 0),
    (60, 0.0, 5, 1.0, 4, 1.0, 3, 0), (5, 1.0, 8, 0.9, 6, 1.0, 3, 0), (4, 1.0, 6, 1.0, 0, 0.0, 3, 0),
    # notices among links, without an area of their own, and headings that follow links
    (3, 1.0, 12, 0.0, 2, 1.0, 2, 0), (1, 1.0, 9, 0.1, 1, 1.0, 2, 0), (0, 0.0, 10, 0.0, 2, 1.0, 2, 0),
    (2, 1.0, 14, 0.0, 1, 1.0, 2, 0), (1, 1.0, 7, 0.0, 60, 0.0, 2, 1), (2, 1.0, 60, 0.0, 2, 1.0, 2, 1),
    # a page in a wrapper, and what is really a form or a side column
    (0, 0.0, 6, 0.0, 70, 0.0, 1, 1), (6, 0.0, 70, 0.0, 50, 0.0, 1, 1), (70, 0.0, 50, 0.1, 45, 0.0, 1, 1),
    (50, 0.1, 45, 0.0, 2, 1.0, 1, 1), (1, 1.0, 8, 0.0, 55, 0.0, 1, 1), (2, 1.0, 90, 0.0, 1, 1.0, 1, 1),
    (60, 0.0, 40, 0.0, 0, 0.0, 1, 1), (0, 0.0, 2, 0.0, 3, 0.0, 1, 0), (2, 0.0, 3, 0.0, 1, 0.0, 1, 0),
    (3, 0.0, 10, 0.0, 2, 0.0, 1, 0), (1, 1.0, 2, 1.0, 1, 1.0, 1, 0), (5, 0.0, 12, 0.0, 4, 1.0, 1, 0),
    (2, 1.0, 45, 0.8, 3, 1.0, 1, 0), (60, 0.0, 2, 1.0, 3, 1.0, 1, 0), (40, 0.0, 3, 0.0, 1, 0.0, 1, 0),
    (0, 0.0, 1, 0.0, 0, 0.0, 1, 0), (0, 0.0, 8, 0.0, 0, 0.0, 1, 0), (3, 0.0, 2, 0.0, 0, 0.0, 1, 0),
    # articles' headings, long paragraphs and short ones
    (0, 0.0, 12, 0.0, 250, 0.0, 3, 1), (12, 0.0, 250, 0.0, 180, 0.0, 3, 1), (250, 0.0, 180, 0.0, 2, 0.0, 3, 1),
    (10, 0.0, 14, 0.0, 220, 0.0, 3, 1), (4, 0.0, 16, 0.0, 9, 0.0, 3, 1), (150, 0.0, 130, 0.0, 140, 0.0, 3, 1),
    (15, 0.0, 6, 0.0, 12, 0.0, 3, 1), (90, 0.0, 8, 0.0, 1, 1.0, 3, 1), (2, 1.0, 7, 0.0, 2, 1.0, 3, 1),
    (2, 1.0, 11, 0.0, 200, 0.0, 2, 1), (11, 0.0, 200, 0.0, 160, 0.0, 2, 1), (200, 0.0, 9, 0.0, 120, 0.0, 2, 1),
    (160, 0.0, 3, 0.0, 0, 0.0, 2, 1), (9, 0.0, 14, 0.0, 11, 0.0, 2, 1), (5, 0.0, 3, 0.0, 8, 0.0, 2, 1),
    # comments, notices and promotion of any length
    (200, 0.0, 30, 0.0, 40, 0.0, 0, 0), (30, 0.0, 220, 0.0, 15, 0.0, 0, 0), (2, 1.0, 80, 0.0, 120, 0.0, 0, 0),
    (120, 0.0, 10, 0.0, 180, 0.0, 0, 0), (180, 0.0, 4, 0.0, 2, 1.0, 0, 0), (1, 1.0, 20, 0.0, 12, 0.0, 0, 0),
)


@dataclass
class Block:
    area: int
    parts: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0

    @property
    def density(self) -> float:
        return self.linked / self.words if self.words else 0.0


class BlockReader:
    """Cuts a page into flat blocks of text."""

    def __init__(self):
        self.blocks = [Block(NONE)]
        self.open: list[tuple[str, int]] = []  # elements and the area in them; -1: silent
        self.links = 0
        self.marked = False  # whether an element marks the article

    def read(self, html: str) -> None:
        at, end = 0, len(html)
        while at < end:
            mark = MARKUP.search(html, at)
            if (mark.start() if mark else end) > at:
                self.add_text(html[at : mark.start() if mark else end])
            if not mark:
                break
            at = mark.end()
            closing, name, rest = mark.group(1, 2, 3) if mark[2] else mark.group(4, 5, 6)
            if not name:
                continue
            tag = name.lower()
            if closing:
                self.close_element(tag)
                continue
            self.open_element(tag, rest)
            if tag in RAW:
                stop = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = stop.start() if stop else end

    @property
    def area(self) -> int:
        return self.open[-1][1] if self.open else NONE

    def open_element(self, tag: str, rest: str) -> None:
        if self.open and tag in OPTIONAL_END.get(self.open[-1][0], ()):
            self.open.pop()
        if tag in BLOCKS:
            self.cut()
        if tag == "br":
            self.add_text(" ")
        if tag not in EMPTY:
            self.open.append((tag, self.area_of(tag, rest)))
            self.links += tag == "a"
            if tag in BLOCKS:
                self.cut()

    def area_of(self, tag: str, rest: str) -> int:
        attrs = {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(rest)} if TELLING.search(rest) else {}
        if self.area == -1 or tag in SILENT or "hidden" in attrs:
            return -1
        names = HAVING.sub("", f"{attrs.get('class', '')} {attrs.get('id', '')}")
        role = attrs.get("role", "").lower()
        aside = tag in ASIDE_TAGS or role in ASIDE_ROLES or tag not in ("html", "body") and bool(ASIDE_NAMES.search(names))
        if tag in MAIN_TAGS and not (aside and self.area in (ASIDE, WRAPPER)):
            self.marked = True
            return ARTICLE
        if tag == "h1" and self.area == NONE and not aside:
            return ARTICLE
        if self.area == ASIDE:
            return ASIDE
        if aside or tag == "header" and self.area != ARTICLE:
            within = self.area == ARTICLE
            spared = frozenset() if within else WRAPPER_TAGS
            firm = tag in ASIDE_TAGS - spared or tag == "header" or role in ASIDE_ROLES - spared
            return ASIDE if firm or ASIDE_NAMES.search((TOPIC_NAMES if within else WRAPPER_NAMES).sub(" ", names)) else WRAPPER
        return ARTICLE if self.area == ARTICLE or MAIN_NAMES.search(names) else self.area

    def close_element(self, tag: str) -> None:
        if tag in BLOCKS:
            self.cut()
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass
            self.links = sum(name == "a" for name, _ in self.open) if tag == "a" or self.links else 0
            if tag in BLOCKS:
                self.cut()

    def cut(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block(max(self.area, 0)))
        else:
            self.blocks[-1].area = max(self.area, 0)

    def add_text(self, data: str) -> None:
        if self.area == -1:
            return
        if "&" in data:
            data = unescape(data)
        block = self.blocks[-1]
        if block.parts or not data.isspace():
            block.parts.append(data)
            words = len(data.split())
            block.words += words
            block.linked += words * bool(self.links)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page that hold words.  Where an element marks the article,
    what stands in no area may belong to it or not, as in a wrapper."""
    reader = BlockReader()
    reader.read(html)
    blocks = [block for block in reader.blocks if block.words]
    for block in blocks:
        if reader.marked and block.area == NONE:
            block.area = WRAPPER
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block, laid out as the labelled table without its label.
    To a block in a wrapper only neighbours in a wrapper count, so that a form
    beside the article isn't taken for a part of it."""
    own = np.array([(b.words, b.density) for b in blocks], float).reshape(-1, 2)
    area = np.array([b.area for b in blocks], float)
    outside = np.zeros((1, 2))
    apart = (area[1:] == WRAPPER) != (area[:-1] == WRAPPER)
    before, after = np.vstack([outside, own[:-1]]), np.vstack([own[1:], outside])
    before[1:][apart & (area[1:] == WRAPPER)] = 0
    after[:-1][apart & (area[:-1] == WRAPPER)] = 0
    return np.hstack([before, own, after, area[:, None]])


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree: (feature, limit, below or at it, above it), or at a leaf the share of main text."""
    share = float(labels.mean())
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, float(limit), low)
    if share in (0.0, 1.0) or best is None or best[0] >= len(labels) * share * (1 - share) - 1e-12:
        return share
    _, column, limit, low = best
    return column, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree() -> tuple | float:
    table = np.array(LABELLED, float)
    return grow(table[:, :-1], table[:, -1])


def is_main(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """Which rows the tree takes for main text."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree >= 0.5)
    column, limit, low, high = tree
    return np.where(rows[:, column] <= limit, is_main(low, rows), is_main(high, rows))


def main_text(html: str | None) -> str:
    """The text of the blocks that belong to the article, joined by spaces."""
    blocks = read_blocks(html) if html else []
    if not blocks:
        return ""
    chosen = is_main(block_tree(), features(blocks))
    return " ".join(" ".join("".join(b.parts).split()) for b, keep in zip(blocks, chosen, strict=True) if keep)


@F.arrow_udf(T.StringType())
def extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
