"""Main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into blocks of text at its block tags.  Each block is described by its number of words and its
link density, by those of the blocks before and after it, and by what encloses it: an article, a part that
is marked as a menu, footer, advert, form or comment, or neither.  A decision tree, trained on the small table
below, tells content from the rest.  Scripts, styles, comments in the markup and the head hold no text.

A part is marked by its tag, its role, or a class or id that consists of nothing but such marks: ``site-footer`` and
``ad-slot`` are, ``related-work`` and ``elementor-widget`` are not.  These names also stand on tags around a whole page.
They say nothing on body, main and article tags, and neither does a form or a marked part that holds the page's
own navigation or main part: it is a wrapper.  In an article, headers hold its title and the ids of sections name
their subject.

Character references are decoded, white space in a block becomes one space, and blocks are joined in page order
by an empty line.  Null and empty pages, and pages without content, give an empty text.  Broken markup, such as
unclosed tags or a page cut off in the middle, is read as far as it goes.  Pages of any length are read whole.
Repeated rows get equal texts, an empty table gives no rows, and further columns are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import table

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|title|iframe|textarea)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
#: Further tags whose text is not shown; without a closing tag they hide nothing.
_HIDDEN = frozenset("button noscript object select svg template".split())
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Tags inside a line of text; every other tag ends a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags that enclose parts of a page.
_PARTS = frozenset("article aside body div dl fieldset footer form header main menu nav ol section table ul".split())
_ASIDE_TAGS = frozenset("aside fieldset footer form header menu nav".split())
_MAIN_TAGS = frozenset("article main".split())
#: Words that mark a part beside the content.
_ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion related replies reply respond search share sharing sidebar signup "
    "sponsor sponsored subscribe subscription tags teaser toolbar widget widgets".split()
)
#: Words that may stand beside them in a name without changing what it says.
_PLAIN_WORDS = frozenset(
    "area article articles banner bar block body bottom box button buttons cloud container content entry global group holder "
    "inner item items left link links list main media page panel post posts primary region right secondary section site slot "
    "social sticky story top unit wrap wrapper".split()
)
_ASIDE_NAMES = frozenset("banner header site-header social top-header".split())
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_MAIN_NAMES = frozenset(
    "article article-body article-content entry entry-content post post-body post-content story story-body".split()
)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "part")

#: Blocks labelled by hand: the features above (link density in percent; part 1: article, -1: beside the content,
#: 0: neither), then 1 for content.
LABELLED_BLOCKS = """
 80   0  60   0  70   0   1  1
 40   5  12   0  90   0   1  1
  9   0   0   0  60   0   1  1
  6 100   0   0  45   0   1  1
 50   0   6 100  60   0   1  1
 40   0   8 100  35   0   1  1
  2   0  70   0  55   0   1  1
  1   0   1   0   2   0   1  1
 15  60  50   0  40   0   1  1
  3 100  60   0  80   0   1  1
 12 100  40   0  40   0   1  1
  5   0  35   0   4 100   1  1
120   0   2 100   3 100   1  1
 50   0  60   0   1   0   1  1
 44   0  55   0   0   0   1  1
  4   0  30   0   2   0   1  1
  7  20  25  10   1 100   1  1
 20   0   2 100   0   0   1  1
  2 100   3 100   2 100   1  1
  6   0   3 100   1   0   1  1
  1 100   0   0   1 100  -1  0
  4  95   4 100   5 100  -1  0
 12   0   1 100   9   0  -1  0
 60   0   5   0  40   0  -1  0
 95   0  90   0  70   0  -1  0
  8  30  75   0   0   0  -1  0
 25   0  30   0  20   0  -1  0
  3   0  12   0  11   0  -1  0
 70   0  50   0  60   0   0  1
 35   0  40   0  30   0   0  1
 24   4   8   0  50   0   0  1
 18   0  45   0  60   0   0  1
 12   0   3 100   0   0   0  1
 12   0   2 100  40   0   0  1
 40   0   3 100   0   0   0  1
 80   0  10 100   0   0   0  1
 25   0   6 100   5 100   0  1
 45  10   3  90   4  95   0  1
 60   0   2 100   2 100   0  1
 16   0   0   0   0   0   0  1
 40   0  45   0   0   0   0  1
 30   0  50   0   2 100   0  1
 28  25  40   0  35   0   0  1
  7   0  55   0  48   0   0  1
  6   0   2 100  75   0   0  1
  5   0   0   0  40   0   0  1
  3   0  60   0  52   0   0  1
  4   0   3 100  38   0   0  1
  2   0   0   0  65   0   0  1
  2 100   2 100   3 100   0  0
 14  90   6  95   9  90   0  0
 30  80  12  90  10  95   0  0
  3 100   0   0   2 100   0  0
  2 100   3 100  60   0   0  0
  4 100  60   0   3 100   0  0
  5 100  45   0   0   0   0  0
  8  55  50   0  45   0   0  0
  5   0   3 100   2 100   0  0
  6   0   4  90   0   0   0  0
  7   0   2 100   0   0   0  0
  4   0   2 100   3   0   0  0
  1   0   3 100   4 100   0  0
  3  40   2 100   5   0   0  0
"""
#: A branch of the tree is decided by so many labelled blocks at least.
_LEAST_BLOCKS = 3


@dataclass
class Part:
    """A part of the page, and what is known of it: its marks, and the tags that it holds."""

    tag: str = ""
    aside: bool = False
    main: bool = False
    outer: Part | None = None
    holds: set[str] = field(default_factory=set)
    kind: int = 0


@dataclass
class Block:
    """Text between two block tags, its words and those of them in links, and what encloses it."""

    part: Part
    pieces: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0

    @property
    def links(self) -> float:
        return 100 * self.linked / self.words if self.words else 0.0


def _marks_aside(name: str) -> bool:
    """Whether a class or id says that its part is beside the content; every word in it must."""
    words = {word for word in re.findall(r"[a-z]{2,}", name)} - _PLAIN_WORDS
    return name in _ASIDE_NAMES or bool(words) and words <= _ASIDE_WORDS


def _part(tag: str, attributes: str, outer: Part) -> Part:
    """A new part inside ``outer``, with what its class, id and role say."""
    part = Part(tag, outer=outer, main=tag == "article" or outer.main)
    if tag == "body" or tag in _MAIN_TAGS:
        return part
    content = False
    for match in _ATTRIBUTE.finditer(attributes):
        attribute, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if attribute not in ("class", "id", "role") or attribute == "id" and tag == "section" and outer.main:
            continue
        for name in re.sub(r"(?<=[a-z])(?=[A-Z])|_", "-", value).lower().split():
            if attribute == "role":
                part.aside |= name in _ASIDE_ROLES
            else:
                part.aside |= _marks_aside(name) and not (outer.main and name in _ASIDE_NAMES)
                content |= name in _MAIN_NAMES
    part.main |= content
    part.aside &= not content
    return part


def _shown(html: str) -> Iterator[re.Match]:
    """The page's tags and texts in order, without hidden tags and what they enclose."""
    pieces, opened, ends = list(_PIECE.finditer(html)), {tag: [] for tag in _HIDDEN}, {}
    for place, piece in enumerate(pieces):
        tag = (piece["tag"] or "").lower()
        if tag not in _HIDDEN:
            continue
        if not piece["close"]:
            if tag not in ("svg", "object") or not piece["attributes"].endswith("/"):
                opened[tag].append(place)
        elif opened[tag]:
            ends[opened[tag].pop()] = place
    place = 0
    while place < len(pieces):
        if place in ends:
            place = ends[place]
        elif (pieces[place]["tag"] or "").lower() not in _HIDDEN:
            yield pieces[place]
        place += 1


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, empty ones left out, each with its part and the part's kind."""
    parts = [Part()]
    found, open_parts, in_link = [Block(parts[0])], [parts[0]], False
    for piece in _shown(html):
        text, tag = piece["text"], (piece["tag"] or "").lower()
        if text:
            text = unescape(text)
            count = len(text.split())
            found[-1].pieces.append(text)
            found[-1].words += count
            found[-1].linked += count * in_link
        elif tag == "a":
            in_link = not piece["close"]
        elif tag == "br":
            found[-1].pieces.append(" ")
        elif tag and tag not in _INLINE:
            if tag in _PARTS and not piece["close"]:
                parts.append(_part(tag, piece["attributes"], open_parts[-1]))
                open_parts.append(parts[-1])
            elif tag in _PARTS and any(part.tag == tag for part in open_parts):
                while open_parts.pop().tag != tag:
                    pass
            found.append(Block(open_parts[-1]))
            in_link = False
    for part in reversed(parts[1:]):
        part.outer.holds |= part.holds | {part.tag}
    for part in parts[1:]:
        part.kind = _kind(part)
    return [block for block in found if block.words]


def _kind(part: Part) -> int:
    """Whether a part is beside the content (-1), in an article (1) or neither (0); outer parts are known."""
    outer = part.outer.kind
    if part.tag == "main":
        return 1
    if outer < 0:
        return -1
    if part.tag == "form" and part.holds & {"article", "footer", "header", "main", "nav"}:
        return outer
    if part.tag in _ASIDE_TAGS and not (part.tag == "header" and outer > 0):
        return -1
    if part.aside and not part.holds & {"main", "nav"}:
        return -1
    return 1 if part.main else outer


def grow_tree(rows: np.ndarray, labels: np.ndarray, least: int = _LEAST_BLOCKS) -> tuple | float:
    """A decision tree by Gini impurity: (feature, limit, tree up to it, tree above it), or the share of content."""
    best = None
    for feature in range(rows.shape[1]) if len(set(labels)) > 1 else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < least:
                continue
            impurity = sum(m.sum() * labels[m].mean() * (1 - labels[m].mean()) for m in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit), low)
    if best is None:
        return float(labels.mean())
    _, feature, limit, low = best
    return feature, limit, grow_tree(rows[low], labels[low], least), grow_tree(rows[~low], labels[~low], least)


@cache
def content_tree() -> tuple | float:
    table_ = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow_tree(table_[:, :-1], table_[:, -1])


def is_content(features: tuple[float, ...]) -> bool:
    """What the tree says of a block with these ``FEATURES``."""
    tree = content_tree()
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


def main_text(html: str | None) -> str:
    """The text of the page's content."""
    found, none, kept = blocks(html or ""), Block(Part()), []
    for before, block, after in zip([none, *found], found, [*found[1:], none], strict=False):
        if is_content((block.words, block.links, before.words, before.links, after.words, after.links, block.part.kind)):
            kept.append(" ".join("".join(block.pieces).split()))
    return "\n\n".join(kept)


def extracted(html: str = "html") -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(F.col(html), F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extracted().alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
