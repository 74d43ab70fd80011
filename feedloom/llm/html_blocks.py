"""Main text of web pages from flat text blocks.

A page becomes a row of text blocks. Each has its word count, its share of linked
words, the same of both neighbours, the kind of page area around it, and how far a
form or a telling class name sets it apart from the page's other text. A decision tree
trained on a small table of labelled blocks keeps the article's blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.functions.text import unescape
from feedloom.llm.batches import add_columns

#: Elements whose content is never text of the page.
SILENT = "script|style|title|template|noscript|textarea|select|svg|math|iframe|object|canvas"
#: Elements that are part of a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label "
                   "mark meter nobr q ruby rt rp s samp small span strike strong sub sup time tt u "
                   "var wbr br".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of page areas beside the article.
BESIDE = frozenset("nav footer aside dialog menu button".split())
#: Words in a class, id or role that hint at an area beside the article. Wrappers of a
#: whole page can have them too, as in ``has-sidebar``.
BESIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr "
    "notice alert popup modal newsletter subscribe signup login share sharing social comment "
    "comments disqus respond reply replies related recommended widget toolbar pagination pager "
    "contentinfo complementary search copyright".split())

#: Those of them by which an article element is a comment or an advert.
REMARK_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo comment comments "
    "disqus respond reply replies".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>"'/]|"[^"]*"|'[^']*'|/(?!>))*+/>"""
    rf"|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true"""
                     r"""|display\s*:\s*none""", re.IGNORECASE)

#: Areas of a page: in the article, beside it, or in no marked area.
ARTICLE, BESIDE_AREA, PLAIN = 2, 0, 1


class Block(NamedTuple):
    """A text block: its text, words, linked words, area and innermost marked element."""

    text: str
    words: int
    linked: int
    area: int
    mark: int


def area_of(tag: str, attributes: str, outer: int) -> tuple[int, bool | None]:
    """The area that an element opens inside another, and whether it is marked.

    A form or a telling name marks an element. An article or main element that is no
    comment or advert opens the article anywhere, and for it the second value is None:
    marks around it say nothing about its text.
    """
    named, hidden = set(), False
    if attributes and tag not in ("html", "body"):
        hidden = _HIDDEN.search(attributes) is not None
        for names in _NAMES.findall(attributes):
            named |= BESIDE_NAMES.intersection(_WORD.findall(names.lower()))
    if hidden or tag in BESIDE or (tag == "header" and outer != ARTICLE):
        return BESIDE_AREA, False
    if tag in ("article", "main") and REMARK_NAMES.isdisjoint(named):
        return ARTICLE, None
    return outer, bool(named) or tag == "form"


def text_blocks(page: str) -> tuple[list[Block], list[int]]:
    """All text blocks of a page in order, white space made one space, and its marks.

    Marked elements are numbered from 1; the list has the marked element around each,
    or 0 for none.
    """
    blocks: list[Block] = []
    opened: list[tuple[str, int, int]] = []
    open_names = Counter()
    outer_marks = [0]
    area, mark, in_link, run, linked = PLAIN, 0, False, [], 0

    def close():
        nonlocal run, linked
        words = "".join(run).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), area,
                                mark))
        run, linked = [], 0

    def say(piece):
        nonlocal linked
        if piece:
            piece = unescape(piece)
            run.append(piece)
            if in_link:
                linked += len(piece.split())

    at = 0
    for match in _TAG.finditer(page):
        say(page[at:match.start()])
        at = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not match[2]
        if tag in INLINE:
            if tag == "br":
                run.append(" ")
            continue
        close()
        if match[2]:
            while open_names[tag]:
                name, area, mark = opened.pop()
                open_names[name] -= 1
                if name == tag:
                    break
        elif tag not in VOID and tag not in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            opened.append((tag, area, mark))
            open_names[tag] += 1
            area, marked = area_of(tag, match[4], area)
            if marked:
                outer_marks.append(mark)
                mark = len(outer_marks) - 1
            elif marked is None:
                mark = 0
            in_link = False
    say(page[at:])
    close()
    return blocks, outer_marks


#: Labelled blocks: each line is a page, each entry is area, words, linked words and
#: + for the article's text or - for anything else. Areas: a article, b beside, p plain.
#: Capitals after the area are the marked elements around a block, the outermost first.
LABELLED = """
b6/6- b12/0- a9/0+ a80/2+ a3/0+ a45/0+ b14/2-
b1/1- b1/1- b9/0- a7/0+ a2/0+ a120/6+ a1/0+ a60/0+ b10/0-
p4/4- p5/5- p8/0+ p95/3+ p60/1+ p4/0+ p70/0+ p12/9- p3/3-
p2/2- p1/1- p10/0+ p40/0+ p38/4+ p55/0+ p5/5- p6/6- p9/1-
b30/2- b60/0- a6/0+ a33/1+ a28/0+ b45/3- b50/0- b8/1-
p3/3- p3/3- p3/3- p7/0+ p150/8+ p90/2+ p2/0+ p85/0+ p6/5- p4/2-
a5/0+ a1/0+ a70/0+ a8/8- a7/7- a64/5+ a2/0+ a50/1+ b22/0-
p6/6- p18/15- p9/0+ p66/0+ p3/0+ p48/2+ p16/14- p5/0-
b5/5- b7/0- a12/0+ b3/0- b16/0-
b4/4- b40/0- a4/0+ a15/0+ b35/0- b80/4- b9/0-
p1/1- p2/2- p5/0- p3/3- p4/4- p2/0- p3/3-
a10/1+ a25/2+ a11/0+ a18/17- a6/6- a35/0+ b6/0-
b2/2- a3/0+ a8/0+ a4/0+ a5/0+ b11/0-
p120/0+
p6/0+ p30/0+
a2/0+ b6/0-
pF4/4- pF3/3- pF8/0+ pF70/2+ pF4/0+ pF55/0+ pFC14/0- pFC40/0- pFS6/5- pF3/3-
pN14/0- pW9/0+ pW60/1+ pW35/0+ pW80/4+ pWS5/5- pWS20/2- pWC30/0- pWC12/0-
pN45/1- pW7/0+ pW90/3+ pW3/0+ pW40/0+ pW65/0+ p3/1- b12/0-
p9/0+ p70/1+ p50/0+ pC3/0- pC60/0- pC90/0- pC45/1- pC70/0- pC35/0-
pN14/0- a7/0+ a60/1+ aA3/0- a40/0+ aA25/1- a3/0+ pC15/0- pC55/0- b9/0-
a8/0+ a90/2+ a45/0+ aC30/0- aC70/0- aC8/0- aS12/3-
pW20/1- a9/0+ a80/2+ a5/0+ a50/0+ pW30/0- pWS40/1- pF2/0-
pF120/0+
pW6/0+ pW30/0+ pW25/1+
p8/0+ p60/1+ p45/0+ pC80/0- pC120/0- pC90/0- pC200/2- pC150/0- pC60/0- pC240/0-
pN60/2- pN90/0- pW9/0+ pW80/1+ pW90/3+ pW70/0+ pWC20/0- b12/1-
"""


def set_apart(blocks: list[tuple[int, int, int, int]], outer_marks: list[int]) -> np.ndarray:
    """Two shares of the page's text for each (area, words, linked, mark) block.

    The first is that of text around the block's marked element: in the marked elements
    outside it, or in none. The second is all text that its marked element does not hold.
    Both are small if the mark is on a wrapper of the article. Text is words without
    links that are not in an area beside the article.
    """
    own = [0] * len(outer_marks)
    for area, words, linked, mark in blocks:
        own[mark] += (words - linked) * (area != BESIDE_AREA)
    total = max(sum(own), 1)
    around, held = [0] * len(own), own.copy()
    for mark in range(1, len(own)):
        around[mark] = around[outer_marks[mark]] + own[outer_marks[mark]]
    for mark in range(len(own) - 1, 0, -1):
        if outer_marks[mark]:
            held[outer_marks[mark]] += held[mark]
    return np.array([[around[m] / total, 1 - held[m] / total] if m else [0, 0]
                     for *_, m in blocks]).reshape(-1, 2)


def block_features(blocks: list[tuple[int, int, int, int]], outer_marks: list[int]) -> np.ndarray:
    """Area, words and link share of blocks, the last two of each neighbour, and ``set_apart``."""
    own = np.array([[a, w, k / w] for a, w, k, _ in blocks]).reshape(-1, 3)
    around = np.vstack([[0, 0, 0], own, [0, 0, 0]])
    return np.hstack([own, around[:-2, 1:], around[2:, 1:], set_apart(blocks, outer_marks)])


def grow(rows: np.ndarray, keep: np.ndarray, depth: int = 5, least: int = 2):
    """A decision tree: a share of kept blocks, or (feature, limit, up to it, above it).

    Splits by the least Gini impurity; equal splits go to the first feature.
    """
    share = float(keep.mean())
    if depth == 0 or share in (0, 1):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < least:
                continue
            impurity = sum(len(k) * k.mean() * (1 - k.mean()) for k in (keep[low], keep[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return share
    _, feature, limit, low = best
    return (feature, limit, grow(rows[low], keep[low], depth - 1, least),
            grow(rows[~low], keep[~low], depth - 1, least))


def train(labelled: str = LABELLED):
    """The tree for a table of labelled blocks in the form of ``LABELLED``."""
    rows, keep = [], []
    for line in labelled.split("\n"):
        found = re.findall(r"([abp])([A-Z]*)(\d+)/(\d+)([+-])", line)
        if found:
            marks = sorted({m[:k] for _, m, *_ in found for k in range(len(m) + 1)})
            rows.append(block_features([("bpa".index(a), int(w), int(k), marks.index(m))
                                        for a, m, w, k, _ in found],
                                       [marks.index(m[:-1]) for m in marks]))
            keep += [sign == "+" for *_, sign in found]
    return grow(np.vstack(rows), np.array(keep))


def main_text(page: str | None, tree) -> str:
    """The kept blocks of a page, joined by a space."""
    blocks, outer_marks = text_blocks(page or "")
    if not blocks:
        return ""
    kept = []
    rows = block_features([(b.area, b.words, b.linked, b.mark) for b in blocks], outer_marks)
    for block, row in zip(blocks, rows.tolist()):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block.text)
    return " ".join(kept)


def extract(pages: DataFrame, page: str = "html", tree=None) -> DataFrame:
    """Add ``main_text`` to every row; it is empty if the page is null or has no article."""
    tree = train() if tree is None else tree

    def compute(pages: pa.Array) -> list:
        return [pa.array([main_text(p, tree) for p in pages.to_pylist()], pa.string())]

    return add_columns(pages, "main_text string", compute, page)
