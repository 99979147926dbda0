"""The main text of web pages, chosen by tag-path ratios.

A page's text is cut into blocks, each with the path of tags that leads to it. Menus and
adverts have short texts with little punctuation along their paths, while the paragraphs of
an article share a path that holds long ones. For every path the text length per node and the
punctuation per node are taken, smoothed over the page, and multiplied; paths above a
threshold hold content, and with them what stands in the same container. Elements named like a
menu or a comment list are left out, unless they hold nearly all of the page's prose.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staffcast.sources.tables import read_table

_RAW = "script|style|noscript|template|textarea|select|iframe|svg|title"
#: Quotes hold a ``>`` only as an attribute's value; a stray one, as in ``title=it's``, is a letter like others.
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|(?P<open>\Z))"
    rf"|(?P<raw>{_RAW})\b.*?(?:</(?P=raw)\s*>|(?P<unended>\Z))"
    r"|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|[!?/][^>]*>)",
    re.S | re.I,
)
_HIDES_THE_REST = re.compile(rf"<(?:!--|(?:{_RAW})\b)", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HREF = re.compile(r"(?:^|[\s\"'/])href\s*=", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open element of the same group.
_ENDS_ITSELF = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
_NOT_CONTENT = frozenset("head nav header footer aside form button menu dialog".split())
_NOT_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav|navbar|navigation|menu|sidebar|"
    r"breadcrumbs?|header|masthead|footer|comments?|comment-list|replies|respond|disqus|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|signup|share|sharing|social|related|widget|pagination|login|search)(?:$|[\s_-]|\d)",
    re.I,
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")
#: In doubtful places, punctuated text counts as prose from this many characters outside links on.
_PROSE = 50
#: An element whose name speaks against it holds the article if it has this many times the other prose.
_WRAPS = 4


@dataclass
class Block:
    path: int  # its place in the page's paths
    around: int  # the element around the block's own
    text: str
    linked: int  # characters inside links
    excluded: bool  # below an element that never holds content
    doubtful: int = -1  # the innermost element around it whose name speaks against content


@dataclass
class _Open:
    """An open element."""

    tag: str
    path: int
    place: int
    excluded: bool
    doubtful: int


def blocks(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The page's texts in order, one for each run of text between block-level tags; and its tag paths.

    A path is its parent's place in the list, and its last tag with the classes. Time grows with
    the page's length, however deep its elements are nested and whatever is left open.
    """
    found: list[Block] = []
    paths = [(0, "")]
    known: dict[tuple[int, str], int] = {}
    above: dict[int, int] = {}  # for each doubtful element the next one around it
    stack = [_Open("", 0, -1, False, -1)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    link_depth = 0  # open elements around the link; it ends with the innermost of them at the latest

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            own = stack[-1]
            found.append(Block(own.path, stack[max(len(stack) - 2, 0)].place, text, linked, own.excluded, own.doubtful))
        parts.clear()
        linked = 0

    def leave(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        nonlocal in_link
        if not any(opened[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                opened.subtract(element.tag for element in stack[i:])
                del stack[i:]
                in_link = in_link and i >= link_depth
                return
            if stack[i].tag in within:
                return

    last = page.rfind(">") + 1  # no tag ends after it
    rest = page[last:]
    for token in _TOKEN.finditer(page, 0, last):
        piece = page[at : token.start()]
        parts.append(piece)
        linked += len(piece) * in_link
        at = token.end()
        if token["open"] is not None or token["unended"] is not None:
            rest = ""
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link, link_depth = not token["end"] and bool(_HREF.search(token["rest"])), len(stack)
        if tag == "br":
            parts.append(" ")
        if tag in _INLINE or tag in _EMPTY and tag != "hr":
            continue
        close()
        if token["end"]:
            leave((tag,))
            continue
        if tag in _ENDS_PARAGRAPH:
            leave(("p",), ("td", "th", "li", "div", "article", "section", "body"))
        if tag in _ENDS_ITSELF:
            leave(_ENDS_ITSELF[tag], ("ul", "ol", "dl", "table", "select"))
        if tag in _EMPTY:
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["rest"]))
        parent, place = stack[-1], token.start()
        doubtful = parent.doubtful
        if tag not in ("html", "body", "main", "article") and _NOT_CONTENT_NAMES.search(names):
            above[place] = doubtful
            doubtful = place
        classes = names and " ".join(a or b or c for a, b, c in _CLASS.findall(token["rest"]))
        step = (parent.path, f"{tag}.{classes}" if classes else tag)
        if step not in known:
            known[step] = len(paths)
            paths.append(step)
        stack.append(_Open(tag, known[step], place, parent.excluded or tag in _NOT_CONTENT, doubtful))
        opened[tag] += 1
    parts.append(page[at:last])
    hidden = _HIDES_THE_REST.search(rest)
    parts.append(rest[: hidden.start()] if hidden else rest)
    close()
    _exclude_doubtful(found, above)
    return found, paths


def _exclude_doubtful(found: list[Block], above: dict[int, int]) -> None:
    """Exclude what doubtful elements hold, but for those that wrap the article."""
    own: Counter[int] = Counter()  # prose in each doubtful element, outside those within it
    for b in found:
        size = len(b.text) - b.linked
        if not b.excluded and (b.doubtful < 0 or size >= _PROSE and _PUNCTUATION.search(b.text)):
            own[b.doubtful] += size
    held, within = Counter(own), defaultdict(list)
    for element in sorted(above, reverse=True):  # inner elements start later
        held[above[element]] += held[element]
        within[above[element]].append((-held[element], element))
    wrappers, outside, outermost = {-1}, own[-1], within[-1]
    heapify(outermost)
    while outermost and -outermost[0][0] > _WRAPS * outside:
        _, element = heappop(outermost)
        wrappers.add(element)
        outside += own[element]
        for inner in within[element]:
            heappush(outermost, inner)
    for b in found:
        b.excluded = b.excluded or b.doubtful not in wrappers


def content_blocks(found: list[Block], paths: list[tuple[int, str]], width: float = 1.0) -> np.ndarray:
    """Which blocks are main text."""
    open_ = np.array([not b.excluded for b in found], bool)
    if not open_.any():
        return open_
    kept = [b for b in found if not b.excluded]
    places: dict[int, int] = {}
    path = np.array([places.setdefault(b.path, len(places)) for b in kept])
    nodes = np.bincount(path)
    length = np.bincount(path, [len(b.text) - b.linked for b in kept]) / nodes
    marks = np.bincount(path, [len(_PUNCTUATION.findall(b.text)) for b in kept]) / nodes
    ratio = np.sqrt(np.maximum(length, 0) * (1 + marks))[path]
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * width**2))
    smooth = np.convolve(ratio, kernel, "full")[3:-3] / np.convolve(np.ones(len(ratio)), kernel, "full")[3:-3]
    fused = np.bincount(path, smooth * ratio) / nodes
    weight = np.bincount(path, [len(b.text) for b in kept])
    best = int(np.argmax(fused * np.sqrt(weight)))
    threshold = 0.25 * fused[best]
    containers = {paths[p][0] for p, i in places.items() if fused[i] >= threshold and weight[i] >= 0.1 * weight[best]}

    def kind(p: int) -> tuple[int, str]:
        return paths[p][0], paths[p][1].split(".")[0]

    # small sections beside these are parts of the same article
    beside = {kind(c) for c in containers if c}
    containers |= {
        paths[p][0]
        for p, i in places.items()
        if paths[p][0] and (its := kind(paths[p][0])) in beside and (its[1] == "section" or fused[i] >= threshold)
    }
    inside = [0 in containers]
    for p, (parent, _) in enumerate(paths[1:], 1):
        inside.append(p in containers or inside[parent])
    # A list of links is a menu; a linked paragraph among others belongs to them.
    linked, size = Counter(), Counter()
    for b in kept:
        linked[b.around] += b.linked
        size[b.around] += len(b.text)
    open_[open_] = [inside[b.path] and linked[b.around] <= 0.6 * size[b.around] for b in kept]
    return open_


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none."""
    found, paths = blocks(page or "")
    return " ".join(b.text for b, content in zip(found, content_blocks(found, paths), strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id, url, html``).

    Returns ``page_id, url, text, n_chars``. Null and empty pages have an empty text; text
    without any tags is taken whole.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, tables, "pages", ["page_id", "url", "html"]))
