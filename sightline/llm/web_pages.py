"""Main text of web pages: markup rules within a page, and differencing between pages of a site.

A page is cut into blocks of text in page order. Scripts, styles, menus, forms, adverts and the like are recognised by their
elements. What remains may still be the site's frame: menus and notices in plain containers, which the pages of a host share. So each page is paired with the nearest pages of other text when the host's pages are sorted by URL path,
their lines are aligned by longest common subsequence, and shared lines are deleted. The time for a page grows with its length, whatever it holds.

Only hashes of lines are sorted and compared; the texts stay where they are.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sightline.llm.storage import sent_if_small, store

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FRAME = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head", "object", "canvas", "audio", "video"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
MAIN_ROLES = {"main", "article"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form", "menu", "menubar"}
#: Words in class or id that name a part of the frame.
FRAME_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
               "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "pagination", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}
#: Within an article, a class name counts only as a whole: all its words are of these or of those above, except for names of its own headings.
PART_NAMES = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "icons", "inner", "links", "list", "posts", "section", "signup",
              "slot", "wrap", "wrapper"}
HEADING_NAMES = {"header", "masthead", "banner", "notice"}
#: Words in the class or id of an article that make it a reader's comment.
COMMENT_NAMES = {"comment", "comments", "replies", "reply", "response"}
#: Elements that end an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "details", "dialog", "dl", "div", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
          "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements of running text: inside an article, what they hold is no frame even if other pages have it too.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "caption", "figcaption", "blockquote", "pre"}
#: Of these parents, an open child ends where the next one begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Pages of other text that a page is compared with, on either side.
NEIGHBOURS = 2
#: Neighbours that share more of a page's text than this may be edited copies of it: they count only if all neighbours are so alike.
COPY_SHARE = 0.8
#: Distinct pages whose neighbours are looked up in one task.
RANGE_PAGES = 2000
#: Pairs of equal lines, for each line of both pages, above which another way is taken to align them.
MANY_EQUAL = 50

_TAG = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>%s)>"
_TOKEN = re.compile(_TAG % r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+", re.S)
_UNQUOTED_TOKEN = re.compile(_TAG % "[^>]*", re.S)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/"']|\Z)""", re.I)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}

Block = tuple[str, bool, bool]


def _names_frame(name: str, value: str, in_article: bool) -> bool:
    """Whether a class or id says that its element is a part of the frame."""
    if name in ("article", "main"):
        return not COMMENT_NAMES.isdisjoint(re.split(r"[^a-z]+", value))
    if not in_article:
        return not FRAME_NAMES.isdisjoint(re.split(r"[^a-z]+", value))
    wholes = [set(re.findall("[a-z]+", whole)) for whole in value.split()]
    return any(words & (FRAME_NAMES - HEADING_NAMES) and words <= FRAME_NAMES | PART_NAMES for words in wholes)


class _Tags:
    """Finds tags and comments in order. No part of a page is looked through again and again, however broken it is."""

    def __init__(self, page: str):
        self.page, self.last, self.pattern = page, page.rfind(">"), _TOKEN

    def after(self, at: int) -> re.Match | None:
        """The first one that begins at ``at`` or later."""
        while (at := self.page.find("<", at)) >= 0:
            if at > self.last:  # from here on no tag ends, but a comment may begin
                at = self.page.find("<!", at)
                return self.pattern.match(self.page, at) if at >= 0 else None
            token = self.pattern.match(self.page, at)
            if token is None and self.pattern is _TOKEN and re.match("</?[a-zA-Z]", self.page[at:at + 3]):
                self.pattern = _UNQUOTED_TOKEN  # a quotation mark stays open to the end, so they mean nothing from here on
                token = self.pattern.match(self.page, at)
            if token is not None:
                return token
            at += 1
        return None


def _zone(name: str, attributes: str, in_article: bool) -> str | None:
    """``frame`` for an element that is no part of the text, ``article`` for one that holds it, else None."""
    if name in FRAME or name == "header" and not in_article:
        return "frame"
    if attributes:
        for key, value in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in FRAME_ROLES:
                return "frame"
            if key == "role" and value in MAIN_ROLES:
                return "article"
            if key in ("class", "id") and name not in ("body", "html") and _names_frame(name, value, in_article):
                return "frame"
    return "article" if name in ("article", "main") else None


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text outside its frame, each with whether it lies in an article element, and whether in one of running text."""
    blocks: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, str | None, int]] = []  # open elements with their zones, and where the nearest one that isn't inline stands
    opened: Counter[str] = Counter()
    frames = articles = at = 0
    holder = ""  # the element that text stands in, inline ones aside

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, articles > 0, holder in TEXT))
        parts.clear()

    def nearest() -> int:
        return stack[-1][2] if stack else -1

    def close(first: int) -> None:
        nonlocal frames, articles
        for name, zone, _ in stack[first:]:
            opened[name] -= 1
            frames -= zone == "frame"
            articles -= zone == "article"
        del stack[first:]

    tags = _Tags(page)
    while (token := tags.after(at)) is not None:
        if not frames:
            parts.append(page[at:token.start()])
        at = token.end()
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name not in INLINE:
            end_block()
        if token["close"]:
            if opened[name]:
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name))
            if name not in INLINE:
                holder = stack[nearest()][0] if nearest() >= 0 else ""
        elif name in RAW:
            end = _RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if (parent := nearest()) >= 0 and (name in BLOCKS and stack[parent][0] == "p" or stack[parent][0] in SIBLINGS.get(name, ())):
                close(parent)
            if name not in INLINE and name != "p" or token["attributes"]:  # others never bear a zone
                zone = _zone(name, token["attributes"], articles > 0)
                stack.append((name, zone, nearest() if name in INLINE else len(stack)))
                opened[name] += 1
                frames += zone == "frame"
                articles += zone == "article"
            if name not in INLINE:
                holder = name
    if not frames:
        parts.append(page[at:])
    end_block()
    return blocks


def common_lines(left: list, right: list) -> list[int]:
    """Places in ``left`` of a longest common subsequence of both lists."""
    start = next((k for k, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    end = next((k for k, (a, b) in enumerate(zip(reversed(left[start:]), reversed(right[start:]))) if a != b), min(len(left), len(right)) - start)
    inner, other = left[start:len(left) - end], right[start:len(right) - end]
    counts = Counter(other)
    align = _align_matches if sum(counts[line] for line in inner) <= MANY_EQUAL * (len(inner) + len(other)) else _align_halves
    return [*range(start), *(start + k for k in align(inner, other)), *range(len(left) - end, len(left))]


def _align_matches(left: list, right: list) -> list[int]:
    """By going through all pairs of equal lines: fast unless lines repeat."""
    places: dict = {}
    for k, line in enumerate(right):
        places.setdefault(line, []).append(k)
    ends: list[int] = []  # the least end in `right` of a common subsequence of each length
    chain: list[tuple[int, tuple | None]] = []
    for k, line in enumerate(left):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            link = (k, chain[length - 1] if length else None)
            ends[length:length + 1], chain[length:length + 1] = [place], [link]
    found, link = [], chain[-1] if chain else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def _common_lengths(left: list, right: list) -> np.ndarray:
    """Lengths of the longest common subsequences of ``left`` and each beginning of ``right``.

    One bit per line of ``right`` is 0 where the length grows; a line of ``left`` changes all bits at once.
    """
    places: dict = {}
    for k, line in enumerate(right):
        places[line] = places.get(line, 0) | 1 << k
    whole = row = (1 << len(right)) - 1
    for line in left:
        same = row & places.get(line, 0)
        row = ((row + same) | (row - same)) & whole
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(right) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(right)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _align_halves(left: list, right: list) -> list[int]:
    """By halving ``left`` and cutting ``right`` where both halves have most in common with its parts: little memory, no worst case."""
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    half = len(left) // 2
    cut = int((_common_lengths(left[:half], right) + _common_lengths(left[half:][::-1], right[::-1])[::-1]).argmax())
    return _align_halves(left[:half], right[:cut]) + [half + k for k in _align_halves(left[half:], right[cut:])]


def frame_lines(lines: list[int], sizes: list[int], removable: list[bool], neighbours: list[list[int]]) -> list[int]:
    """Places of the removable lines that a neighbour shares; none if the page had no text left without them."""
    common = [common_lines(lines, other) for other in neighbours]
    unlike = [places for places in common if sum(sizes[k] for k in places) <= COPY_SHARE * sum(sizes)]
    shared = {k for places in unlike or common for k in places if removable[k]}
    return sorted(shared) if len(shared) < len(lines) else []


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(text or "") for text in batch.column("html").to_pylist()]
        # Where a page has an article, text outside it is no part of the article.
        pages = [[b for b in blocks if b[1]] if any(inside for _, inside, _ in blocks) else blocks for blocks in pages]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host", "path")), pa.array([[t for t, _, _ in p] for p in pages], pa.list_(pa.string())),
             pa.array([[not (inside and running) for _, inside, running in p] for p in pages], pa.list_(pa.bool_()))],
            names=["page_id", "url", "host", "path", "lines", "removable"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [frame_lines(row["hashes"], row["sizes"], row["removable"], [other for other in row["near"] if other is not None])
                 for row in batch.to_pylist()]
        table = pa.RecordBatch.from_arrays([batch.column("host"), batch.column("copy"), pa.array(found, pa.list_(pa.int32()))],
                                           names=["host", "copy", "frame"])
        yield table.filter(pa.array([bool(f) for f in found], pa.bool_()))


def _shared_frames(cut: DataFrame) -> DataFrame:
    """``(host, copy, frame)``: places of the lines to delete from each distinct text of a host, if there are any."""
    open_hosts = cut.where(F.exists("removable", lambda x: x)).select("host").distinct()
    narrow = cut.where(F.size("lines") > 0).select(
        "host", "path", "copy", "removable", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("lines", lambda x: F.length(x)).alias("sizes"))
    distinct = (narrow.join(open_hosts, "host", "left_semi").groupBy("host", "copy")
                .agg(F.min(F.struct("path", "removable", "hashes", "sizes")).alias("page")).select("host", "copy", "page.*"))
    return (_with_neighbours(cut.sparkSession, distinct).where(F.exists("removable", lambda x: x))
            .select("host", "copy", "hashes", "sizes", "removable", "near").mapInArrow(_difference, "host string, copy long, frame array<int>"))


def _with_neighbours(spark: SparkSession, distinct: DataFrame) -> DataFrame:
    """Adds ``near``: the lines of the pages of the same host on either side in order of their paths.

    All pages are numbered in one order and cut into ranges, and each range also gets the pages next to its borders. So a large host
    is spread over many tasks.
    """
    placed = distinct.repartitionByRange("host", "path", "copy").sortWithinPartitions("host", "path", "copy")
    placed = store(spark, placed.withColumn("place", F.monotonically_increasing_id()), "pages-ordered")
    part = F.shiftright("place", 33)  # the id holds the partition's number above that of the row in it
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(2 ** 33 - 1)
    ranked = placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", rank).drop("part", "start", "place")
    own = F.floor(F.col("rank") / RANGE_PAGES)
    ranges = F.array_distinct(F.array(own, F.floor((F.col("rank") - NEIGHBOURS) / RANGE_PAGES), F.floor((F.col("rank") + NEIGHBOURS) / RANGE_PAGES)))
    in_order = Window.partitionBy("range").orderBy("rank")
    near = [F.when(side("host", k).over(in_order) == F.col("host"), side("hashes", k).over(in_order))
            for k in range(1, NEIGHBOURS + 1) for side in (F.lag, F.lead)]
    return ranked.withColumn("range", F.explode(ranges)).withColumn("near", F.array(*near)).where(F.col("range") == own)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by one space. A page
    with article or main elements has their text only. Lines that a page shares with its neighbours are deleted, except for paragraphs,
    headings, lists and the like inside an article. A null or blank html gives an empty text. Pages without a host are neighbours of each other. Copies of a page
    don't delete its text, and all have the same neighbours. Repeated rows give repeated rows; other columns are ignored.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.lower(F.regexp_extract(address, "^[^/?#]*", 0)).alias("host"), F.regexp_extract(address, "^[^/?#]*(/[^?#]*)", 1).alias("path"))
    cut = rows.mapInArrow(_cut, "page_id long, url string, host string, path string, lines array<string>, removable array<boolean>")
    spark = pages.sparkSession
    cut = store(spark, cut.withColumn("copy", F.xxhash64("lines", "removable")), "pages-cut")
    frames = store(spark, _shared_frames(cut), "pages-frames")
    own = F.filter("lines", lambda _, k: ~F.array_contains(F.coalesce("frame", F.array().cast("array<int>")), k))
    found = cut.join(sent_if_small(frames, F.size("frame")), ["host", "copy"], "left")
    return found.select("page_id", "url", F.array_join(own, " ").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: see ``extract_main_text``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
