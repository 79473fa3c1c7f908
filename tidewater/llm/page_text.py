"""Main text of web pages: lines shared with the page of the nearest URL go, and markup checks the result."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.llm.tables import in_total_order, stored

# A comment, a tag with its attributes, or a declaration; each may end with the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
                    re.S)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is text for the browser, not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "output", "picture", "q", "rp", "rt", "ruby", "s", "samp", "small", "source", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that hold no part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "template", "svg", "canvas", "object",
         "audio", "video"}
# Words in a class, id or role that say the same of any element.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner",
               "cookie", "cookies", "consent", "notice", "notices", "alert", "sidebar", "comment", "comments", "disqus",
               "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "contentinfo", "complementary",
               "share", "sharing", "social", "related", "newsletter", "subscribe", "popup", "modal"}
# Page headers; inside an article they hold its title.
HEADER_WORDS = {"header", "masthead"}
OPEN, MAIN, ARTICLE, FRAME = 0, 1, 2, 3

# No tag ends an element outside the one of these that it stands in.
SCOPE = {"table", "template", "object", "marquee"}
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
                  "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
                  "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
PARAGRAPH = {"p"}, SCOPE | {"button"}
CELLS = {"td", "th", "caption", "colgroup"}
ROWS = CELLS | {"tr"}
GROUPS = {"tbody", "thead", "tfoot"}
# Start tags that end other elements: which ones, and the elements that they don't reach beyond.
ENDS = {"li": ({"li"}, SCOPE | {"ul", "ol", "menu", "dir"}),
        **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, SCOPE | {"dl"})),
        **dict.fromkeys(("td", "th"), (CELLS, SCOPE)), "tr": (ROWS, SCOPE), **dict.fromkeys(GROUPS, (ROWS | GROUPS, SCOPE)),
        "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"})}


class _OpenElements:
    """The elements open at one point of a page, outermost first.

    HTML allows many end tags to be left out. Such an element ends where the
    next one of its kind or a block starts, or where its parent ends.
    """

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def _cut(self, place: int) -> None:
        while len(self.tags) > place:
            self.places[self.tags.pop()].pop()

    def push(self, tag: str) -> None:
        self.places[tag].append(len(self.tags))
        self.tags.append(tag)

    def before(self, tag: str) -> None:
        """End what the start tag ``tag`` ends."""
        rules = [ENDS[tag]] if tag in ENDS else []
        if tag in ENDS_PARAGRAPH and self.places["p"]:
            rules.append(PARAGRAPH)
        for ended, limits in rules:
            limit = self._innermost(limits)
            if places := [self.places[t][-1] for t in ended if self.places[t] and self.places[t][-1] > limit]:
                self._cut(min(places))

    def end(self, tag: str, skipped: int) -> int:
        """End the innermost ``tag`` and all within: its place, or -1 if none ends.

        Within the element at place ``skipped`` every end tag counts.
        """
        place = self._innermost((tag,))
        if place < 0 or (not 0 <= skipped <= place and place < self._innermost(SCOPE)):
            return -1
        self._cut(place)
        return place


def _is_aside(tag: str, attributes: str, zone: int) -> bool:
    if tag in ASIDE or (tag == "header" and zone == OPEN):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    words = {w for m in ROLE.finditer(attributes) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
    return bool(words & ASIDE_WORDS) or (zone == OPEN and tag != "article" and bool(words & HEADER_WORDS))


def page_lines(html: str) -> list[tuple[int, str]]:
    """All lines of a page in order, each with what markup says of it.

    That is ``ARTICLE`` or ``MAIN`` inside such an element, ``FRAME`` in menus, footers,
    forms, adverts and the like, up to where HTML ends them, with or without an
    end tag, and ``OPEN`` elsewhere.
    """
    lines: list[tuple[int, str]] = []
    text: list[str] = []
    aside: list[str] = []
    depth = {"main": 0, "article": 0}
    # ``skipped`` is the place of the element that is left out, or -1.
    zone, at, skipped, elements = OPEN, 0, -1, _OpenElements()

    def close(parts: list[str], kind: int) -> None:
        if parts and (line := " ".join(unescape("".join(parts)).split())):
            lines.append((kind, line))
        parts.clear()

    while at < len(html):
        m = MARKUP.search(html, at)
        (text if skipped < 0 else aside).append(html[at:m.start() if m else len(html)])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not m[1]:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        ended = -1
        if m[1]:
            ended = elements.end(tag, skipped)
        else:
            elements.before(tag)
        if skipped >= 0:
            if tag not in INLINE or len(elements.tags) <= skipped:
                close(aside, FRAME)
            if len(elements.tags) > skipped:
                if not m[1] and tag not in VOID and (tag not in INLINE or tag == elements.tags[skipped]):
                    elements.push(tag)
                continue
            own, skipped = ended == skipped, -1
            if own:
                continue
        if tag == "br":
            text.append(" ")
        elif not m[1] and tag not in VOID and _is_aside(tag, m[3], zone):
            if tag not in INLINE:
                close(text, zone)
            skipped = len(elements.tags)
            elements.push(tag)
        elif tag not in INLINE and tag not in RAW:
            close(text, zone)
            if not m[1] and tag not in VOID:
                elements.push(tag)
            if tag in depth:
                depth[tag] = max(0, depth[tag] + (-1 if m[1] else 1))
                zone = ARTICLE if depth["article"] else MAIN if depth["main"] else OPEN
    close(text, zone)
    close(aside, FRAME)
    return lines


def body_zone(lines: list[tuple[int, str]]) -> int:
    """Where a page's own text stands: in its article, or else its main element, or else anywhere."""
    return max((kind for kind, _ in lines if kind != FRAME), default=OPEN)


def page_blocks(html: str) -> tuple[list[str], list[str]]:
    """Blocks of the article in page order, and blocks of a page that marks no article; one of the two is empty."""
    lines = page_lines(html)
    zone = body_zone(lines)
    blocks = [line for kind, line in lines if kind == zone]
    return (blocks, []) if zone != OPEN else ([], blocks)


def shared_lines(ours: list, theirs: list) -> list[int]:
    """Places in ``ours`` of a longest common subsequence with ``theirs``.

    The lengths of all prefixes are kept as bits of whole numbers, one number for
    each line of ``theirs``. Lines that only one side has can't take part.
    """
    common = set(ours) & set(theirs)
    places = [k for k, x in enumerate(ours) if x in common]
    theirs = [x for x in theirs if x in common]
    where: dict = {}
    for bit, k in enumerate(places):
        where[ours[k]] = where.get(ours[k], 0) | 1 << bit
    full = (1 << len(places)) - 1
    row, rows = full, [full]
    for line in theirs:
        hit = row & where[line]
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    found, i, j = [], len(places), len(theirs)
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append(places[i])
    return found[::-1]


@arrow_udf(StructType([StructField("marked", BooleanType()), StructField("lines", ArrayType(StringType())),
                       StructField("body", ArrayType(BooleanType()))]))
def _lines(pages: pa.Array) -> pa.Array:
    found = [page_lines(html.as_py()) for html in pages]
    zones = [body_zone(lines) for lines in found]
    return pa.StructArray.from_arrays([
        pa.array([zone != OPEN for zone in zones], pa.bool_()),
        pa.array([[line for _, line in lines] for lines in found], pa.list_(pa.string())),
        pa.array([[kind == zone for kind, _ in lines] for zone, lines in zip(zones, found)], pa.list_(pa.bool_()))],
        ["marked", "lines", "body"])


@arrow_udf(StructType([StructField("places", ArrayType(IntegerType())), StructField("size", LongType())]))
def _shared(ours: pa.Array, sizes: pa.Array, theirs: pa.Array, their_sizes: pa.Array) -> pa.Array:
    """Shared lines, and the length of those that are body text on both pages."""
    places, common = [], []
    for a, m, b, n in zip(*(x.to_pylist() for x in (ours, sizes, theirs, their_sizes))):
        body = {line for line, size in zip(b, n) if size}
        places.append(shared_lines(a, b))
        common.append(sum(m[k] for k in places[-1] if a[k] in body))
    return pa.StructArray.from_arrays([pa.array(places, pa.list_(pa.int32())), pa.array(common, pa.int64())], ["places", "size"])


def _total(sizes: Column | str) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n)


def lines_shared_with_nearest(lines: DataFrame) -> DataFrame:
    """Places of each page's lines that a page with a near URL has too: ``page_row, shared``.

    ``lines`` has ``page_row``, ``url``, ``hashes`` (of the lines, in order) and
    ``sizes`` (their lengths, 0 for lines that aren't body text). Pages are put in order of host and path; of its
    two neighbours on the same host a page is paired with the one whose path
    agrees longest, the earlier one of equals. Two pages that share more than
    half the body text of either are copies of one article and say nothing about the
    site's frame. A page with no other neighbours is paired with one beyond the
    row of copies it stands in, or else with one 2, 4, 8 or more places away: a
    long row of copies then costs few steps. Pages that meet only copies have no row.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 2)
    placed = stored(in_total_order(lines.select("page_row", F.lower(address).alias("host"), path.alias("path"), "hashes", "sizes"),
                                   ["host", "path", "page_row"]), "pages-in-order")
    other = placed.select("row_index", "host", F.col("path").alias("other_path"), F.col("hashes").alias("theirs"),
                          F.col("sizes").alias("their_sizes"))
    alike = F.length(F.regexp_extract(F.concat("path", F.lit("\n"), "other_path"), r"^([^\n]*)[^\n]*\n\1", 1))
    copies = F.col("found.size") * 2 > F.least(_total("sizes"), _total("their_sizes"))

    def meet(pages: DataFrame, before: Column, after: Column) -> DataFrame:
        """What each page shares with the nearer of two places, null if all there are copies."""
        sides = F.array(F.struct(before.alias("row_index"), F.lit(True).alias("earlier")),
                        F.struct(after.alias("row_index"), F.lit(False).alias("earlier")))
        met = pages.select("page_row", "host", "path", "hashes", "sizes", F.inline(sides)).join(other, ["row_index", "host"]) \
            .withColumn("found", _shared("hashes", "sizes", "theirs", "their_sizes"))
        return stored(met.groupBy("page_row").agg(
            F.max(F.when(~copies, F.struct(alike.alias("alike"), "earlier", F.col("found.places").alias("shared"))))["shared"].alias("shared"),
            F.coalesce(F.bool_or(F.col("earlier") & copies), F.lit(False)).alias("goes_on")), "shared-lines")

    def still_open(met: DataFrame) -> DataFrame:
        return placed.join(met.where("shared IS NULL"), "page_row", "left_semi")

    at = F.col("row_index")
    found = [meet(placed, at - 1, at + 1)]
    if not still_open(found[0]).isEmpty():
        # A row of copies starts at each page that is no copy of the one before.
        starts = placed.select("page_row", F.col("row_index").alias("place")).join(found[0], "page_row", "left").select(
            "page_row", "place", F.when(F.col("goes_on"), 0).otherwise(1).alias("starts"))
        numbered = stored(in_total_order(starts, ["place"], "starts").select(
            "page_row", "place", (F.col("size_before") + F.col("starts")).alias("copy_row")), "copy-rows")
        # Read from files, so that adaptive execution may split the join of a long row of copies.
        ends = stored(numbered.groupBy("copy_row").agg(F.min("place").alias("first"), F.max("place").alias("last")), "copy-row-ends")
        edges = numbered.join(ends, "copy_row").select("page_row", "first", "last")
        found.append(meet(still_open(found[0]).join(edges, "page_row"), F.col("first") - 1, F.col("last") + 1))
        # Pages with nothing beyond their row have no result there and stay open as well.
        done = found[1].where("shared IS NOT NULL")
        open_, distance = still_open(found[0]).join(done, "page_row", "left_anti"), 2
        while not open_.isEmpty():
            found.append(meet(open_, at - distance, at + distance))
            open_, distance = still_open(found[-1]), distance * 2
    none = lines.select("page_row", F.array().cast("array<int>").alias("shared")).limit(0)
    return reduce(DataFrame.unionByName, [f.select("page_row", "shared") for f in found], none).where(F.size("shared") > 0)


def main_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Article text of every page: ``id_col, url_col, text``, one row per input row.

    Every page is compared line by line, frame included, with the page of the
    nearest URL that is no copy, and what both have is taken for the site's frame
    and deleted. Markup then checks the result: text inside ``<article>`` (or else
    ``<main>``) is the article and stays whole, even if a neighbouring URL
    repeats it, and what stands outside it or in menus, adverts and the like goes,
    even if only this page has it. Character references are decoded, white space within
    a block becomes one space, and blocks are joined by an empty line. Null, empty
    and textless pages have an empty text.
    """
    found = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), _lines(F.coalesce(F.col(html_col), F.lit(""))).alias("page"))
    # Of lines outside the body only the hash is needed from here on.
    parsed = stored(found.select(
        "id", "url", "page.marked", F.transform("page.lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.zip_with("page.lines", "page.body", lambda x, body: F.when(body, x)).alias("body"),
        F.monotonically_increasing_id().alias("page_row")), "page-lines")
    shared = lines_shared_with_nearest(parsed.where(F.size("hashes") > 0).select(
        "page_row", "url", "hashes", F.transform("body", lambda x: F.coalesce(F.length(x), F.lit(0))).alias("sizes")))
    own = F.filter("body", lambda x, k: F.col("marked") | ~F.coalesce(F.array_contains("shared", k), F.lit(False)))
    return parsed.join(shared, "page_row", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(own, "\n\n").alias("text"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return main_text(pages, "page_id", "url", "html").withColumn("n_chars", F.length("text").cast("long"))
