"""Extract the main text of web pages by comparing neighbouring pages of a host.

Pages of a host are ordered by path, and each is paired with the neighbour
whose address shares more with its own. The text lines of the two are aligned
by their longest common subsequence. Lines that both have, in the same order,
belong to the site and not to the page: they are deleted.

Markup then settles what a comparison cannot. Lines inside ``article`` or ``main``
stay, as neighbours may be copies of one article, and where a page
has such an element, it is the page's text. Menus, headers, footers, sidebars,
forms, adverts, notices and comments go by their elements and class names. An
article inside of such an element counts only if the page has no other.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import stored, with_fields, without

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|iframe|svg|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']++)(?:\s*+=\s*+(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("nav header footer aside form button select dialog menu".split())
#: Names that mean furniture on any element but headings, also as the first or last part of a longer name (``ad-slot``, ``site-footer``).
CLEAR_NAMES = set(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead"
    " nav navbar navigation newsletter popup promo sidebar sponsor sponsored subscribe toolbar".split()
)
#: Names that mean furniture on elements that hold others; on paragraphs they may describe the text.
GROUP_NAMES = set("banner complementary contentinfo header menu modal notice notices related respond search share sharing social widget".split())
#: Of these, the ones that also count as parts of longer names.
GROUP_PARTS = set("menu modal notice notices share sharing social".split())
#: First parts that say what a page has or lacks, as in ``no-sidebar``.
LAYOUT_PARTS = set("has hide is no not with without".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTENT = {"article", "main"}
WHOLE = {"html", "body"}
Line = tuple[str, bool, bool]


def named_furniture(element: str, attributes: str) -> bool:
    """Whether an element's class, id or role marks it as no part of the main text."""
    if element in HEADINGS:
        return False
    values = " ".join(value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))
    group = element != "p" and element not in INLINE
    for name in values.lower().split():
        if name in CLEAR_NAMES or (group and name in GROUP_NAMES):
            return True
        parts = re.split("[-_]+", name)
        if group and parts[0] not in LAYOUT_PARTS and not {parts[0], parts[-1]}.isdisjoint(CLEAR_NAMES | GROUP_PARTS):
            return True
    return False


def page_lines(page: str) -> list[Line]:
    """The text blocks of a page: text, whether in its article, whether furniture."""
    lines: list[tuple[str, bool, bool, bool]] = []
    held: list[str] = []
    # Name, whether in an article, whether furniture, whether the article itself is in furniture.
    open_: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]

    def close_line() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            lines.append((text, *open_[-1][1:]))
        held.clear()

    at = 0
    for tag in _MARKUP.finditer(page):
        held.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        inside, out, wrapped = open_[-1][1:]
        # Wrappers of the whole page, headers of an article and parts of code are named for other reasons.
        named = tag["more"] and not tag["end"] and name not in WHOLE and not (name == "header" and inside) and all(o[0] != "pre" for o in open_)
        furniture = bool(named) and named_furniture(name, tag["more"])
        if name in INLINE and not furniture and all(name != o[0] for o in open_):
            continue
        close_line()
        if name in VOID:
            continue
        if tag["end"]:
            if any(name == o[0] for o in open_):
                while open_.pop()[0] != name:
                    pass
            continue
        if open_[-1][0] == "p" and name not in INLINE:
            open_.pop()
            inside, out, wrapped = open_[-1][1:]
        out |= furniture or (name in FURNITURE and not (name == "header" and inside))
        if name in CONTENT and not inside:
            inside, out, wrapped = True, False, out
        open_.append((name, inside, out, wrapped))
    held.append(page[at:])
    close_line()
    free = any(inside and not out and not wrapped for _, inside, out, wrapped in lines)
    return [(text, inside, out or (wrapped and free)) for text, inside, out, wrapped in lines]


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places of the lines that two pages have in common, in the same order.

    The n-th copy of a line is aligned with the n-th copy on the other page.
    """
    seen: Counter[int] = Counter()
    places = {}
    for i, line in enumerate(other):
        places[line, seen[line]] = i
        seen[line] += 1
    seen.clear()
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(own):
        at = places.get((line, seen[line]))
        seen[line] += 1
        if at is None:
            continue
        k = bisect_left(ends, at)
        ends[k:], last[k:] = [at, *ends[k + 1 :]], [i, *last[k + 1 :]]
        before[i] = last[k - 1] if k else -1
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zlib import crc32

    for batch in batches:
        pages = [page_lines(p.as_py() or "") for p in batch.column(3)]
        hashes = pa.array([[crc32(text.encode("utf-8", "replace")) for text, *_ in lines] for lines in pages], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], hashes], names=["page", "host", "path", "lines"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies, shared = [], []
        for row in batch.to_pylist():
            near = [row[side] for side in ("before", "after") if row[side] and row[side]["host"] == row["host"]]
            best = max(near, key=lambda n: len(commonprefix([n["path"], row["path"]])), default=None)
            copies.append(row["copies"])
            shared.append(shared_lines(row["lines"], best["lines"]) if best else [])
        yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], names=["copies", "shared"])


def _site_lines(pages: DataFrame) -> DataFrame:
    """The places of the lines that each page shares with its nearest neighbour.

    Pages of a host with equal lines are copies. One stands for all of them, so that no page is compared with its copy.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    lines = pages.select("page", host.alias("host"), path.alias("path"), "html").mapInArrow(
        _line_rows, "page long, host string, path string, lines array<long>"
    )
    lines = stored(lines.withColumn("copies", F.xxhash64("host", "lines")))
    firsts = lines.groupBy("copies").agg(F.min(F.struct("host", "path", "lines")).alias("one")).select("copies", "one.*")
    # Ids rise by one along the order, but for the step from one partition to the next.
    ordered = stored(firsts.orderBy("host", "path", "copies").withColumn("at", F.monotonically_increasing_id()))
    parts = ordered.groupBy(F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    steps = parts.select(F.col("last").alias("at"), F.lead("first").over(Window.orderBy("part")).alias("step"))
    ordered = ordered.join(F.broadcast(steps), "at", "left").withColumn("next", F.coalesce("step", F.col("at") + 1)).drop("step")
    side = F.struct("host", "path", "lines")
    after = ordered.select(F.col("at").alias("next"), side.alias("after"))
    before = ordered.select(F.col("next").alias("at"), side.alias("before"))
    paired = ordered.join(after, "next", "left").join(before, "at", "left")
    shared = paired.select("copies", "host", "path", "lines", "before", "after").mapInArrow(_align, "copies long, shared array<int>")
    return lines.select("page", "copies").distinct().join(shared.where("size(shared) > 0"), "copies").select("page", "shared")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text``, the main text of the whole ``html`` of each page.

    White space inside a block becomes one space, and blocks are joined by one
    space. Null and empty pages have an empty text. Copies of a page have the
    same text; a page without a neighbour of its host other than copies loses
    furniture only. Pages without an
    address are neighbours of each other. Repeated rows keep a row each. All
    columns stay; one named ``main_text`` is replaced.
    """
    pages = without(pages, "main_text")
    at = pages.columns.index("html")
    schema = with_fields(pages.schema, main_text="string")
    # Own names, as given columns may have any.
    given = [f"c{i}" for i in range(len(pages.columns))]
    keyed = pages.withColumn("main_text", F.xxhash64("url", "html")).toDF(*given, "page")
    sources = keyed.select("page", F.col(given[pages.columns.index("url")]).alias("url"), F.col(given[at]).alias("html"))
    joined = keyed.join(stored(_site_lines(sources)), "page", "left").select(*given, "shared")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, site in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                shared = set(site.as_py() or ())
                lines = enumerate(page_lines(page.as_py() or ""))
                own = [(text, inside) for i, (text, inside, out) in lines if not out and (inside or i not in shared)]
                article = any(inside for _, inside in own)
                texts.append(" ".join(text for text, inside in own if inside or not article))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(extract, schema)
