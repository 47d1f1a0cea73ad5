"""Main text of web pages, without what pages of one host share.

A page's markup tells most of its furniture.  What it does not tell shows by
comparison: pages of a host are paired by their paths, nearest first, and the
two texts are aligned line by line.  Lines that both have may belong to the
site; they do if most of its pages have them, and then go from all of these.
"""

from __future__ import annotations

import re
from math import isqrt
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfit.plans.workspace import Workspace

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
FURNITURE = set("aside audio button canvas dialog footer form head iframe menu nav noscript object script select style "
                "svg template textarea title video".split())
#: Words in the class, id or role of elements that are not part of an article.
MARKS = set("ad ads adsbygoogle advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
            "contentinfo cookie cookies disqus menu modal nav navbar navigation newsletter notice notices pagination popup "
            "promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


class Lines(HTMLParser):
    """The text blocks of a page as (text, whether in an article element)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, dropped, in an article
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self):
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.lines.append((text, self.open[-1][2]))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        _, dropped, article = self.open[-1]
        if not dropped and tag not in ("html", "body", "article", "main"):
            values = {k: v or "" for k, v in attrs}
            named = set(re.split(r"[^a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower()))
            dropped = (tag in FURNITURE or bool(named & MARKS) or "hidden" in values
                       or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
                       or not article and (tag == "header" or bool(named & {"header", "footer"})))
        self.open.append((tag, dropped, article or tag in ("article", "main")))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append(data)


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of lines.

    Row i has a bit for each line of ``b``, unset where one more line of b
    lengthens the subsequence with the first i lines of a.  All bits of a row
    follow from the row before in a few operations on whole numbers.  Only some
    rows are kept; the others are made again on the way back.
    """
    if not a or not b:
        return set()
    whole, places = (1 << len(b)) - 1, {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j

    def rows(start: int, row: int, stop: int) -> Iterator[int]:
        for line in a[start:stop]:
            yield row
            both = row & places.get(line, 0)
            row = (row + both | row - both) & whole
        yield row

    step = isqrt(len(a)) + 1
    kept = [row for i, row in enumerate(rows(0, whole, len(a))) if i % step == 0]
    found, j = set(), len(b)
    for start in range((len(a) - 1) // step * step, -1, -step):
        block = list(rows(start, kept[start // step], min(len(a), start + step)))
        i = len(block) - 1
        while i and j:
            if block[i] >> j - 1 & 1:
                j -= 1
            elif block[i - 1] >> j - 1 & 1:
                i, j = i - 1, j - 1
                found.add(start + i)
            else:
                i -= 1
    return found


def body(lines: list[tuple[str, bool]]) -> list[str]:
    """The lines of a page's article elements, or all if it has none."""
    return [text for text, article in lines if article] or [text for text, _ in lines]


def is_copy(sizes: list[int], shared: set[int]) -> bool:
    """Whether the shared places make a page a copy of another, which tells
    nothing about the site: over half its text, and its longest line."""
    return 2 * sum(sizes[i] for i in shared) > sum(sizes) and max(range(len(sizes)), key=sizes.__getitem__) in shared


def line_hash(line: str) -> int:
    """What stands for a line in comparisons."""
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes and lengths of the lines of each page (host, path, html)."""
    for batch in batches:
        found = [body(Lines(html or "").lines) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([[line_hash(x) for x in lines] for lines in found], pa.list_(pa.int64())),
             pa.array([[len(x) for x in lines] for lines in found], pa.list_(pa.int32()))], ["host", "path", "lines", "sizes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each page, sorted by host and path, the lines that it shares with
    the page before if neither is a copy of the other."""
    last = None
    for batch in batches:
        shared = []
        for host, lines, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            common = []
            if last and last[0] == host and lines and last[1] and lines != last[1]:
                places = shared_lines(lines, last[1])
                if not is_copy(sizes, places) and not is_copy(last[2], shared_lines(last[1], lines)):
                    common = [lines[i] for i in places]
            last = host, lines, sizes
            shared.append(common)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shared, pa.list_(pa.int64()))], ["host", "lines", "shared"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of each page (row, html, site), without the lines of its site."""
    for batch in batches:
        texts = []
        for html, site in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, site = body(Lines(html or "").lines), set(site or ())
            texts.append(" ".join(x for x in lines if line_hash(x) not in site) if site else " ".join(lines))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         ["row", "text", "n_chars"])


def site_lines(pages: DataFrame) -> DataFrame:
    """(host, line) of the lines that belong to a site, from pages (host, lines, shared).

    Two pages next to each other share them, and they stand in over half of the
    host's pages.  The same holds for all hosts that have the line, taken
    together: a sentence that turns up in an article here and there is none.
    """
    shared = Workspace(pages.sparkSession).write(pages.select("host", F.explode("shared").alias("line")).distinct(), "shared_page_lines")
    found = pages.select("host", F.explode(F.array_distinct("lines")).alias("line")).join(shared.select("line").distinct(), "line", "left_semi")
    sizes = pages.where(F.size("lines") > 0).groupBy("host").agg(F.count("*").alias("all"))
    holders = found.groupBy("line", "host").agg(F.count("*").alias("pages")).join(sizes, "host")
    typical = holders.groupBy("line").agg(F.sum("pages").alias("p"), F.sum("all").alias("a")).where("2 * p > a").select("line")
    return holders.where("2 * pages > all").join(typical, "line").join(shared, ["host", "line"], "left_semi").select("host", "line")


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Main text of every page: ``row`` (a struct of the columns ``keep``, by
    default all but the html), text (empty if none) and n_chars.

    Only hashes of lines are sorted by host and path, so no page is shuffled, a
    large host spreads over many tasks, and a task compares two pages at a time.  A null html counts
    as empty, a null url as one of a host without name.  Pages that are copies
    of each other say nothing about their site.
    """
    work = Workspace(pages.sparkSession)
    url = F.coalesce(pages[url_col], F.lit(""))
    keep = keep or [c for c in pages.columns if c != html_col]
    rows = pages.select(F.struct(*[pages[c] for c in keep]).alias("row"),
                        F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"),
                        F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1).alias("path"),
                        pages[html_col].alias("html"))
    lists = "lines array<bigint>, {} array<{}>"
    read = work.write(rows.select("host", "path", "html").mapInArrow(
        _measure, "host string, path string, " + lists.format("sizes", "int")), "page_lines")
    order = ["host", "path", F.xxhash64("lines")]
    compared = work.write(read.repartitionByRange(*order).sortWithinPartitions(*order).select("host", "lines", "sizes").mapInArrow(
        _compare, "host string, " + lists.format("shared", "bigint")), "compared_pages")
    site = work.write(site_lines(compared).groupBy("host").agg(F.collect_list("line").alias("site")), "site_lines")
    if site.isEmpty():
        rows = rows.withColumn("site", F.array().cast("array<bigint>"))
    else:
        rows = rows.join(site, "host", "left")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return rows.select("row", "html", "site").mapInArrow(_join_lines, schema)
