"""Main text of web pages.

A page's markup is read into text blocks. Menus, headers, footers, side columns, notices, adverts,
forms, scripts and reader comments are recognised by their elements, roles and class names and left
out. Where a page marks articles, only their blocks are left.

Every page is then compared with the page of the same host whose URL path is nearest and which is no copy or
near copy of it: the two pages' lines are aligned by their longest common subsequence, and the lines that
both share are site furniture and are deleted. An article's markup protects its lines: it is deleted only as
a whole, if it shares every line, as the teasers that a site shows beside each article do. Pages of one host
are ordered in ranges, so a host with a large share of all pages is spread over many tasks; only hashes of
lines travel to the neighbour.

Copies (pages with equal lines) and versions (pages with the same longest line) are groups with one place
each in the order of paths, so that the neighbours of a group are other pages however large it is. A
neighbour that shares most of a page's text may still be a version of it; then the next one is taken.

* Null or empty markup gives an empty text, a null URL a page without neighbours.
* Nothing is deleted from a page whose neighbours all share nearly all its text: they are versions of it.
* Rows that repeat a page_id are extracted one by one; as neighbours, one of them stands for all. An empty
  table gives an empty one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import written

ARTICLE = {"article", "main"}
# A neighbour that shares this much of a page's text is taken only if no other shares less, and one that
# shares ``VERSION_SHARE`` never.
DOUBTFUL_SHARE = 0.5
VERSION_SHARE = 0.8
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "img"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template",
             "head", "iframe", "svg", "button", "select", "textarea", "dialog", "menu", "object"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|sidebar|side|footer|header|"
    r"breadcrumbs?|cookies?|consent|notice|banner|popup|modal|newsletter|subscribe|comments?|replies|"
    r"share|social|related|widget|login)(?:$|[\s_-])", re.IGNORECASE)


class BlockReader(HTMLParser):
    """Collects the text blocks of a page: (text, number of its article or 0, furniture)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.article = self.articles = 0
        self.furniture = False
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append((text, self.article, self.furniture))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        self.open.append((tag, self.article, self.furniture))
        if tag in ARTICLE and not self.furniture:
            self.articles += 1
            self.article = self.articles
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        heading = tag == "header" and self.article > 0
        if ((tag in FURNITURE and not heading) or "hidden" in named
                or named.get("role", "").lower() in ROLES
                or (tag not in ("html", "body") and tag not in ARTICLE
                    and any(NAMED.search(named.get(k, "")) for k in ("class", "id")))):
            if tag in INLINE and not self.furniture:
                self.end_block()
            self.furniture = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                _, article, furniture = self.open[at]
                if self.furniture and not furniture:
                    self.end_block()
                self.article, self.furniture = article, furniture
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def read_blocks(html: str) -> list[tuple[str, int, bool]]:
    """A page's text blocks in order."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Equal starts and ends are taken first; in between, the longest increasing chain of
    matching places is found by binary search.
    """
    start, end, shift = 0, len(own), len(other) - len(own)
    while start < min(end, len(other)) and own[start] == other[start]:
        start += 1
    while end > start and end + shift > start and own[end - 1] == other[end - 1 + shift]:
        end -= 1
    places = defaultdict(list)
    for at in range(end + shift - 1, start - 1, -1):
        places[other[at]].append(at)
    tails: list[int] = []
    links: list[tuple[int, object]] = []
    for i in range(start, end):
        for at in places.get(own[i], ()):
            k = bisect_left(tails, at)
            link = (i, links[k - 1] if k else None)
            if k == len(tails):
                tails.append(at)
                links.append(link)
            else:
                tails[k], links[k] = at, link
    found = {*range(start), *range(end, len(own))}
    chain = links[-1] if links else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def site_furniture(own: list[int], sizes: list[int], articles: list[int],
                   neighbours: list[list[int]]) -> list[int]:
    """Places of the lines that a page shares with the first neighbour that is no version of it.

    A line of an article (``articles`` has its number, else 0) is none if any line of the article isn't
    shared. A neighbour that shares nothing has another layout and does not count.
    """
    size = sum(sizes)
    furniture, least = set(), VERSION_SHARE
    for other in neighbours:
        shared = shared_lines(own, other)
        if not shared:
            continue
        share = sum(sizes[i] for i in shared) / max(size, 1)
        if share < least:
            furniture, least = shared, share
        if share < DOUBTFUL_SHARE:
            break
    own_articles = {a for i, a in enumerate(articles) if a and i not in furniture}
    return sorted(i for i in furniture if articles[i] not in own_articles)


def _hashed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _read_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``lines`` that may be its text, ``hashes`` of all its lines, and ``own``, which has the
    place in ``hashes``, the length and the number of the article of each of ``lines``.

    ``copies`` is equal for pages with equal lines, ``versions`` for pages with the same longest line.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    numbers = pa.list_(pa.list_(pa.int32()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, own, hashes, copies, versions = [], [], [], [], []
            for html in batch.column("html"):
                blocks = read_blocks(html.as_py() or "")
                places = [i for i, (_, _, furniture) in enumerate(blocks) if not furniture]
                places = [i for i in places if blocks[i][1]] or places
                texts, articles = [blocks[i][0] for i in places], [blocks[i][1] for i in places]
                lines.append(texts)
                own.append([places, [len(t) for t in texts], articles])
                hashes.append([_hashed(t) for t, *_ in blocks])
                copies.append(_hashed("\n".join([*texts, *map(str, articles)])))
                versions.append(_hashed(max(texts, key=len, default="")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(lines, pa.list_(pa.string())),
                 pa.array(own, numbers), pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(copies, pa.int64()), pa.array(versions, pa.int64())],
                names=["page_id", "url", "lines", "own", "hashes", "copies", "versions"])

    return pages.select("page_id", "url", "html").mapInArrow(
        read, f"page_id {kind}, url string, lines array<string>, own array<array<int>>, "
              "hashes array<bigint>, copies bigint, versions bigint")


def nearest_pages(pages: DataFrame, group: str) -> DataFrame:
    """``host, <group>, place, near_id``: the pages next to each group of a host, the nearer one first.

    ``pages`` has ``page_id, host, path`` and the group. A group stands where its first page does in path
    order; of its two neighbours, the one with the smaller edit distance of paths is nearer. The order is
    cut into ranges; the first and last page of a host in each range find their neighbours through one
    row per host and range.
    """
    page = F.struct("path", "page_id")
    ranged = written(
        pages.where("host is not null").groupBy("host", group).agg(F.min(page).alias("first"))
        .select("host", group, "first.*").repartitionByRange("host", "path", "page_id")
        .withColumn("part", F.spark_partition_id()), "page-order")
    inner = Window.partitionBy("host", "part").orderBy("path", "page_id")
    ends = Window.partitionBy("host").orderBy("part")
    edges = (ranged.groupBy("host", "part").agg(F.min(page).alias("first"), F.max(page).alias("last"))
             .select("host", "part", F.lag("last").over(ends).alias("earlier"),
                     F.lead("first").over(ends).alias("later")))
    near = (ranged.withColumn("before", F.lag(page).over(inner))
            .withColumn("after", F.lead(page).over(inner))
            .join(edges, ["host", "part"])
            .withColumn("before", F.coalesce("before", "earlier"))
            .withColumn("after", F.coalesce("after", "later")))
    closer = (F.levenshtein("path", F.col("before.path"))
              <= F.levenshtein("path", F.col("after.path")))
    before, after = F.col("before.page_id"), F.col("after.page_id")
    return near.select("host", group, F.posexplode(
        F.when(closer, F.array(before, after)).otherwise(F.array(after, before)))
        .alias("place", "near_id")).where("near_id is not null")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page. Pages whose address can't be parsed have no host."""
    read = written(_read_pages(pages), "page-lines")
    placed = read.withColumn("host", F.lower(F.try_parse_url("url", F.lit("HOST")))).withColumn(
        "path", F.coalesce(F.try_parse_url("url", F.lit("PATH")), F.lit("")))
    hashes = read.select(F.col("page_id").alias("near_id"), "hashes").dropDuplicates(["near_id"])
    # Copies have the same lines and neighbours, so each group of them is compared once, without its text.
    own = placed.where("host is not null").select("host", "copies", "own", "hashes").dropDuplicates(["host", "copies"])
    near = placed.where("host is not null").select("host", "copies", "versions").distinct()
    for group in ("copies", "versions"):
        near = near.join(nearest_pages(placed.select("page_id", "host", "path", group), group).groupBy(
            "host", group).agg(F.sort_array(F.collect_list(F.struct("place", "near_id"))).alias(f"near_{group}")),
            ["host", group])
    near = near.select("host", "copies", F.posexplode(F.array_distinct(F.concat(
        "near_copies.near_id", "near_versions.near_id"))).alias("place", "near_id")).join(hashes, "near_id").groupBy(
        "host", "copies").agg(F.sort_array(F.collect_list(F.struct("place", F.col("hashes").alias("lines")))).alias("near"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (places, sizes, articles), lines, others in zip(*(
                    batch.column(c).to_pylist() for c in ("own", "hashes", "near"))):
                found.append(site_furniture(
                    [lines[i] for i in places], sizes, articles, [x["lines"] for x in others]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("copies"), pa.array(found, pa.list_(pa.int32()))],
                names=["host", "copies", "furniture"])

    furniture = written(own.join(near, ["host", "copies"]).mapInArrow(
        compared, "host string, copies bigint, furniture array<int>").where("size(furniture) > 0"), "site-furniture")
    left = F.filter("lines", lambda _, i: ~F.array_contains(F.coalesce("furniture", F.array().cast("array<int>")), i))
    return placed.join(furniture, ["host", "copies"], "left").select(
        "page_id", "url", F.array_join(left, " ").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
