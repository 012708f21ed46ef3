"""Near-duplicate documents: an exact join under the Jaccard distance of word shingles.

Documents are sets of five-word shingles, and one minus their Jaccard similarity is a metric. The join
finds all pairs within distance 0.2 without comparing all pairs:

1. Documents with the same set as an earlier one are linked to it and take no further part.
2. Sets are cut into parts by ranges of hashes. Two sets within the radius differ in so few shingles that
   some parts are equal, and these equal parts are the pivots: a document lies in the region of each. By
   the triangle inequality it is enough to repeat it in the regions of its rarest parts, one more than the
   difference from a partner can touch. Sets near a power of two in size are cut in two ways, so that they
   meet larger and smaller partners.
3. In each region one document is the centre, and all others are compared with it. Those within the
   radius are linked to it.
4. Regions whose documents are not all connected are joined again, with another centre, and in what
   remains, documents of one region that are not connected meet each other.

Pairs must pass bounds first: sizes, then the bins in which only one set has an odd number of shingles, then
a histogram. None can exceed the difference of the sets. Whole sets are compared for the pairs that remain,
so the result is exact.

* Null or empty texts, and texts of white space, have no shingles and link with nothing.
* Texts of fewer than five words are linked by their whole word sequence.
* Rows that repeat a doc_id are one document, linked by any of its texts.
* An empty table gives an empty one. ``keep_one`` leaves all columns as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.skew import mark_rows
from larder.llm.storage import discard, written
from larder.llm.words import mix, shingle_sets, slices

SHINGLE = 5
# Similarity of 80 in 100, as parts: sets are linked if 9 * difference <= size + size.
PERCENT = 80
BINS = 128
# Columns of 64 bits each: whether a set has an odd number of shingles in each of 512 bins.
ODD = [f"odd{k}" for k in range(8)]
# Names of parts are settled in so many ranges, one after another: only one range's rows are on disk at a time.
RANGES = [f"parts{k}" for k in range(4)]
# Times that every region tries another centre against what is not connected yet.
FURTHER_CENTRES = 1


def _parts(level: int) -> int:
    """Into how many parts the sets of 2**level shingles and more are cut.

    Long sets get three shingles to a part at most, so that full parts outnumber any difference
    within the radius. Short sets vary more and get smaller parts.
    """
    if level < 3:
        return 1 << 16
    return 2 << level if level < 6 else (2 << level) // 3


def _level_parts(shingles: np.ndarray, level: int, difference: int) -> np.ndarray:
    """Names of the parts that hold shingles; where these are few, negative ones of empty parts too."""
    parts = np.uint64(_parts(level))
    part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    names = (mix(np.add.reduceat(shingles, starts) + np.uint64(level)) >> np.uint64(1)).view(np.int64)
    if len(names) > difference:
        return names
    empty = np.setdiff1d(np.arange(int(parts), dtype=np.int64), part.astype(np.int64))
    return np.concatenate([names, -1 - level - 64 * empty])


def set_parts(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Ways to cut a sorted set into parts, one for partners of its own level, one for smaller ones.

    Each is the largest possible difference from a partner, and the names of the parts. A partner
    has all parts in common but those that the difference touches.
    """
    size = len(shingles)
    if not size:
        return []
    level = size.bit_length() - 1
    largest_below = (1 << level) - 1
    ways = [(level, (size + size * 100 // PERCENT) // 9)]
    if 100 * largest_below >= PERCENT * size:
        ways.append((level - 1, (size + largest_below) // 9))
    return [(most, _level_parts(shingles, at, most)) for at, most in ways]


def _described(documents: DataFrame) -> DataFrame:
    """Per document: set size, two hashes of the set, its histogram, and its parts by range of names.

    ``most``, ``full`` and the ranges have an entry for every way to cut the set.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, marks, bins, ways, odd = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), SHINGLE):
                sizes.append(len(s))
                marks.append(f"{int(s.sum()):016x}{int(np.bitwise_xor.reduce(s)):016x}"
                             if len(s) else None)
                histogram = np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=BINS)
                bins.append(np.minimum(histogram, 255).astype(np.uint8).tobytes())
                odd.append(np.packbits(np.bincount((s & np.uint64(511)).astype(np.int64),
                                                   minlength=512) & 1).view(np.int64))
                ways.append(set_parts(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.string()),
                 pa.array(bins, pa.binary()), *(pa.array(column) for column in np.stack(odd, axis=1)),
                 pa.array([[most for most, _ in w] for w in ways], pa.list_(pa.int64())),
                 pa.array([[int((parts >= 0).sum()) for _, parts in w] for w in ways], pa.list_(pa.int64())),
                 *(pa.array([[parts[parts % len(RANGES) == k] for _, parts in w] for w in ways],
                            pa.list_(pa.list_(pa.int64()))) for k in range(len(RANGES)))],
                names=["doc_id", "n_shingles", "mark", "bins", *ODD, "most", "full", *RANGES])

    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles bigint, mark string, bins binary, "
                  + ", ".join(f"{name} bigint" for name in ODD) + ", most array<bigint>, full array<bigint>, "
                  + ", ".join(f"{name} array<array<bigint>>" for name in RANGES)).withColumn(
        "row", F.monotonically_increasing_id())


def _copies(described: DataFrame) -> DataFrame:
    """``row, doc_id, first``: documents whose set an earlier document has as well."""
    marks = described.select("row", "doc_id", "mark")
    shared = marks.groupBy("mark").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return marks.join(shared.drop("last"), "mark").where("doc_id != first").select("row", "doc_id", "first")


def _met_parts(firsts: DataFrame, name: str) -> DataFrame:
    """``way, pivot, often``: the parts of one range that several sets have, with their number."""
    ways = firsts.select("row", F.posexplode(name).alias("at", "parts"))
    shared = written(ways.select(F.explode("parts").alias("pivot")).groupBy("pivot").agg(
        F.count(F.lit(1)).alias("often")).where("often > 1"), "shared-parts")
    met = written(ways.select((F.col("row") * 2 + F.col("at")).alias("way"), F.explode("parts").alias("pivot"))
                  .join(shared, "pivot"), "met-parts")
    discard(shared)
    return met


def _regions(firsts: DataFrame) -> DataFrame:
    """``pivot, doc, n, centre``: who meets whom, in regions of two documents or more.

    The rarest parts of a set are its pivots: one more than the difference from a partner can touch.
    Parts that no other set has count among them, but nobody is met there.
    """
    met = [_met_parts(firsts, name) for name in RANGES]
    # Parts are many, so they carry only the number of their way; what else is known of it is added at the end.
    ways = firsts.select(
        "row", F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "full", F.posexplode("most").alias("at", "most")
    ).select((F.col("row") * 2 + F.col("at")).alias("way"), "doc", "n", "most", F.expr("full[at]").alias("full"))
    rarest = Window.partitionBy("way").orderBy(F.expr("pivot < 0"), "often", "pivot")
    placed = reduce(DataFrame.unionByName, met).select(
        "way", "pivot", F.row_number().over(rarest).alias("place"),
        F.count_if(F.col("pivot") >= 0).over(Window.partitionBy("way")).alias("shared"))
    members = written(placed.join(ways, "way").where("place + full - shared <= most + 1").select("pivot", "doc", "n"),
                      "pivots")
    discard(*met)
    centres = members.groupBy("pivot").agg(
        F.min("doc").alias("centre"), F.max("doc").alias("last")).where("centre < last")
    regions = written(members.join(centres.drop("last"), "pivot"), "region-members")
    discard(members)
    return regions


def _close_pairs(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Adds ``same`` to the pairs ``u, v`` whose sizes and histograms allow a link."""
    facts = described.select("doc_id", "n_shingles", "mark", "bins")
    sides = [facts.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                          F.col("mark").alias(f"mark_{x}"), F.col("bins").alias(f"bins_{x}"))
             for x in ("u", "v")]
    kind = described.schema["doc_id"].dataType.simpleString()

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                           .reshape(-1, BINS).astype(np.int16) for c in ("bins_u", "bins_v"))
            least = np.abs(left - right).sum(axis=1)
            sizes = batch.column("n_u").to_numpy() + batch.column("n_v").to_numpy()
            yield batch.select(["u", "v", "same"]).filter(pa.array(9 * least <= sizes))

    return (pairs.join(sides[0], "u").join(sides[1], "v")
            .where(f"100 * least(n_u, n_v) >= {PERCENT} * greatest(n_u, n_v)")
            .select("u", "v", (F.col("mark_u") == F.col("mark_v")).alias("same"),
                    "n_u", "n_v", "bins_u", "bins_v")
            .mapInArrow(bounded, f"u {kind}, v {kind}, same boolean"))


def _links(pairs: DataFrame, described: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``u, v`` whose sets are similar enough."""
    close = written(_close_pairs(pairs, described), "close-pairs")
    differing = close.where("not same")
    kind = described.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), SHINGLE)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_u"), batch.column("set_v")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([left, right]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= PERCENT * (len(both) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    needed = differing.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    table = written(documents.select("doc_id", "text").join(needed, "doc_id").mapInArrow(
        sets, f"doc_id {kind}, shingles binary"), "shingle-sets")
    compared = (
        differing.join(table.select(F.col("doc_id").alias("u"), F.col("shingles").alias("set_u")), "u")
        .join(table.select(F.col("doc_id").alias("v"), F.col("shingles").alias("set_v")), "v")
        .select("u", "v", "set_u", "set_v").mapInArrow(similar, f"u {kind}, v {kind}"))
    links = written(close.where("same").select("u", "v").unionByName(compared), "links")
    discard(close, table)
    return links


def _unconnected(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the regions that hold several components, with the ``component`` of each."""
    labelled = members.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    several = labelled.groupBy("pivot").agg(
        F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return written(labelled.join(several.select("pivot"), "pivot"), "open-regions")


def _pairs(members: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``u, v`` of one region and different components that may be within the radius.

    Bins in which only one of two sets has an odd number of shingles are at most as many as the
    shingles in which the sets differ.
    """
    right = others.select("pivot", *(F.col(c).alias(f"other_{c}") for c in ["doc", "n", "component", *ODD]))
    unlike = " + ".join(f"bit_count({name} ^ other_{name})" for name in ODD)
    return members.join(right, "pivot").where(
        f"component != other_component and 9 * ({unlike}) <= n + other_n and "
        f"100 * least(n, other_n) >= {PERCENT} * greatest(n, other_n)").select(
        F.greatest("doc", "other_doc").alias("u"), F.least("doc", "other_doc").alias("v")).distinct()


def _connect(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links."""
    if links.isEmpty():
        return found
    known = found.select(F.col("node").alias("u"), F.col("component").alias("v"))
    return connected_components(known.unionByName(links))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least doc_id that links lead to, itself included."""
    described = written(_described(documents), "set-parts")
    copies = written(_copies(described), "copies")
    firsts = mark_rows(described, copies, "copied").where("not copied").drop("copied")
    members = _regions(firsts)
    known = written(firsts.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), *ODD), "first-facts")
    facts = written(described.select("doc_id", "n_shingles", "mark", "bins"), "shingle-facts")
    discard(described)

    centred = members.select(F.col("doc").alias("u"), F.col("centre").alias("v")).where(
        "u != v").distinct()
    found = connected_components(_links(centred, facts, documents).unionByName(
        copies.select(F.col("doc_id").alias("u"), F.col("first").alias("v"))))
    regions, members = members, written(members.drop("centre").join(known, ["doc", "n"]), "members")
    discard(regions, known, copies)
    for seed in range(FURTHER_CENTRES):
        open_members = _unconnected(members, found)
        centres = open_members.groupBy("pivot").agg(
            F.min_by(F.struct("doc", "n", "component", *ODD), F.xxhash64(F.lit(seed), "pivot", "doc")).alias("c")
        ).select("pivot", "c.*")
        found = _connect(found, _links(_pairs(open_members, centres), facts, documents))
        discard(open_members)
    open_members = _unconnected(members, found)
    found = _connect(found, _links(_pairs(open_members, open_members), facts, documents))
    groups = written(facts.select("doc_id", "n_shingles").join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "near-duplicates")
    discard(open_members, members, facts)
    return groups


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents that come first in their group of near-duplicates, columns unchanged."""
    later = near_duplicates(documents).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)
