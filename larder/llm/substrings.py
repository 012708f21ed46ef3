"""Removal of repeated byte strings: text that stands somewhere earlier, wherever it begins.

A byte is removed if it is covered by a string of ``LENGTH`` bytes that also starts earlier, in a document
with a smaller doc_id or further up in the same one. Sorting all suffixes of a corpus would find these
strings. This does the same with a sample, as difference-cover suffix sorting does: positions are
sampled so that two equal strings always share a sampled place, samples get names, and the other
positions are settled by the name of their sample and what stands around it.

1. The sample of a string is the place of its least ``SAMPLE``-byte hash. It depends only on the string's
   bytes, so equal strings have it at equal distance. Neighbouring strings mostly share their sample; such
   a run of strings is one row, with a name for the sample and one for all bytes of the run.
2. Samples whose name is unique belong to no repeated string, and most text ends here.
3. A run that occurs earlier with all its bytes is repeated as a whole.
4. The first runs of each kind that share a sample, but differ around it, are compared string by string.

Names are sorted and counted by Spark with partial sums, so a passage in a third of all documents is no
burden to one task. Positions are bytes of the UTF-8 text; matches never cross documents.

* A null text is empty. Texts shorter than ``LENGTH`` bytes lose nothing.
* Strings are judged on the input, not on what is left of it; overlaps count.
* Rows that repeat a doc_id count as one document and must be equal; each loses the same bytes.
* An empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import discard, written
from larder.llm.words import byte_sums, mix, slices, span_hashes, text_bytes

LENGTH = 100
SAMPLE = 32
PLACE_BITS = 30
# Samples and strings are settled in so many ranges of their names, one after another, so that only one range
# is sorted on disk at a time.
RANGES = 6


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every stretch of ``width`` hashes, the place of the least (the first of equals)."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    return (least & low).astype(np.int64)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one sample: row, first string, number of strings, two names."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    sums = byte_sums(data)
    every = np.arange(len(data) - SAMPLE + 1)
    hashes = span_hashes(sums, every, every + SAMPLE)
    place = _least_places(hashes, LENGTH - SAMPLE + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    inside = np.arange(len(place)) + LENGTH <= offsets[row + 1]
    new = np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])] & inside
    first = np.flatnonzero(new)
    count = np.add.reduceat(inside.astype(np.int64), first) if len(first) else none
    around = span_hashes(sums, first, first + count - 1 + LENGTH)
    around = mix(around + mix((place[first] - first).astype(np.uint64)))
    return (row[first], first - offsets[row[first]], count,
            hashes[place[first]].view(np.int64), around.view(np.int64))


def _sampled(documents: DataFrame) -> DataFrame:
    """``doc_id, start, strings, sample, around``: one row per run of strings."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, start, count, name, around = _runs(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(name), pa.array(around)],
                names=["doc_id", "start", "strings", "sample", "around"])

    return documents.select("doc_id", "text").mapInArrow(
        sample, f"doc_id {kind}, start int, strings int, sample bigint, around bigint")


def _again(row: np.ndarray, start: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether a string also starts earlier in its own text, so that only documents remain to be compared."""
    again = np.zeros(len(name), bool)
    key = mix(name + mix(row.astype(np.uint64)))
    ordered = np.sort(key)
    several = np.flatnonzero(np.isin(key, ordered[1:][ordered[1:] == ordered[:-1]]))
    several = several[np.lexsort((start[several], key[several]))]
    again[several[1:][key[several[1:]] == key[several[:-1]]]] = True
    return again


def _compared(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Strings of the given runs that start earlier in another of them: ``doc_id, start, strings``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            sums, found = byte_sums(data), batch.column("runs")
            first, count = (found.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "strings"))
            row = np.repeat(np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy()), count)
            start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            at = start + offsets[row]
            name = span_hashes(sums, at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)),
                 pa.array(name.view(np.int64)), pa.array(_again(row, start, name))],
                names=["doc_id", "start", "name", "again"])

    wanted = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    found = written(documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        strings, f"doc_id {kind}, start int, name bigint, again boolean"), "compared-strings")
    places = [written(_later(found.where(F.pmod("name", F.lit(RANGES)) == k)), "repeated-places")
              for k in range(RANGES)]
    discard(found)
    return reduce(DataFrame.unionByName, places).withColumn("strings", F.lit(1))


def _later(strings: DataFrame) -> DataFrame:
    """``doc_id, start`` of all strings but the first of each name."""
    first = strings.groupBy("name").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n")
    return strings.join(first, "name").where("again or doc_id > first").select("doc_id", "start")


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that occur earlier with all their bytes, and first runs that differ around a shared sample."""
    often = written(runs.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sample"),
                    "shared-samples")
    kinds = written(runs.join(often, "sample").groupBy("sample", "around").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.first("strings").alias("strings"),
        F.count(F.lit(1)).alias("n")), "kinds-of-runs")
    repeated = kinds.where("n > 1").select("sample", "around", "first")
    whole = runs.join(repeated, ["sample", "around"]).where(
        F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", "strings")
    several = kinds.groupBy("sample").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    differing = kinds.join(several, "sample").select("first.*", "strings")
    settled = written(whole, "repeated-runs"), written(differing, "differing-runs")
    discard(often, kinds)
    return settled


def repeated_strings(documents: DataFrame) -> DataFrame:
    """All strings that also start earlier, as runs ``doc_id, start, strings``."""
    runs = written(_sampled(documents), "runs")
    settled = [_settled(runs.where(F.pmod("sample", F.lit(RANGES)) == k)) for k in range(RANGES)]
    discard(runs)
    whole, differing = (reduce(DataFrame.unionByName, part) for part in zip(*settled))
    return whole.unionByName(_compared(documents, differing))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every document.

    ``kept`` holds the remaining bytes; a removed string may end within a character.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = written(repeated_strings(documents).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings")),
        "repeated-strings")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            out: list[tuple] = []
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]]
                starts = np.array(batch.column("starts")[i].as_py() or [], np.int64)
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + np.array(batch.column("strings")[i].as_py() or [],
                                                    np.int64) - 1 + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = text[~gone].tobytes()
                edges = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((len(text), int(gone.sum()), edges, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*out), types)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        removed, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                 "kept_sha256 string, kept binary")
