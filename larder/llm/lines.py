"""Line deduplication with content-defined chunks of lines.

A text's lines are cut into chunks where a rolling hash over neighbouring line hashes says so. Cuts
therefore follow the content: text inserted before a passage does not move the cuts inside it, and a
passage that occurs in many documents is cut alike in all of them. A chunk of several lines that occurs
more than once anywhere stays only where it occurs first (smallest doc_id, then first in the text).

A repeated passage may begin or end within chunks. So the smallest passages around every line are
compared as well, except those inside chunks that go as a whole. They overlap, and together they cover
each repeated passage from its first line to its last.

Candidates are found by the hashes of passages; the texts of candidates are then grouped by their
bytes, so that two different passages with equal hashes are both kept. Counts are summed before
rows are shuffled, so a passage in a third of all documents is no burden to one task.

* A null or empty text has no passages and stays as it is.
* A passage has at least ``MIN_LINES`` lines, empty ones included, and ``MIN_WORDS`` words; a line of more
  than ``LONE_WORDS`` words is a passage by itself. Anything smaller is never removed.
* Rows that repeat a doc_id are taken for one document; each loses the same lines.
* An empty table gives an empty one. All columns but ``text`` stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import free_name
from larder.llm.storage import written

WINDOW = 2
DIVISOR = 3
MIN_LINES = 2
MIN_WORDS = 10
LONE_WORDS = 50
MASK = 2**64 - 1


def chunk_bounds(lines: list[str]) -> list[tuple[int, int]]:
    """Where the chunks of a text start and end, in lines."""
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    bounds, start = [], 0
    for i in range(len(lines)):
        rolling = 0
        for h in hashes[max(0, i - WINDOW + 1):i + 1]:
            rolling = (rolling * 0x9E3779B97F4A7C15 + h) & MASK
        if i + 1 - start >= MIN_LINES and (rolling >> 32) % DIVISOR == 0:
            bounds.append((start, i + 1))
            start = i + 1
    if start < len(lines):
        bounds.append((start, len(lines)))
    return bounds


def passage_bounds(lines: list[str]) -> tuple[list[tuple[int, int]], set[tuple[int, int]]]:
    """The chunks that are passages, and the smallest passages from each line on and up to each line."""
    words = [0, *accumulate(len(line.split()) for line in lines)]

    def enough(start: int, end: int) -> bool:
        n = words[end] - words[start]
        return n > LONE_WORDS or (end - start >= MIN_LINES and n >= MIN_WORDS)

    smallest, end = set(), 0
    for start in range(len(lines)):
        while end < len(lines) and not enough(start, end):
            end += 1
        if not enough(start, end):
            break
        smallest.add((start, end))
    start = 0
    for end in range(1, len(lines) + 1):
        while enough(start + 1, end):
            start += 1
        if enough(start, end):
            smallest.add((start, end))
    return [c for c in chunk_bounds(lines) if enough(*c)], smallest


def _passages(documents: DataFrame) -> DataFrame:
    """``doc_id, first_line, n_lines, hash, chunk`` of every chunk and smallest passage.

    ``chunk`` is the first line of the chunk that a smallest passage lies in, -1 if it crosses a cut,
    and null for chunks.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, first, count, digest, inside = [], [], [], [], []
            for i, value in enumerate(batch.column("text")):
                lines = (value.as_py() or "").split("\n")
                chunks, smallest = passage_bounds(lines)
                around = {line: c for c in chunks for line in range(*c)}
                for start, end in smallest:
                    chunk = around.get(start, (-1, -1))
                    inside.append(chunk[0] if end <= chunk[1] else -1)
                inside += [None] * len(chunks)
                for start, end in [*smallest, *chunks]:
                    row.append(i)
                    first.append(start)
                    count.append(end - start)
                    digest.append(xxhash.xxh3_64_intdigest("\n".join(lines[start:end])) - 2**63)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(first, pa.int32()),
                 pa.array(count, pa.int32()), pa.array(digest, pa.int64()), pa.array(inside, pa.int32())],
                names=["doc_id", "first_line", "n_lines", "hash", "chunk"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, first_line int, n_lines int, hash bigint, chunk int")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _repeated(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Those of the passages that stand elsewhere first: ``doc_id, first_line, n_lines``."""
    often = passages.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    suspects = passages.join(often, "hash").groupBy("doc_id").agg(
        F.collect_list(F.struct("first_line", "n_lines", "hash")).alias("suspects"))
    texts = written(
        documents.select("doc_id", _lines(F.col("text")).alias("lines")).join(suspects, "doc_id")
        .select("doc_id", "lines", F.explode("suspects").alias("passage"))
        .select("doc_id", "passage.*",
                F.array_join(F.slice("lines", F.col("passage.first_line") + 1, F.col("passage.n_lines")),
                             "\n").alias("passage_text")).distinct(), "suspect-passages")
    kept = texts.groupBy("hash", "passage_text").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first_line")).alias("kept")
    ).where("n > 1").drop("n")
    return texts.join(kept, ["hash", "passage_text"]).where(
        F.struct("doc_id", "first_line") != F.col("kept")).select("doc_id", "first_line", "n_lines")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """The passages to remove: ``doc_id, first_line, n_lines``. They may overlap."""
    passages = written(_passages(documents).distinct(), "line-passages")
    chunks = written(_repeated(documents, passages.where("chunk is null").drop("chunk")),
                     "repeated-chunks")
    # What lies inside a removed chunk also stands where that chunk is kept.
    rest = passages.where("chunk is not null").join(
        chunks.select("doc_id", F.col("first_line").alias("chunk")), ["doc_id", "chunk"], "left_anti")
    return chunks.unionByName(_repeated(documents, rest.drop("chunk")))


def _removed_by_document(documents: DataFrame) -> DataFrame:
    """``doc_id, removed``: passages that overlap or touch are joined."""
    by_line = Window.partitionBy("doc_id").orderBy("first_line", "n_lines")
    end = F.col("first_line") + F.col("n_lines")
    reach = F.max(end).over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    joined = (
        repeated_passages(documents).withColumn("reach", reach)
        .withColumn("stretch", F.count(F.when(
            F.col("reach").isNull() | (F.col("first_line") > F.col("reach")), 1)).over(
                by_line.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "stretch").agg(F.min("first_line").alias("first_line"), F.max(end).alias("end")))
    return joined.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "first_line", (F.col("end") - F.col("first_line")).alias("n_lines")))).alias("removed"))


def line_report(documents: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_removed, removed``: how many lines each document has and loses.

    ``removed`` lists the removed passages as (first_line, n_lines), lines counted from 0.
    """
    lengths = documents.select(
        "doc_id", F.when(F.length("text") > 0, F.size(_lines(F.col("text")))).otherwise(0)
        .cast("bigint").alias("n_lines"))
    found = lengths.join(written(_removed_by_document(documents), "removed-lines"), "doc_id", "left")
    zero = F.lit(0).cast("bigint")
    return found.select(
        "doc_id", "n_lines",
        F.coalesce(F.aggregate("removed", zero, lambda a, x: a + x["n_lines"]), zero)
        .alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<struct<first_line:int,n_lines:int>>"))
        .alias("removed"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages, except those of which nothing is left."""
    removed = free_name(documents.columns, "removed")
    spans = written(_removed_by_document(documents), "removed-lines").withColumnRenamed(
        "removed", removed)
    joined = documents.join(spans, "doc_id", "left")
    # Each removed passage ends a stretch of kept lines that began after the one before it.
    end_of_text = F.struct(F.size(_lines(F.col("text"))).alias("first_line"), F.lit(0).alias("n_lines"))
    stops = F.concat(F.col(removed), F.array(end_of_text))

    def stretches(lines: Column, cuts: Column) -> Column:
        def stretch(cut: Column, at: Column) -> Column:
            before = F.get(cuts, at - 1)
            start = F.coalesce(before["first_line"] + before["n_lines"], F.lit(0))
            return F.slice(lines, start + 1, cut["first_line"] - start)
        return F.array_join(F.flatten(F.transform(cuts, stretch)), "\n")

    inner = F.transform(F.array(F.struct(_lines(F.col("text")).alias("lines"), stops.alias("cuts"))),
                        lambda x: stretches(x["lines"], x["cuts"]))[0]
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(inner)
    result = joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in documents.columns],
                           removed)
    return result.where(F.col(removed).isNull() | F.col("text").rlike(r"\S")).drop(removed)
