"""Benchmark decontamination: finds documents that hold benchmark passages, reworded ones included.

Latent semantic retrieval proposes candidates, and word order decides:

1. Every text is split into words once. What is kept of a word is its place in the vocabulary of the benchmark;
   all later steps read these places. Passages are weighted by TF-IDF, with frequencies from all documents.
2. A randomised singular value decomposition finds the main directions of the passages and items. Tasks multiply
   their passages with a random matrix; the sums over all documents, one row per word, give the directions.
3. Every document is read in overlapping windows, as long as the items they are compared with. Windows
   whose latent vectors point the way of an item are candidates.
4. An item is found if a longest common subsequence keeps most of its words in order around the window.
   With fewer words in common, all words of the item's answer must stand there as well.

Benchmark items are searched in blocks of ``BLOCK`` items, so that what tasks hold stays small for a
benchmark of any size. Each document is read within one task; nothing is shuffled but sums and hits. The places
take two bytes a word on disk (four from 32,769 words in the vocabulary on), and are deleted after each block.

* Null or empty texts hold no items; null or empty items are never found.
* Items without an ``answer`` column have their last ``ANSWER_WORDS`` words as answer.
* Repeated rows and repeated items give each hit once. Empty tables give no hits.
* ``drop_contaminated`` leaves all columns as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import discard, written
from larder.llm.words import slices, text_bytes, word_hashes

BLOCK = 1000
WORDS_AT_ONCE = 1 << 16
FIT_WINDOW = 64
# So many words of a slice are multiplied as a dense matrix, which is fastest for words that stand in many passages.
DENSE_WORDS = 256
DIMENSIONS = 128
# A smaller vocabulary is not reduced: its few words are directions of their own.
LEAST_REDUCED = 512
OVERSAMPLE = 16
SHORTEST_WINDOW = 8
LEAST_COSINE = 0.6
SURE_SHARE = 0.8
REWORDED_SHARE = 0.6
ANSWER_WORDS = 5


@dataclass
class Items:
    """One block of the benchmark: its words as places in the sorted vocabulary."""
    ids: list
    words: list[np.ndarray]
    answers: list[set[int]]
    vocabulary: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary place of each word, -1 for others."""
        return pc.index_in(pa.array(hashes), pa.array(self.vocabulary)).fill_null(-1).to_numpy()

    @property
    def place_type(self) -> np.dtype:
        """The smallest integers that hold every place."""
        return np.min_scalar_type(-max(len(self.vocabulary), 1))


def read_items(rows: list) -> Items:
    """Items from rows with ``item_id, text`` and perhaps ``answer``."""
    rows = [r for r in rows if (r["text"] or "").strip()]
    hashes, first = word_hashes(pa.array([r["text"].lower() for r in rows], pa.string()))
    answers, first_answer = word_hashes(pa.array(
        [(r["answer"] if "answer" in r else None) for r in rows], pa.string()))
    items = Items([r["item_id"] for r in rows], [], [], np.unique(hashes))
    for i in range(len(rows)):
        own = items.places(hashes[first[i]:first[i + 1]])
        answer = items.places(answers[first_answer[i]:first_answer[i + 1]])
        items.words.append(own)
        items.answers.append(set((answer if len(answer) else own[-ANSWER_WORDS:]).tolist()))
    return items


def placed_words(documents: DataFrame, items: Items) -> DataFrame:
    """``doc_id, places``: the vocabulary places of every document's words, as bytes of ``place_type``."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            hashes, first = word_hashes(batch.column("text"))
            places = known.places(hashes).astype(known.place_type)
            data = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [
                None, pa.py_buffer(first * places.itemsize), pa.py_buffer(places)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), data.cast(pa.binary())], names=["doc_id", "places"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return written(documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(
        placed, f"doc_id {kind}, places binary"), "benchmark-words")


def read_places(batches: Iterator[pa.RecordBatch], kind: np.dtype
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``placed_words``, their places, and the index of each document's first word (one more at the end)."""
    for batch in slices(batches, "places", WORDS_AT_ONCE * kind.itemsize):
        data, offsets = text_bytes(batch.column("places"))
        yield batch, data.view(kind).astype(np.int64), offsets // kind.itemsize


def document_frequencies(words: DataFrame, items: Items) -> np.ndarray:
    """How many documents hold each word of the vocabulary; every document counts."""
    size, kind = len(items.vocabulary), items.place_type

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch, places, first in read_places(batches, kind):
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            pairs = np.unique((row * size + places)[places >= 0])
            total += np.bincount(pairs % size, minlength=size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(total)], names=["word", "n"])

    found = words.select("places").mapInArrow(
        counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size)
    out[found["word"]] = found["n"]
    return out


def add_rows(total: np.ndarray, groups: np.ndarray, table: np.ndarray, rows: np.ndarray) -> None:
    """Adds each of the ``rows`` of ``table`` to the row of ``total`` that ``groups`` names.

    Equal groups stand together. The first rows of all groups are added at once, then the second ones, and so on.
    """
    if not len(groups):
        return
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    turn = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
    order = np.argsort(turn.astype(np.min_scalar_type(turn.max())), kind="stable")
    groups, rows = groups[order], rows[order]
    start = 0
    for end in np.cumsum(np.bincount(turn)).tolist():
        total[groups[start:end]] += table[rows[start:end]]
        start = end


def add_products(total: np.ndarray, passage: np.ndarray, places: np.ndarray,
                 directions: np.ndarray) -> None:
    """Adds C'CD to ``total``: C counts the words (columns) of passages (rows), D are the ``directions``.

    Each word is given by its ``passage``, numbered in order from 0, and its place.
    """
    often = np.argsort(-np.bincount(places, minlength=len(total)), kind="stable")[:DENSE_WORDS]
    column = np.full(len(total), -1)
    column[often] = np.arange(len(often))
    column = column[places]
    dense, shape = column >= 0, (int(passage[-1]) + 1, len(often))
    counts = np.bincount(passage[dense] * shape[1] + column[dense],
                         minlength=shape[0] * shape[1]).reshape(shape).astype(directions.dtype)
    passage, places = passage[~dense], places[~dense]
    projected = counts @ directions[often]
    add_rows(projected, passage, directions, places)
    total[often] += counts.T @ projected
    order = np.argsort(places, kind="stable")
    add_rows(total, places[order], projected, passage[order])


def latent_words(words: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """Main directions of the documents' weighted passages: one row per word of the vocabulary.

    Directions are scaled to equal strength, so that the words that fill every passage do not make all
    passages alike.

    With X the passages and R random, tasks sum X'XR; the singular vectors of X follow from the
    decomposition of that product (the Nystroem form, which needs one pass).
    """
    if len(weights) < LEAST_REDUCED:
        return np.eye(len(weights))
    size, width, kind = len(weights), DIMENSIONS + OVERSAMPLE, items.place_type
    random = np.random.RandomState(11).standard_normal((size, width))
    # Single precision within a slice of text, whose sums are short; sums over slices are doubles.
    shared = words.sparkSession.sparkContext.broadcast(
        (weights, (weights[:, None] * random).astype(np.float32)))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, directions = shared.value
        total = np.zeros((size, width))
        for batch, places, first in read_places(batches, kind):
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            passage = row * (1 << 32) + (np.arange(len(places)) - first[row]) // FIT_WINDOW
            inside = places >= 0
            if not inside.any():
                continue
            places, passage = places[inside], passage[inside]
            add_products(total, np.cumsum(np.r_[False, passage[1:] != passage[:-1]]), places, directions)
        total *= weight[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), *[pa.array(total[:, k]) for k in range(width)]],
            names=["word", *[f"y{k}" for k in range(width)]])

    columns = [f"y{k}" for k in range(width)]
    sums = (words.select("places")
            .mapInArrow(multiplied, "word bigint, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    product = np.zeros((size, width))
    product[sums["word"]] = sums[columns]
    for own in items.words:
        scaled = weights[own][:, None]
        np.add.at(product, own, scaled * (scaled * random[own]).sum(axis=0))
    shift = 1e-8 * max(np.linalg.norm(product), 1.0)
    product += shift * random
    core = random.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > shift
    half = product @ (vectors[:, good] / np.sqrt(values[good]))
    directions, strengths, _ = np.linalg.svd(half, full_matrices=False)
    return directions[:, :DIMENSIONS] / np.maximum(strengths[:DIMENSIONS], 0.01 * strengths[0])


def common_words(item: list[int], region: list[int]) -> int:
    """Length of the longest common subsequence; one bit per word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in region:
        hit = masks.get(word)
        if hit:
            met = state & hit
            state = ((state + met) | (state - met)) & full
    return len(item) - state.bit_count()


class Searcher:
    """Looks for one block of items in the words of documents."""

    def __init__(self, items: Items, latent: np.ndarray):
        self.items = items
        # The last row stands for words outside the vocabulary, whose place is -1.
        self.latent = np.vstack([latent, np.zeros((1, latent.shape[1]))]).astype(np.float32)
        self.counts = [dict(zip(*(x.tolist() for x in np.unique(w, return_counts=True))))
                       for w in items.words]
        self.by_window: dict[int, list[int]] = {}
        for i, words in enumerate(items.words):
            window = max(SHORTEST_WINDOW, 1 << (len(words).bit_length() - 1))
            self.by_window.setdefault(window, []).append(i)
        self.vectors = {w: self._unit(np.array([latent[items.words[i]].sum(axis=0) for i in own])
                                      .astype(np.float32)).T
                        for w, own in self.by_window.items()}

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def _share(self, item: int, region: list[int]) -> float:
        """The share of the item's words that stand in the region in order, or 0 if too small."""
        counts, size = self.counts[item], len(self.items.words[item])
        present = sum(map(counts.__getitem__, counts.keys() & region))
        if present < REWORDED_SHARE * size:
            return 0.0
        share = common_words(self.items.words[item].tolist(), region) / size
        if share >= SURE_SHARE or (share >= REWORDED_SHARE
                                   and self.items.answers[item].issubset(region)):
            return share
        return 0.0

    def hits(self, places: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(row, item, first word, share of the item's words) for each row and item found."""
        if not len(places):
            return
        # Texts are padded to whole stretches of the longest kind, so that stretches add up in pairs.
        longest, stretch = max(self.by_window) // 2, SHORTEST_WINDOW // 2
        length = np.diff(first)
        padded_length = -(-length // longest) * longest
        base = np.cumsum(padded_length) - padded_length
        padded = np.full(int(padded_length.sum()), -1)
        padded[np.repeat(base - first[:-1], length) + np.arange(len(places))] = places
        sums = self.latent[padded[::stretch]]
        for k in range(1, stretch):
            sums += self.latent[padded[k::stretch]]
        for window, own in sorted(self.by_window.items()):
            half = window // 2
            while stretch < half:
                sums, stretch = sums[0::2] + sums[1::2], 2 * stretch
            pairs = sums.copy()
            pairs[:-1] += sums[1:]
            # The last stretch of a text has no next one.
            last = (base + padded_length)[length > 0] // half - 1
            pairs[last] = sums[last]
            norms = np.sqrt(np.einsum("ij,ij->i", pairs, pairs))
            near = pairs @ self.vectors[window] >= LEAST_COSINE * np.maximum(norms, 1e-9)[:, None]
            at, item_at = np.divmod(np.flatnonzero(near), len(own))
            rows = np.searchsorted(base, at * half, side="right") - 1
            begins = first[rows] + at * half - base[rows]
            done = set()
            for r, k, start in zip(rows.tolist(), item_at.tolist(), begins.tolist()):
                item = own[k]
                if (r, item) in done:
                    continue
                size = len(self.items.words[item])
                region = places[max(int(first[r]), start - size):
                                min(int(first[r + 1]), start + window + size)].tolist()
                share = self._share(item, region)
                if share:
                    done.add((r, item))
                    yield r, item, start - int(first[r]), share


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, near_word, share``: items found, where, and how much of their words."""
    spark = documents.sparkSession
    kinds = [documents.schema["doc_id"].dataType.simpleString(),
             benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, near_word bigint, share double"
    columns = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    n_documents = documents.count()
    n_blocks = -(-benchmark.count() // BLOCK)
    found = spark.createDataFrame([], schema)
    for block in range(n_blocks):
        rows = benchmark.select(columns).distinct().where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        items = read_items([r.asDict() for r in rows])
        if not items.ids or not n_documents:
            continue
        words = placed_words(documents, items)
        # Above zero also for words that stand in every document.
        weights = np.log((2 + n_documents) / (1 + document_frequencies(words, items)))
        latent = weights[:, None] * latent_words(words, items, weights)
        shared = spark.sparkContext.broadcast((items, latent))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*shared.value)
            for batch, places, first in read_places(batches, searcher.items.place_type):
                hits = list(searcher.hits(places, first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64())),
                     pa.array([searcher.items.ids[h[1]] for h in hits], item_type),
                     pa.array([h[2] for h in hits], pa.int64()),
                     pa.array([h[3] for h in hits], pa.float64())],
                    names=["doc_id", "item_id", "near_word", "share"])

        item_type = pa.array(items.ids).type
        found = found.unionByName(written(words.mapInArrow(search, schema), "benchmark-hits"))
        discard(words)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min("near_word").alias("near_word"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = written(find_benchmark_items(documents, benchmark).select("doc_id").distinct(),
                    "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
