"""How two tokenizers cut the same texts: groups, links between tokens, and counts of linked pairs.

A text, with a space before it, is encoded by both tokenizers. Places where tokens of both end cut it into
groups, and tokens whose bytes overlap are linked. How common a pair of tokens is, is counted with an
inverted index:

1. Documents are numbered within blocks. For every pair, each block has a compressed bitmap of the
   documents that link it: a list of 16-bit places, or plain bits where that is shorter. Documents that
   link a pair several times also stand in further planes, which hold the binary digits of the
   additional links.
2. Bitmaps of different blocks never overlap, so the bits of their union are the sum of their bits. That
   is the number of documents of the pair.
3. The counts travel back along the same bitmaps, and every block adds up the scores of its documents.

No token spans a place where white space follows another character, so each such piece of text is encoded
and aligned once per block, however often it occurs. Many new pieces are encoded and aligned together.

* Null and empty texts have no tokens. Neither have texts that a tokenizer doesn't give back byte for byte.
* Each row is a document of its own, also where ids repeat or are null.
* Strings of special tokens are plain text. Other columns are not read; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.skew import join_facts
from larder.llm.storage import written
from larder.llm.words import slices

# A block ends at so many documents, which 16 bits can number, or pieces of text.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_PIECES = 400_000
# Different pieces that a task remembers from block to block.
MAX_PIECES = 120_000
# New pieces that are encoded as one text.
JOINED = 100
BATCH_ROWS = 50_000
# Bits of a token id within a pair.
ID_BITS = 22
PIECE_SPACE = "▁"
FACTS = ("n_a", "n_b", "n_groups", "n_links")


class Encoder(NamedTuple):
    """``encode`` gives token ids of pieces of text; ``token_bytes`` the bytes of every id.

    A token always ends before one of the characters ``cuts`` that follows something else than white space.
    """
    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]
    cuts: str


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Visible Latin-1 characters stand for themselves, the other bytes for 256, 257 and so on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def _cuts(token_bytes: list[bytes]) -> str:
    """White space that no token has after another character."""
    tokens = [t.decode(errors="replace") for t in token_bytes]
    return "".join(c for c in " \n\t\r" if not any(re.search(r"\S" + c, t) for t in tokens))


def _byte_level(path: str) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    table = byte_characters()
    size = max(tokenizer.get_vocab().values()) + 1
    names = [tokenizer.id_to_token(i) or "" for i in range(size)]
    token_bytes = [bytes(table[c] for c in name) if all(c in table for c in name) else name.encode()
                   for name in names]
    return Encoder(
        lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)],
        token_bytes, _cuts(token_bytes))


def _sentence_pieces(path: str) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    space = model.piece_to_id(PIECE_SPACE)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]

    def encode(piece: str) -> list[int]:
        # The model puts a space before what it reads.
        if piece == " ":
            return [space]
        return model.encode(piece[1:]) if piece[0] == " " else model.encode(piece)[1:]

    token_bytes = [bytes([int(name[1:-1], 16)]) if model.is_byte(i)
                   else name.replace(PIECE_SPACE, " ").encode() for i, name in enumerate(names)]
    # Other white space than a space must be a token by itself, for ``encode`` to drop the added space.
    alone = [c for c in "\n\t\r" if not any(c.encode() in t for t in token_bytes if len(t) > 1)]
    return Encoder(lambda pieces: [encode(piece) for piece in pieces], token_bytes,
                   "".join(c for c in _cuts(token_bytes) if c in [" ", *alone]))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """``.json``: a byte-level tokenizer; ``.model``: sentence pieces that leave texts unchanged."""
    return _sentence_pieces(path) if path.endswith(".model") else _byte_level(path)


def shared_cuts(*encoders: Encoder) -> str:
    """The ``cuts`` that all encoders have; none if a space is not among them."""
    cuts = "".join(c for c in encoders[0].cuts if all(c in e.cuts for e in encoders))
    return cuts if " " in cuts else ""


def piece_pattern(*encoders: Encoder) -> re.Pattern:
    """Cuts a text that starts with a space where tokens of all encoders end."""
    cuts = shared_cuts(*encoders)
    if not cuts:
        return re.compile(r"(?s).+")
    return re.compile(rf"[{cuts}]\s*\S*(?:[^\S{cuts}]\s*\S*)*")


class Aligned(NamedTuple):
    """Of every piece its groups as text, each with a semicolon, and ``FACTS``; and all linked pairs in order."""
    groups: list[bytes]
    facts: np.ndarray
    pairs: np.ndarray


@lru_cache(maxsize=1)
def _written_ids(size: int) -> pa.Array:
    """Every token id in decimals, followed by a comma, a bar and a semicolon in turn."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in ",|;"])


def aligned(a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray,
            pieces: np.ndarray) -> Aligned:
    """Aligns two encodings of the same bytes; ``pieces`` are the lengths of the pieces that these consist of."""
    ends_a, ends_b, ends = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b]), np.cumsum(pieces)
    # Between two neighbouring ends of tokens lies the overlap of one token of each side.
    overlaps = np.union1d(ends_a, ends_b)
    pairs = a[np.searchsorted(ends_a, overlaps)] << ID_BITS | b[np.searchsorted(ends_b, overlaps)]
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    until_a, until_b = np.searchsorted(ends_a, cuts, side="right"), np.searchsorted(ends_b, cuts, side="right")

    # A group's tokens of the first side stand before those of the second.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.r_[0, until_b][np.searchsorted(cuts, ends_a)]] = 3 * a
    order[np.arange(len(b)) + until_a[np.searchsorted(cuts, ends_b)]] = 3 * b
    order[until_a + np.r_[0, until_b[:-1]] - 1] += 1
    order[until_a + until_b - 1] += 2
    text = _written_ids(max(len(lengths_a), len(lengths_b))).take(pa.array(order))
    raw, offsets = text.buffers()[2].to_pybytes(), np.frombuffer(text.buffers()[1], np.int32)

    counts = np.stack([np.searchsorted(x, ends, side="right") for x in (ends_a, ends_b, cuts, overlaps)], axis=1)
    at = np.r_[0, offsets[counts[:, 0] + counts[:, 1]]].tolist()
    return Aligned([raw[start:end] for start, end in zip(at, at[1:])],
                   np.diff(counts, axis=0, prepend=0), pairs)


class Pieces:
    """Pieces of text seen so far, each with its groups, its linked pairs and its counts."""

    def __init__(self, first: Encoder, second: Encoder):
        self.encoders = first, second
        self.lengths = [np.array([len(t) for t in e.token_bytes], np.int64) for e in self.encoders]
        self.joined = JOINED if shared_cuts(first, second) else 1
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[bytes | None] = []
        self.pairs: list[np.ndarray] = [np.zeros(0, np.int64)]
        self.facts: list[np.ndarray] = [np.zeros((0, len(FACTS)), np.int64)]

    def add(self, pieces: list[str]) -> None:
        """Encodes the pieces that are new; one that an encoder doesn't give back gets no groups."""
        new = [p for p in dict.fromkeys(pieces) if p not in self.index]
        # White space at the end would meet that of the next piece.
        inner, last = [p for p in new if not p[-1].isspace()], [p for p in new if p[-1].isspace()]
        self._add([*(inner[k:k + self.joined] for k in range(0, len(inner), self.joined)), *([p] for p in last)])

    def _add(self, rows: list[list[str]]) -> None:
        """Adds rows of pieces, each encoded as one text; where that fails, piece by piece."""
        texts = ["".join(row) for row in rows]
        read, alone, ids = [], [], ([], [])
        for row, text, *sides in zip(rows, texts, *(e.encode(texts) for e in self.encoders)):
            raw = text.encode()
            if all(b"".join(map(e.token_bytes.__getitem__, side)) == raw for e, side in zip(self.encoders, sides)):
                read += row
                for known, side in zip(ids, sides):
                    known += side
            elif len(row) > 1:
                alone += [[piece] for piece in row]
            else:
                self._keep(row, Aligned([None], np.zeros((1, len(FACTS)), np.int64), self.pairs[0]))
        if read:
            self._keep(read, aligned(*(np.array(side, np.int64) for side in ids), *self.lengths,
                                     np.array([len(piece.encode()) for piece in read])))
        if alone:
            self._add(alone)

    def _keep(self, pieces: list[str], found: Aligned) -> None:
        self.index.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
        self.groups += found.groups
        self.facts.append(found.facts)
        self.pairs.append(found.pairs)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def postings(documents: list[np.ndarray], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pair, place, links``: how often each document of a block links each pair, sorted."""
    place = np.repeat(np.arange(len(documents), dtype=np.int64), [len(d) for d in documents])
    held, times = np.unique(place << 40 | np.concatenate([np.zeros(0, np.int64), *documents]),
                            return_counts=True)
    place, piece = held >> 40, held & ((1 << 40) - 1)
    lengths = np.concatenate(pieces.facts)[:, FACTS.index("n_links")]
    pairs = np.concatenate(pieces.pairs)
    of_piece = lengths[piece]
    at = _ranges((np.cumsum(lengths) - lengths)[piece], of_piece)
    keys = pairs[at] << 16 | np.repeat(place, of_piece)
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], np.repeat(times, of_piece)[order]
    if not len(keys):
        return keys, keys, keys
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    keys = keys[starts]
    return keys >> 16, keys & 0xFFFF, np.add.reduceat(times, starts)


def bitmaps(pair: np.ndarray, place: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, pa.Array, bool]]:
    """``pairs, bits, packed``: a bitmap per pair, once as lists of places and once as plain bits."""
    starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    lengths = np.diff(np.r_[starts, len(pair)])
    dense = lengths * 16 > size
    listed = place[np.repeat(~dense, lengths)].astype("<u2")
    ends = np.r_[0, np.cumsum(lengths[~dense] * 2)].astype(np.int32)
    yield pair[starts[~dense]], pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(listed)]), False
    rows = []
    for start, length in zip(starts[dense], lengths[dense]):
        bits = np.zeros(size, bool)
        bits[place[start:start + length]] = True
        rows.append(np.packbits(bits, bitorder="little").tobytes())
    yield pair[starts[dense]], pa.array(rows, pa.binary()), True


def _block(number: int, ids: list, documents: list, hashes: list[str], pieces: Pieces,
           schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A block's rows: one per document with its counts, and one per bitmap."""
    def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(size, number))
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type)
             for f in schema], schema=schema)

    facts = np.concatenate(pieces.facts)
    sums = np.array([facts[d].sum(axis=0) for d in documents])
    yield batch(len(ids), doc_id=pa.array(ids, schema.field("doc_id").type),
                place=pa.array(np.arange(len(ids))), groups_sha256=pa.array(hashes),
                **{name: pa.array(sums[:, k]) for k, name in enumerate(FACTS)})
    pair, place, links = postings(documents, pieces)
    more = links - 1
    planes = [more >= 0, *((more >> k) & 1 == 1
                           for k in range(int(more.max(initial=0)).bit_length()))]
    for plane, held in enumerate(planes):
        if not held.any():
            continue
        for pairs, bits, packed in bitmaps(pair[held], place[held], len(ids)):
            for start in range(0, len(pairs), BATCH_ROWS):
                part = slice(start, start + BATCH_ROWS)
                size = len(pairs[part])
                yield batch(size, pair=pa.array(pairs[part]), bits=bits[part],
                            plane=pa.array(np.full(size, plane)),
                            packed=pa.array(np.full(size, packed)))


def _index(documents: DataFrame, first: str, second: str) -> DataFrame:
    """The written index: a row per document, and a row per pair, plane and block."""
    context = documents.sparkSession.sparkContext
    for path in (first, second):
        context.addFile(path)
    names = [os.path.basename(path) for path in (first, second)]
    kind = documents.schema["doc_id"].dataType
    columns = (f"block bigint, place int, doc_id {kind.simpleString()}, "
               + ", ".join(f"{name} bigint" for name in FACTS)
               + ", groups_sha256 string, pair bigint, plane int, packed boolean, bits binary")
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoders = [load_encoder(SparkFiles.get(name)) for name in names]
        pieces, cut = Pieces(*encoders), piece_pattern(*encoders)
        number = TaskContext.get().partitionId() << 32
        ids, held, hashes, size = [], [], [], 0
        for batch in slices(batches, "text"):
            if ids and (size >= BLOCK_PIECES or len(ids) + batch.num_rows > BLOCK_DOCUMENTS):
                yield from _block(number, ids, held, hashes, pieces, schema)
                number, ids, held, hashes, size = number + 1, [], [], [], 0
                if len(pieces.index) > MAX_PIECES:
                    pieces.clear()
            texts = [cut.findall(" " + t) if t else [] for t in batch.column("text").to_pylist()]
            pieces.add([piece for text in texts for piece in text])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                at = list(map(pieces.index.__getitem__, text))
                groups = list(map(pieces.groups.__getitem__, at))
                if None in groups:
                    at, groups = [], []
                ids.append(doc_id)
                held.append(np.array(at, np.int64))
                hashes.append(hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if groups else "")
                size += len(at)
        if ids:
            yield from _block(number, ids, held, hashes, pieces, schema)

    return written(documents.select("doc_id", "text").mapInArrow(indexed, columns), "pair-bitmaps")


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair, documents, best, often``: documents that link a pair, whether no pair of its first token has
    more, and in how many rows of the index the pair stands."""
    held = F.when(F.col("packed"), F.bitmap_count("bits")).otherwise(F.octet_length("bits") / 2)
    counts = index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, held.cast("bigint"))).alias("documents"),
        F.count(F.lit(1)).alias("often"))
    # A token has at most as many pairs as the other vocabulary has tokens.
    of_token = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_token))


def _scores(rows: pa.Table) -> pa.Table:
    """Adds up, for every document of one block, the scores of the pairs that its bitmaps hold."""
    total, best = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    plane = rows.column("plane").to_numpy()
    weight = np.where(plane > 0, 1 << np.maximum(plane.astype(np.int64) - 1, 0), 1)
    scores = weight * rows.column("documents").to_numpy()
    bests = weight * rows.column("best").to_numpy(zero_copy_only=False)
    packed = rows.column("packed").to_numpy(zero_copy_only=False)
    bits = rows.column("bits").to_pylist()
    listed = np.flatnonzero(~packed)
    places = np.frombuffer(b"".join(bits[k] for k in listed), "<u2")
    lengths = np.array([len(bits[k]) // 2 for k in listed], np.int64)
    np.add.at(total, places, np.repeat(scores[listed], lengths))
    np.add.at(best, places, np.repeat(bests[listed], lengths))
    for k in np.flatnonzero(packed):
        held = np.flatnonzero(np.unpackbits(np.frombuffer(bits[k], np.uint8), bitorder="little"))
        total[held] += scores[k]
        best[held] += bests[k]
    held = np.flatnonzero(total)
    return pa.table({"block": np.full(len(held), rows.column("block")[0].as_py()),
                     "place": held.astype(np.int32), "n_best": best[held], "count_sum": total[held]})


def align_tokenizers(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how common the linked pairs are.

    ``n_best`` counts the links whose pair is in as many documents as any pair of its first token, and
    ``count_sum`` adds up the documents of the pairs over all links. ``first`` and ``second`` are files on
    the machine that runs this; Spark hands them to the executors.
    """
    index = _index(documents, first, second)
    counts = written(pair_counts(index), "pair-counts")
    bits = index.where("pair is not null").select("pair", "block", "plane", "packed", "bits")
    scores = join_facts(bits, counts, "pair", "often").select(
        "block", "plane", "packed", "bits", "documents", "best").groupBy("block").applyInArrow(
        _scores, "block bigint, place int, n_best bigint, count_sum bigint")
    return index.where("pair is null").join(scores, ["block", "place"], "left").select(
        "doc_id", *FACTS, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")
