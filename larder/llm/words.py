"""Words of whole Arrow text columns, found and hashed with numpy instead of row by row.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit: a polynomial over random byte values, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, size=256).astype(np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text (in UTF-8) or binary column in one array, and where each row starts (one more at the end).

    A null row counts as empty.
    """
    filled = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[
        filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each holds ``size`` bytes of the column at most (or one longer row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def byte_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any stretch of bytes."""
    power, _ = _powers(max(SLICE_BYTES + 1, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of bytes from ``starts`` to ``ends``."""
    _, inverse = _powers(max(SLICE_BYTES + 1, 1 << int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more at the end).

    ``lower`` treats A-Z as a-z; other letters stay as they are.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_IS_SPACE[data]
    edge = np.empty(len(data), dtype=bool)
    edge[0] = True
    np.logical_not(word[:-1], out=edge[1:])
    inner = offsets[(offsets < len(data))]
    edge[inner] = True
    starts = np.flatnonzero(word & edge)
    last = np.empty(len(data), dtype=bool)
    last[-1] = True
    np.logical_not(word[1:], out=last[:-1])
    last[inner[inner > 0] - 1] = True
    ends = np.flatnonzero(word & last) + 1
    sums = byte_sums(data, _LOWER_VALUES if lower else _BYTE_VALUES)
    return span_hashes(sums, starts, ends), np.searchsorted(starts, offsets).astype(np.int64)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:k + len(total)]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one run, its whole word sequence; one without words has none.
    """
    words, first = word_hashes(column)
    runs = _runs(words, size) if len(words) >= size else words[:0]
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            ordered = np.sort(runs[start:end - size + 1])
            new = np.empty(len(ordered), dtype=bool)
            new[0] = True
            np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
            yield ordered[new]
        elif end > start:
            yield _runs(words[start:end], end - start)
        else:
            yield words[:0]
