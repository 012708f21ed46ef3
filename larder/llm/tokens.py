"""Token counts of whole texts, exactly as a tokenizer library gives them.

The tokenizer is compiled into a deterministic transducer. It reads pieces, white space
followed by a run of other characters, and every transition carries the number of tokens that the
piece emits. No token spans the place where such a piece starts, so counts simply add up. Transitions
are compiled when a piece is first seen, by asking the library once.

A text is read in chunks, each of which yields a small state map: the text before its first safe
place, the tokens counted in between, and the text after its last safe place. Maps of neighbouring
chunks compose associatively, so a very long text is reduced as a tree, in bounded memory.

Sentencepiece models merge across white space, so for them the library reads each text as a whole.

* A null or empty text has 0 tokens. Repeated rows are counted alike.
* Strings of special tokens inside a text count as the library treats them by default.
* An empty table gives an empty one; other columns are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 18
MAX_TRANSITIONS = 1_500_000
PIECE = re.compile(r"\s*\S+|\s+")
# Separators that only some libraries take for white space; texts with them are not cut.
UNCLEAR_SPACE = re.compile("[\x1c-\x1f]")
# A place with white space after another character: every tokenizer here starts a token there.
SAFE_PLACE = re.compile(r"(?<=\S)(?=\s)")


class StateMap(NamedTuple):
    """What a chunk does to a reader: ``count`` is None where it holds no safe place."""
    head: str
    count: int | None
    tail: str


class TokenTransducer:
    """Counts tokens piece by piece; ``encode_counts`` gives the library's counts of texts."""

    def __init__(self, encode_counts: Callable[[list[str]], list[int]]):
        self.encode_counts = encode_counts
        self.emitted: dict[str, int] = {}

    def count_pieces(self, text: str) -> int:
        """Tokens of a text that starts and ends at safe places."""
        pieces = PIECE.findall(text)
        emitted = self.emitted
        try:
            return sum(map(emitted.__getitem__, pieces))
        except KeyError:
            if len(emitted) > MAX_TRANSITIONS:
                emitted.clear()
            new = [p for p in dict.fromkeys(pieces) if p not in emitted]
            emitted.update(zip(new, self.encode_counts(new)))
            return sum(map(emitted.__getitem__, pieces))

    def state_map(self, chunk: str) -> StateMap:
        first = SAFE_PLACE.search(chunk)
        if first is None:
            return StateMap(chunk, None, "")
        start, end = first.start(), len(chunk.rstrip())
        last = max(chunk.rfind(c, start, end) for c in " \n\t\r\x0b\x0c")
        while last > start and chunk[last - 1].isspace():
            last -= 1
        last = max(last, start)
        return StateMap(chunk[:start], self.count_pieces(chunk[start:last]), chunk[last:])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        if left.count is None and right.count is None:
            return self.state_map(left.head + right.head)
        if left.count is None:
            joined = self.state_map(left.head + right.head)
            if joined.count is None:
                return StateMap(joined.head, right.count, right.tail)
            return StateMap(joined.head,
                            joined.count + self.count_pieces(joined.tail) + right.count, right.tail)
        joined = self.state_map(left.tail + right.head)
        if right.count is None:
            if joined.count is None:
                return StateMap(left.head, left.count, joined.head)
            return StateMap(left.head, left.count + self.count_pieces(joined.head) + joined.count,
                            joined.tail)
        return StateMap(left.head, left.count + self.count_pieces(left.tail + right.head)
                        + right.count, right.tail)

    def count(self, text: str) -> int:
        if UNCLEAR_SPACE.search(text):
            return self.encode_counts([text])[0]
        if len(text) <= CHUNK_CHARS:
            return self.count_pieces(text)
        maps = [self.state_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [reduce(self.compose, maps[i:i + 2]) for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.count_pieces(whole.head) + (whole.count or 0) + self.count_pieces(whole.tail)


class WholeTextCounter:
    """Counts tokens of whole texts, for tokenizers whose tokens span white space."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def count(self, text: str) -> int:
        return len(self.encode(text))


@lru_cache(maxsize=1)
def load_transducer(path: str) -> TokenTransducer | WholeTextCounter:
    """The counter for a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece)."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return WholeTextCounter(SentencePieceProcessor(model_file=path).encode)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenTransducer(lambda texts: [
        len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``tokenizer`` is a file on the machine that runs this; Spark hands it to the executors.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        transducer = load_transducer(SparkFiles.get(name))
        for batch in batches:
            counts = [transducer.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)
