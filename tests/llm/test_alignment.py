"""Aligned tokenizers against a plain comparison of whole encoded texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm import alignment

SCHEMA = "doc_id bigint, text string, n_links bigint"
FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                 for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    """Invented texts, from words, marks and white space of many kinds."""
    rng = random.Random(4)
    parts = ["tea", "Crème", "brûlée", "  ", "\n", "\r\n", "\t", " ", " ", "　", "\x1c", "\x85", "咖啡", "🍰", "don't",
             "1234", "--", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "\x00", "ｆｕｌｌ", "é", "A"]
    made = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60)))
            for _ in range(300)]
    return [*made, *made[:20], "tea " * 3000, None, "", " ", "\n", "a▁b", "tea"]


def plain(texts):
    """Tokens, groups, links and counts, from byte offsets in whole texts."""
    a_model, b_model = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = (alignment.load_encoder(path).token_bytes for path in (FIRST, SECOND))
    found = []
    for text in texts:
        spans = []
        for ids, table in ((a_model.encode(" " + text, add_special_tokens=False).ids if text else [], a_bytes),
                           (b_model.encode(text) if text else [], b_bytes)):
            end, side = 0, []
            for i in ids:
                side.append((i, end, end + len(table[i])))
                end = side[-1][2]
            spans.append(side if b"".join(table[i] for i in ids) == (" " + (text or "")).encode() else None)
        a, b = spans
        if not text or a is None or b is None:
            found.append(((0, 0, 0), [], ""))
            continue
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                          for start, end in zip([0, *cuts], cuts))
        links = [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]
        found.append(((len(a), len(b), len(cuts)), links, hashlib.sha256(groups.encode()).hexdigest()))
    counts = Counter(pair for _, links, _ in found for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(k, *sizes, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), name)
            for k, (sizes, links, name) in enumerate(found)]


@pytest.mark.parametrize("block", [50, 10_000_000])
def test_alignment_matches_whole_texts(spark, texts, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PIECES", block)
    monkeypatch.setattr(alignment, "MAX_PIECES", block)
    rows = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], SCHEMA)
    found = alignment.align_tokenizers(rows.repartition(2), FIRST, SECOND)
    assert sorted(map(tuple, found.collect())) == plain(texts)


def test_texts_are_cut_at_words():
    """Otherwise every text would be encoded as a whole."""
    cut = alignment.piece_pattern(*map(alignment.load_encoder, (FIRST, SECOND)))
    assert cut.findall(" tea  for\ntwo ") == [" tea", "  for", "\ntwo", " "]


def test_new_pieces_are_encoded_together():
    texts = []

    def counted(encoder):
        return encoder._replace(encode=lambda pieces: texts.extend(pieces) or encoder.encode(pieces))

    pieces = alignment.Pieces(*(counted(alignment.load_encoder(path)) for path in (FIRST, SECOND)))
    pieces.add([f" tea{k}" for k in range(1000)])
    assert len(pieces.index) == 1000 and len(texts) <= 20


def test_odd_tables(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), FIRST, SECOND).count() == 0
    rows = spark.createDataFrame([(None, "a b", 1), (1, "a b", 1), (1, "a b", 1)], SCHEMA)
    found = alignment.align_tokenizers(rows, FIRST, SECOND).collect()
    assert [(r.n_links, r.count_sum) for r in found] == [(2, 6)] * 3
