"""Whitened embeddings against NumPy, with odd vectors."""

import numpy as np
import pytest

from larder.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n bigint"


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: correlated ones, a common one, and some that can't be used."""
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(np.float32(c)) for c in v], 7) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[0][1], None) for i in range(200)] + [(None, rows[1][1], 1), (5, rows[2][1], 1)]
    return rows, [(2000, None, 1), (2001, [], 1), (2002, [1.0, None] * 3, 1), (2003, [float("nan")] * 6, 1),
                  (2004, [float("inf")] * 6, 1), (2005, [1.0] * 5, 1), (2006, [1e30] * 6, 1)]


def test_components_match_numpy(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 60)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rows, odd = vectors
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), components=4).collect()
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, _ in rows]
    distinct = sorted(set(map(tuple, x)))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array(distinct) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    white = (np.array(x) - np.array(sums) / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n}
    for c in range(4):
        mine = sorted((-1 if r.vec_id is None else r.vec_id, r.deviation, r.whitened) for r in found if r.component == c + 1)
        theirs = sorted((-1 if i is None else i, sum((n * a - s) ** 2 for a, s in zip(v, sums)), w)
                        for (i, _, _), v, w in zip(rows, x, white[:, c]))
        assert [m[:2] for m in mine] == [t[:2] for t in theirs]
        sign = np.sign(mine[0][2] * theirs[0][2])
        assert np.allclose([sign * m[2] for m in mine], [t[2] for t in theirs], atol=1e-9)
        share = next(r.explained for r in found if r.component == c + 1)
        assert share == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
    assert found[0].identity_error < 1e-9


def test_constant_and_missing_vectors(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, 0, 0, 0)] * 4
    for rows in ([], [(1, None, 1)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
