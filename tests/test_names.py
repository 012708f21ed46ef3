"""Renames in rounds against a plain sequential loop, on invented names."""

import random

import pytest

from larder.operators.names import judge_renames


@pytest.mark.parametrize("seed", range(2))
def test_renames_match_a_sequential_loop(spark, seed):
    rng = random.Random(seed)
    names = {i: f"n{i}" for i in range(8)}
    names[7] = "n6"
    requests = [(10 * k, rng.randrange(9 if k % 5 else 2), f"n{rng.randrange(12)}") for k in range(16)]
    got = judge_renames(spark.createDataFrame(list(names.items()), "holder bigint, title string"),
                        spark.createDataFrame(requests, "seq bigint, holder bigint, title string"))
    want = {}
    for seq, holder, title in requests:
        want[seq] = any(name == title for other, name in names.items() if other != holder)
        if not want[seq]:
            names[holder] = title
    assert {r.seq: r.name_taken for r in got.collect()} == want
    assert any(want.values()) and not all(want.values())


def test_a_chain_of_rejected_renames(spark):
    """The first request is rejected, so the second finds the old name still held."""
    names = spark.createDataFrame([(1, "tea"), (2, "soup"), (3, "cake")], "holder bigint, title string")
    requests = spark.createDataFrame([(0, 1, "cake"), (1, 2, "tea"), (2, 3, "pie"), (3, 1, "cake"), (4, 2, "tea")],
                                     "seq bigint, holder bigint, title string")
    assert [tuple(r) for r in judge_renames(names, requests).orderBy("seq").collect()] == [
        (0, True), (1, True), (2, False), (3, False), (4, False)]
