from __future__ import annotations

import numpy as np
import pytest

from oncepair.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 7, 100, 4096, 10_007])
def test_permutation_is_one_to_one_and_can_be_undone(n):
    there = sharding.permute(np.arange(n), n, seed=3)
    assert sorted(there) == list(range(n))
    assert (sharding.permute(there, n, seed=3, back=True) == np.arange(n)).all()


def test_seeds_give_different_orders():
    a, b = (sharding.permute(np.arange(1000), 1000, seed) for seed in (1, 2))
    assert (a == b).mean() < 0.05


def test_shards_are_equal_and_slots_have_no_gaps(docs):
    rows = docs.select("doc_id", "text")
    placed = sharding.shuffle_into_shards(rows, "doc_id", 7).collect()
    assert sorted(r["row_number"] for r in placed) == list(range(rows.count()))
    slots = [sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    other = sharding.shuffle_into_shards(rows.repartition(5), "doc_id", 7).collect()
    assert sorted(map(str, placed)) == sorted(map(str, other))


def test_empty_table(no_docs):
    assert sharding.shuffle_into_shards(no_docs.select("doc_id"), "doc_id", 7).collect() == []
