from __future__ import annotations

import numpy as np

from oncepair.llm import nearest


def brute_force(rows: dict[int, list[int]], k: int) -> list[tuple]:
    found = []
    for q in (i for i in rows if i % 10 == 0):
        scores = [(-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        found += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(found)


def test_top_k_equals_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_PER_SHARD", 150)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    rows = {i: rng.integers(-60, 60, 8).tolist() for i in range(500)}
    rows |= {i: [50] * 8 for i in range(500, 620)}  # many ties
    rows |= {700: [1, 2], 710: [3, 4], 720: [5], 730: [0] * 8, 740: [2**40, 1, 1, 1, 1, 1, 1, 1]}
    odd = [(800, None), (None, [1] * 8), (810, [1, None]), (820, []), (0, rows[0])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, vector array<long>")
    found = nearest.top_k(table, "vec_id % 10 = 0", k=5).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 5)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest.top_k(none, "vec_id % 10 = 0").collect() == []
