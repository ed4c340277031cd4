from __future__ import annotations

import numpy as np

from oncepair.llm import negatives

SCHEMA = "vec_id long, label int, vector array<long>"


def brute_force(rows: list[tuple], k: int, n: int) -> list[tuple]:
    result = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        score = lambda r: int(np.dot(vector, r[2]))
        others = [r for r in rows if r[0] != anchor and len(r[2]) == len(vector)]
        best = sorted(others, key=lambda r: (-score(r), r[0]))
        for positive in [r for r in best if r[1] == label][:k]:
            p = score(positive)
            fits = [r for r in best if r[1] != label and 30 * p <= 100 * score(r) <= 90 * p][:n]
            result += [(anchor, positive[0], i, r[0], p, score(r)) for i, r in enumerate(fits, start=1)]
    return sorted(result)


def test_negatives_equal_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_PER_SHARD", 120)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 20)
    rng = np.random.default_rng(5)
    centres = rng.integers(-60, 60, (4, 20))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 4] + rng.integers(-40, 40, 20)).tolist()) for i in range(400)]
    rows += [(i, i % 2, [30] * 20) for i in range(400, 460)]  # many ties
    rows += [(500, 1, [1, 2]), (510, 2, [2, 3]), (520, 1, [1, 1]), (530, 7, [0] * 20), (540, 8, [5])]
    odd = [(600, None, [1] * 20), (610, 1, None), (None, 1, [1] * 20), (620, 1, [1, None]), (630, 1, []), rows[0]]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = negatives.hard_negatives(table, "vec_id % 10 = 0", positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 3, 4)


def test_bounds_strike_off_candidates_early():
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.integers(-3, 4, (500, 32)), rng.integers(90, 100, (20, 32))])
    shard = negatives.Shard(np.arange(520), np.zeros(520, int), vectors)
    seen = []
    original = shard._possible
    shard._possible = lambda least, *rest: seen.append(len(least)) or original(least, *rest)
    anchor = np.r_[np.full(8, 200), np.ones(24, int)]
    (rows, scores), = shard.best(anchor, np.arange(520), np.array([[negatives.LEAST, negatives.MOST]]), 5)
    assert sorted(scores.tolist(), reverse=True) == sorted((vectors @ anchor).tolist(), reverse=True)[:5]
    assert seen[0] == 520 and seen[1] <= 20


def test_empty_table_and_further_columns(spark):
    none = spark.createDataFrame([], SCHEMA + ", shard string, size int, score int")
    assert negatives.hard_negatives(none, "vec_id % 10 = 0").collect() == []
    rows = [(0, 1, [4], "a", 1, 2), (1, 1, [4], "b", 1, 2), (2, 2, [2], "c", 1, 2)]
    table = spark.createDataFrame(rows, SCHEMA + ", shard string, size int, score int")
    assert [tuple(r) for r in negatives.hard_negatives(table, "vec_id = 0").collect()] == [(0, 1, 1, 2, 16, 8)]
