from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from oncepair.llm import simhash
from oncepair.llm.components import connected_components


def components(pairs: list[tuple[int, int]]) -> dict[int, int]:
    least = {x: x for p in pairs for x in p}
    while True:
        new = dict(least)
        for a, b in pairs:
            new[a] = new[b] = min(new[a], new[b])
        if new == least:
            return least
        least = new


def near_pairs(prints: list[int], bits: int) -> list[tuple[int, int]]:
    return [(a, b) for i, a in enumerate(prints) for b in prints[i:]
            if ((a ^ b) & 2**64 - 1).bit_count() <= bits]


def clustered_prints(count: int) -> list[int]:
    """Made-up fingerprints: some near each other, some in chains, some alone."""
    rng = np.random.default_rng(7)
    found = {0, -1}
    while len(found) < count:
        one = int(rng.integers(-2**63, 2**63))
        for _ in range(int(rng.integers(1, 12))):
            found.add(one)
            for bit in rng.integers(0, 63, int(rng.integers(1, 5))):
                one ^= 1 << int(bit)
    return sorted(found)


def test_fingerprint_against_a_plain_count(spark):
    text = "The quick  brown\tFox jumps\nover the quick brown fox É"
    words = "the quick brown fox jumps over the quick brown fox É".split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] & 2**64 - 1 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) & 2**64 - 1 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_links_join_what_all_pairs_would(spark):
    prints = clustered_prints(600)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = components(near_pairs(prints, 3))
    for longest in (20_000, 3):  # with 3, nearly all posting lists are split by finer masks
        roots = {r["node"]: r["root"] for r in connected_components(
            simhash.links(table, 3, longest)).collect()}
        assert {p: roots.get(p, p) for p in prints} == want


def test_dense_groups_give_few_links():
    prints = np.array([1 << i for i in range(40)] + [0], np.int64)
    assert len(simhash.forest(prints, 3)) == len(prints) - 1


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(100)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 101)}


def test_groups_of_odd_documents(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[100] == group[101] == group[102]  # no words
    assert group[5] <= 5
    prints = {r["fingerprint"] for r in rows}
    want = components(near_pairs(sorted(prints), 3))
    assert len({r["component_id"] for r in rows}) == len(set(want.values()))
    assert simhash.near_duplicates(no_docs).collect() == []
