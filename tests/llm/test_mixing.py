from __future__ import annotations

import re
from collections import defaultdict

from oncepair.llm import mixing


def weights(sources):
    return [1.0 + i for i in range(len(sources))]


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    # The first source is full at 30, and the other two share what is left.
    assert mixing.target_sizes([10, 100, 100], [5, 1, 1], 3) == [30.0, 90.0, 90.0]
    assert mixing.target_sizes([0, 0], [1, 1], 3) == [0.0, 0.0]


def test_every_source_gets_its_target_and_no_document_too_much(docs):
    rows = mixing.words_taken(mixing.mix(docs, weights)).collect()
    assert len(rows) == docs.count()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    size = {r["doc_id"]: len(re.findall(mixing.WORD, r["text"] or "")) for r in docs.collect()}
    taken = defaultdict(int)
    for r in rows:
        assert r["size"] == size[r["doc_id"]] and r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]] if r["doc_id"] != 5 else "either", r["target"]] += r["taken"]
    by_target = defaultdict(int)
    for (_, target), words in taken.items():
        by_target[target] += words
    assert all(abs(words - target) <= 1 for target, words in by_target.items())


def test_pieces_fill_slots_without_overlap(docs):
    pieces = [r for r in mixing.mix(docs, weights).collect() if r["slot"] is not None]
    spans = sorted((r["row"], r["copy"], r["first_word"], r["first_word"] + r["words"]) for r in pieces)
    for a, b in zip(spans, spans[1:]):
        assert a[:2] != b[:2] or a[3] == b[2]
    again = [r for r in mixing.mix(docs, weights).collect() if r["slot"] is not None]
    key = lambda r: (r["slot"], r["doc_id"] or -1, r["copy"], r["first_word"], r["words"])
    assert sorted(map(key, pieces)) == sorted(map(key, again))


def test_documents_carry_their_place_in_the_schedule(docs):
    slots = defaultdict(set)
    for r in mixing.mix(docs, weights).collect():
        slots[r["doc_id"], r["size"], r["start"]] |= {r["slot"]} - {None}
    for r in mixing.words_taken(mixing.mix(docs, weights)).collect():
        own = slots[r["doc_id"], r["size"], r["start"]]
        assert (r["first_slot"], r["slots"]) == (min(own, default=None), len(own))
        assert (r["slots"] > 0) == (r["taken"] > 0)


def test_golden_ratio_schedule_keeps_shares_in_every_stretch(spark):
    rows = mixing.slot_schedule(spark, [0.5, 0.3, 0.2], 1000).orderBy("slot").collect()
    for start in range(0, 1000, 100):
        part = [r["source_no"] for r in rows[start:start + 100]]
        assert [abs(part.count(i) - n) <= 3 for i, n in enumerate((50, 30, 20))] == [True] * 3
    for source in range(3):
        blocks = [r["block"] for r in rows if r["source_no"] == source]
        assert blocks == list(range(len(blocks)))


def test_empty_table(no_docs):
    assert mixing.words_taken(mixing.mix(no_docs, weights)).collect() == []
