from __future__ import annotations

from hashlib import sha256

import numpy as np

from oncepair.llm import digests


def made_up_text(seed: int, length: int) -> bytes:
    rng = np.random.default_rng(seed)
    words = ["".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(2, 9, length // 5)]
    return " ".join(words)[:length].encode()


RANKS = digests.rarity_ranks(np.bincount(digests.entropy_levels(made_up_text(0, 50_000)), minlength=digests.LEVELS + 1))


def test_entropy_of_every_window():
    text = made_up_text(1, 70_000) + b"a" * 100 + made_up_text(2, 100)
    data, levels = np.frombuffer(text, np.uint8), digests.entropy_levels(text)
    assert len(levels) == len(text) - digests.WINDOW + 1
    for i in [*range(0, 70_000, 101), *range(65_500, 65_600), *range(69_900, len(levels))]:
        level = levels[i]
        share = np.unique(data[i:i + digests.WINDOW], return_counts=True)[1] / digests.WINDOW
        assert abs(level + (share * np.log2(share)).sum() * digests.LEVELS / 6) <= 0.51


def test_likeness_follows_the_shared_part():
    for length in (40, 300, 3_000, 60_000):
        one, other = made_up_text(3, length), made_up_text(4, length)
        mixed = one[:length * 2 // 3] + other[:length // 3]
        a, b, c = digests.fingerprints([one, other, mixed], RANKS)
        assert digests.likeness(a, a) == 1
        assert 0.35 < digests.likeness(a, c) <= (0.95 if length > 40 else 1)
        assert digests.likeness(a, b) < 0.25
    empty, = digests.fingerprints([b""], RANKS)
    assert digests.likeness(empty, empty) == 1 and digests.likeness(empty, a) == 0


def test_edits_take_the_next_document_across_ranges(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(digests, "ROWS_PER_RANGE", 7)
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    found = {r["doc_id"]: r for r in digests.compare_with_edits(rows).collect()}
    ordered = sorted(((r["doc_id"], r["text"] or "") for r in rows.collect()), reverse=True)
    assert len(found) == len(ordered)
    for i, (doc, text) in enumerate(ordered):
        cut, after = len(text) // 3, ordered[(i + 1) % len(ordered)][1]
        edited = text[:len(text) - cut] + after[:cut]
        assert found[doc]["n_chars"] == len(text)
        assert found[doc]["edited_sha256"] == sha256(edited.encode()).hexdigest()
    assert digests.compare_with_edits(docs).count() == docs.count()
    assert digests.compare_with_edits(no_docs).collect() == []
    one = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    assert digests.compare_with_edits(one).first()["edited_sha256"] == sha256(b"abcdab").hexdigest()
