from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from oncepair.llm import ordering, resampling, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[str]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(rows: list[tuple], target: list[str | None], percent: int, buckets: int) -> list[tuple]:
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    count = lambda texts: Counter(bucket(f) for text in texts for f in features(text)[1])
    s, t = count(text for _, text in rows), count(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    scored = []
    for doc_id, text in rows:
        words, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, weight + noise, words >= 20))
    drawn = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): i for i, r in enumerate(drawn[:len(drawn) * percent // 100], start=1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in scored), key=repr)


@pytest.mark.parametrize("rows_per_bucket", [7, 20_000])
def test_draw_equals_a_plain_loop(spark, docs, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", rows_per_bucket)
    target = ["river stone green", None, "", "Quiet PAPER, window! seven_cloud été", "x" * 300]
    table = spark.createDataFrame([(t, i) for i, t in enumerate(target)], "text string, doc_id int")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    # Of repeated rows, which one is drawn first is open; both have the same values.
    found = resampling.resample(docs, table, percent=30, buckets=500).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(rows, target, 30, 500)


def test_empty_tables(spark, no_docs, docs):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(no_docs, none).collect() == []
    assert resampling.resample(docs, none).count() == docs.count()


def test_joined_checksums():
    parts = [b"", b"a", b"stone", b"\xc3\xa9t\xc3\xa9", b"z" * 5000]
    pairs = [(a, b) for a in parts for b in parts]
    crc = lambda texts: np.array([zlib.crc32(t) for t in texts], np.uint32)
    joined = word_hashes.joined_crc(crc(a for a, _ in pairs), crc(b for _, b in pairs),
                                    np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_reader_finds_the_same_words_whatever_it_has_learned():
    texts = ["One two, three", "", "two\tTWO  2", "naïve café", "--", "three three"]
    raw = [t.encode() for t in texts]
    for most in (0, 2, 1000):
        reader = word_hashes.WordReader(most)
        for _ in range(4):
            payload, limits = reader.read(raw)
            expected = [zlib.crc32(w.encode()) for t in texts for w in features(t)[1][:features(t)[0]]]
            assert payload[:, 0].tolist() == expected
            assert np.diff(limits).tolist() == [features(t)[0] for t in texts]
    assert reader.scanned > 0
