from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from oncepair.llm import language, toxicity

SYLLABLES = {"aa": ["ba", "ke", "lo", "mi"], "bb": ["schr", "ung", "ich", "pf"], "cc": ["ção", "lh", "é", "ou"]}


def made_up_text(rng: random.Random, lang: str, words: int, *extra: str) -> str:
    made = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words)]
    for word in extra:
        made.insert(rng.randrange(len(made)), word)
    return " ".join(made)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts, of which some have one of two words that stand for insults."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang, bad = "abc"[i % 3] * 2, i % 5 == 0
        insult = [rng.choice(["zounderkite", "gobermouch"])] if bad else []
        rows.append((i, made_up_text(rng, lang, 40, *insult), lang, int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_toxicity_on_held_out_texts(labelled, docs):
    labels = labelled.where("doc_id % 4 <> 0").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_on(labelled, labels)
    scored = toxicity.score(labelled.where("doc_id % 4 = 0"), model).collect()
    right = [(r["score"] >= 0.5) == bool(r["toxic"]) for r in scored]
    assert sum(right) / len(right) > 0.98
    odd = toxicity.score(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert next(r["score"] for r in odd if r["doc_id"] == 100) < 0.5


def test_toxicity_without_labels(labelled, no_docs):
    model = toxicity.fit_on(labelled, labelled.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert {r["score"] < 0.5 for r in toxicity.score(labelled, model).collect()} == {True}
    assert toxicity.score(no_docs, model).collect() == []


def test_language_on_held_out_texts(labelled, docs, no_docs):
    labels = labelled.where("doc_id % 4 <> 0").select("doc_id", F.col("lang").alias("label"))
    model = language.fit_on(labelled, labels)
    found = language.identify(labelled.where("doc_id % 4 = 0"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert [odd[i] for i in (100, 101, 102, 106)] == ["und"] * 4
    assert odd[104] in SYLLABLES
    assert language.identify(no_docs, model).collect() == []


def test_code_length_is_that_of_the_longest_known_context():
    model = language.fit({"aa": [b"abababab"], "bb": [b"xyxyxyxy"]})
    # After "aba" came "b" 3 times and nothing else: 3 of 3 + 1 with the escape.
    known = model.code_lengths(b"abab") - model.code_lengths(b"aba")
    assert known[0] == pytest.approx(0.415, abs=0.001)
    assert model.code_lengths(b"abab").argmin() == 0 and model.code_lengths(b"xyxy").argmin() == 1


def test_language_without_labels(labelled):
    model = language.fit_on(labelled, labelled.select("doc_id", F.lit(None).cast("string").alias("label")))
    assert {r["lang_pred"] for r in language.identify(labelled, model).collect()} == {"und"}


def walked_code_length(texts: list[bytes], text: bytes) -> float:
    """The code length by its definition, byte by byte; texts are of small letters and spaces."""
    after: dict[bytes, dict[int, int]] = {}
    joined = b"".join(b"   " + t for t in texts)
    for order in range(4):
        for i in range(len(joined) - order):
            seen = after.setdefault(joined[i:i + order], {})
            seen[joined[i + order]] = seen.get(joined[i + order], 0) + 1
    total, text = 0.0, b"   " + text
    for i in range(3, len(text)):
        for order in (3, 2, 1, 0):
            seen = after.get(text[i - order:i])
            if seen and text[i] in seen:
                total += math.log2((sum(seen.values()) + len(seen)) / seen[text[i]])
                break
            if seen:  # an escape to the next shorter context
                total += math.log2((sum(seen.values()) + len(seen)) / len(seen))
        else:
            total += 8
    return total


def test_code_lengths_equal_a_walk_over_the_bytes():
    rng = random.Random(8)
    words = lambda letters, n: "".join(rng.choices(letters + " ", k=n)).encode()
    texts = {"aa": [words("abc", 300), words("abcd", 50)], "bb": [words("bcdxyz", 400)], "cc": [b"q"]}
    model = language.fit(texts)
    for text in (words("abcdxyz", 200), b"q", b"zzzz", "żółw".encode()):
        expected = [walked_code_length(texts[lang], text) for lang in model.languages]
        assert model.code_lengths(text) == pytest.approx(expected, rel=1e-5)


def test_many_languages_lose_no_contexts():
    rng = random.Random(9)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 600)]
    texts = {f"l{i:02}": [" ".join("".join(rng.choices(letters[12 * i:12 * i + 12], k=5)) for _ in range(400)).encode()]
             for i in range(50)}
    alone = {lang: language.fit({lang: own}) for lang, own in texts.items()}
    model = language.fit(texts)
    for i, (lang, own) in enumerate(texts.items()):
        assert model.predict(own[0][:200])[0] == lang
        assert model.code_lengths(own[0])[i] == pytest.approx(alone[lang].code_lengths(own[0])[0], rel=1e-6)
