from __future__ import annotations

from oncepair.llm import language
from oncepair.llm.samples import labelled_sample


def test_long_texts_give_a_piece(spark):
    rows = [(1, "short", "a"), (2, "é" * 5_000 + "x" * 95_000, "b"), (3, None, "a"), (4, "", "b"), (5, "no label", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = labelled_sample(table.drop("label"), table.drop("text"), 10, longest=400)
    assert [label for label, _ in sample] == ["a", "b"]
    assert sample[0][1] == b"short" and 100 <= len(sample[1][1]) <= 400
    assert sample[1][1].decode() in rows[1][1]


def test_a_language_with_long_texts_only_is_learned(spark):
    rows = [(1, "the quiet river runs along the green stones " * 2_000, "en"),
            (2, "der stille Fluss fließt an den grünen Steinen vorbei " * 2_000, "de")]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    model = language.fit_on(table.drop("label"), table.drop("text"))
    assert [model.predict(t)[0] for t in (b"the green river", "die grünen Flüsse".encode())] == ["en", "de"]
