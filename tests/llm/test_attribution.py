from __future__ import annotations

from collections import defaultdict

import numpy as np

from oncepair.llm import attribution
from oncepair.llm.tokens import encoder


def test_crossing_tokens_go_where_most_of_them_is():
    # Tokens of 3, 4 and 2 bytes against sections of 4, 1 and 4 bytes.
    assert attribution.attribute(np.array([3, 7, 9]), np.array([4, 5, 9])).tolist() == [1, 0, 2]
    # Equal parts: the first section gets it.
    assert attribution.attribute(np.array([4]), np.array([2, 4])).tolist() == [1, 0]


def test_counts_add_up_to_the_whole_encoding(docs, vocabulary):
    found = defaultdict(list)
    for r in attribution.section_tokens(docs, vocabulary).collect():
        found[r["doc_id"]].append(r)
    for r in docs.collect():
        text, sections = r["text"] or "", sorted(found[r["doc_id"]], key=lambda s: s["section"])
        total = len(encoder(vocabulary).encode(text)) // 4
        assert sum(s["tokens"] for s in sections) == total * (2 if r["doc_id"] == 5 else 1)
        if r["doc_id"] != 5:
            assert "".join(text[s["start"]:s["end"]] for s in sections) == text


def test_added_token_is_one_token_of_its_line(spark, vocabulary):
    docs = spark.createDataFrame([(1, "one <|endoftext|>\n<|endoftext|> two")], "doc_id long, text string")
    rows = attribution.section_tokens(docs, vocabulary).orderBy("section").collect()
    # "one", " ", the added token and the line feed; then the added token and " two".
    assert [(r["end"], r["tokens"]) for r in rows] == [(18, 4), (35, 2)]


def test_empty_table(no_docs, vocabulary):
    assert attribution.section_tokens(no_docs, vocabulary).collect() == []
