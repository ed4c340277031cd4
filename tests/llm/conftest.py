from __future__ import annotations

import os

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row int, size string, start string, score string, label int")


def document_rows() -> list[tuple]:
    """Documents made up for tests: nulls, empty and very long texts, ties, repeated rows."""
    words = ["river", "stone", "green", "quiet", "paper", "window", "seven", "cloud"]
    rows = []
    for i in range(60):
        text = " ".join(words[(i * k + k // 3) % 8] + str(k % (i + 2)) for k in range(5 + 3 * i))
        rows.append((i, text, "en", f"s{i % 4}", len(text)))
    rows += [(100, None, "en", "s1", None), (101, "", None, None, 0), (102, " \n\t ", "en", None, 4),
             (103, "naïve café\x1fété  \n\n end", "fr", "s0", 20), (104, "word " * 60_000, "en", "s2", 300_000),
             (105, "x" * 5_000, None, "s3", 5_000), (106, "12 34", "de", "s3", 5),
             (5, rows[5][1], "en", "s1", rows[5][4]), (None, "without an id", "en", "s0", 13)]
    return [(*r, 1, "a", "b", "c", 0) for r in rows]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows as a table that also has columns named like some that operators add."""
    return spark.createDataFrame(document_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
