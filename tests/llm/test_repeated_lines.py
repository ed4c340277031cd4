from __future__ import annotations

import duckdb
import pytest

from oncepair.llm import queries, repeated_lines


def brute_force(rows: list[tuple], least_chars: int, least_documents: int) -> list[tuple]:
    upper = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(upper)
    holders = {}
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_documents
                or max(holders[key(x)]) == own]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("common", [1, 10_000])
def test_lines_go_as_in_a_plain_loop(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_lines, "COMMON_LINES", common)
    rows = [(i, f"own line {i}\n  Shared Footer of pages \n{'also shared' if i % 2 else 'rare'} {i // 20}\n\nend")
            for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "shared footer of pages\nSHARED FOOTER OF PAGES\r\nlast"),
             (54, "ÉTÉ shared footer"), (55, "été shared footer"), (None, "shared footer of pages\nx"),
             (3, rows[3][1]), (56, "a long line of its own\n" * 3000 + "shared footer of pages"),
             (57, "\x85shared footer of pages"), (58, "shared footer of pages")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, line string, row int")
    found = repeated_lines.drop_repeated_lines(docs, least_chars=12, least_documents=3)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows, 12, 3)


def test_ids_that_are_all_null_keep_their_lines(spark):
    docs = spark.createDataFrame([(None, "the same line")] * 4, "doc_id long, text string")
    found = repeated_lines.drop_repeated_lines(docs, 5, 2).collect()
    assert [tuple(r) for r in found] == [(None, "the same line", 1, 0)] * 4


def test_empty_table(spark, no_docs):
    assert repeated_lines.drop_repeated_lines(no_docs).collect() == []


def test_query_equals_its_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    found = queries.unrepeated_lines(spark, sf001)
    assert sum(r.n_dropped for r in found.collect()) > 0
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(repeated_lines.REPEATED_LINES_SQL).fetchall())
