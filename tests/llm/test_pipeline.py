from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def write_tables(docs, folder: str) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_on_odd_documents(spark, docs, scratch):
    folder = write_tables(docs, scratch)
    kept = {}
    table = docs
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, table, folder)
        table = spark.createDataFrame(made.collect(), made.schema)
        kept[name] = table
    assert all(kept[n].columns == list(corpus_pipeline.COLUMNS) for n in list(kept)[:-1])
    assert kept["toxicity"].count() == docs.count()
    ids = [r["doc_id"] for r in kept["near_duplicates"].collect()]
    assert ids.count(5) <= 1 and len({100, 101, 102} & set(ids)) == 1
    assert kept["secrets"].count() == len(ids)
    assert kept["packing"].count() > 0


def test_secrets_are_replaced_by_a_mark(spark, scratch):
    # The credential is made up for the test.
    text = 'é before token = "0123456789abcdef0123456789abcdef" after'
    docs = spark.createDataFrame([(1, text, "en", "s", len(text)), (2, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, scratch).collect()}
    assert rows[1]["text"] == 'é before [secret]" after' and rows[1]["n_chars"] == 24
    assert rows[2]["text"] is None


def test_empty_tables(spark, no_docs, scratch):
    assert corpus_pipeline.run(spark, write_tables(no_docs, scratch)).collect() == []


def test_a_source_of_one_long_document_stays_in_the_mix(spark, scratch):
    rows = [(i, f"word {i} " * 50, "en", "a", None) for i in range(20)] + [(99, "long " * 4_000, "en", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [r["doc_id"] for r in corpus_pipeline.mix_sources(spark, docs, scratch).collect()]
    assert kept.count(99) == 1 and kept.count(0) >= 2
