"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_TEXT = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int,
                    longest: int = LONGEST_TEXT) -> list[tuple[object, bytes]]:
    """Labels and UTF-8 texts of at most `per_label` documents of each label.

    `docs` has the columns doc_id and text, `labels` doc_id and label. The
    sample is the same in every run: documents come in the order of a hash of
    their id. Only ids are ranked, and only the chosen texts are read. Of a text
    of over `longest` bytes, a piece from a place given by that hash is taken, so
    the sample has at most labels x per_label x longest bytes. Rows without label
    or text are left out.
    """
    spark = docs.sparkSession
    labels = labels.where("label is not null").withColumn("hash", F.xxhash64("doc_id"))
    counts = labels.groupBy("label").count().collect()
    if not counts:
        return []
    # Of a common label, only ids with small hashes are ranked: about twice as many as wanted.
    floor = [-2**63 + min(2**64 - 1, int(2**64 * (2 * per_label + 100) / r["count"])) for r in counts]
    known = spark.createDataFrame([(r["label"], f) for r, f in zip(counts, floor)],
                                  labels.select("label", "hash").schema).withColumnRenamed("hash", "most")
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash", "doc_id"))
    chosen = (labels.join(F.broadcast(known), "label").where("hash <= most")
              .withColumn("rank", rank).where(F.col("rank") <= per_label)
              .select("doc_id", "label").distinct())
    chars = longest // 4  # a character has at most four bytes
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - chars, F.lit(1))).cast("int") + 1
    piece = F.when(F.octet_length("text") <= longest, F.col("text")).otherwise(
        F.substring("text", begin, F.lit(chars)))
    rows = (docs.join(F.broadcast(chosen), "doc_id").where(F.octet_length("text") > 0)
            .select("label", piece.cast("binary").alias("text")).collect())
    return sorted((r["label"], bytes(r["text"])) for r in rows)
