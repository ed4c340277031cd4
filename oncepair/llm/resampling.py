"""Importance resampling of documents towards a target collection.

Runs of one to three words fall into buckets by checksum. A bucket's gain is the
logarithm of how much likelier it is in the target than in the documents. The
documents with the largest sums of gains, each plus Gumbel noise, are a draw
without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm import word_hashes
from oncepair.llm.ordering import bucket_count, running_total
from oncepair.llm.saved import saved

LONGEST_RUN = 3


def _runs(reader: word_hashes.WordReader, texts: pa.Array, buckets: int) -> Iterator[tuple]:
    """For slices of the texts: their range, number of words, and buckets and limits for each run length."""
    texts = [text or b"" for text in texts.to_pylist()]
    for begin, end in word_hashes.slices(texts):
        payload, limits = reader.read(texts[begin:end])
        runs = word_hashes.runs_of_words(payload, limits, LONGEST_RUN)
        yield begin, end, np.diff(limits), [(crc % buckets, where) for crc, where in runs]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = word_hashes.WordReader(), np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, runs in _runs(reader, batch.column(0), buckets):
                for found, _ in runs:
                    counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": held, "runs": counts[held]})

    held = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, runs long")
            .groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas())  # one row for each bucket
    counts = np.zeros(buckets, np.int64)
    counts[held["bucket"]] = held["runs"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of each bucket's share in the target over that in the documents."""
    buckets = len(documents)
    share = ((target + 1.0) * (documents.sum() + buckets)) / ((documents + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Columns doc_id, words, n_features and weight: the sum of gains over a text's runs of words."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = word_hashes.WordReader()
        for batch in batches:
            totals = np.zeros((3, len(batch)), np.int64)
            for begin, end, words, runs in _runs(reader, batch.column(1), len(gain)):
                totals[0, begin:end] = words
                for found, limits in runs:
                    sums = np.concatenate([[0], np.cumsum(gain[found])])
                    totals[1, begin:end] += np.diff(limits)
                    totals[2, begin:end] += np.diff(sums[limits])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals)],
                                             ["doc_id", "words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weights, f"doc_id {kind}, words long, n_features long, weight long")


def _ranked(scored: DataFrame) -> DataFrame:
    """Rows with their place by falling score, equal scores by smaller id."""
    parts = bucket_count(scored.count())
    bucket = F.lit(0)
    if parts > 1:
        # Bounds between about equal parts; any bounds give the right places.
        bounds = scored.approxQuantile("score", [i / parts for i in range(1, parts)], 0.1 / parts)
        split = Bucketizer(splits=[-np.inf, *sorted(set(bounds)), np.inf], inputCol="score", outputCol="part")
        scored, bucket = split.transform(scored), -F.col("part")
    scored = scored.withColumn("one", F.lit(1))
    return running_total(scored, "before", "one", bucket, [F.desc("score"), "doc_id"])


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Columns doc_id, n_features, weight, score and rank, for every document.

    `docs` has doc_id and text, `target` has text. Of the documents with
    `least_words` words or more, `percent` in a hundred are drawn: those with
    the highest scores, equal ones by smaller id. They are ranked from 1; the
    others have no rank. A document's noise depends on its id and the seed
    alone, so every run draws the same.

    Null and empty texts have no features and weight 0. Repeated rows are
    documents of their own, with equal scores; a null id counts as an empty one.
    Further columns are left out. With an empty target every bucket is as likely
    there as any other; without documents the result is empty.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digits = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(digits, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = saved(weigh(docs, gain).withColumn("score", F.col("weight") + noise), "resampling_scores")
    can_be_drawn = F.col("words") >= least_words
    most = scored.where(can_be_drawn).count() * percent // 100
    rank = F.when(F.col("before") < most, F.col("before") + 1).cast("long")
    columns = ["doc_id", "n_features", "weight", "score"]
    return (_ranked(scored.where(can_be_drawn)).select(*columns, rank.alias("rank"))
            .unionByName(scored.where(~can_be_drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))
