"""A key holding a third of all records is split into chunks, with exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from oncepair.operators import consume_once as co
from oncepair.plans import pairing
from oncepair.sources import logs


def skewed_records(spark, n=30_000):
    # Made-up log: a third of the records under one key, the rest over 500
    # keys; sides, tombstones and scores vary, timestamps tie often.
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500)
                                                     .cast("string"))).alias("key"),
        F.when(F.hash("id") % 2 == 0, F.lit("L")).otherwise(F.lit("R")).alias("side"),
        (F.hash(F.col("id") * 7) % 23 == 0).alias("is_tombstone"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("title"),
        F.lit(None).cast("int").alias("rating"),
        F.lit(None).cast("string").alias("movie_id"),
        (F.abs(F.hash(F.col("id") * 13)) % 101).cast("int").alias("score"),
        F.timestamp_seconds(F.lit(1_770_000_000) + (F.col("id") / 3).cast("long"))
        .alias("ts"),
        (F.col("id") % 4).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        F.lit(None).cast(logs.HEADERS_TYPE).alias("headers"),
    )


def chunk_sizes(records, split_rows):
    order = list(co.DEFAULT_ORDER)
    cuts = co._hot_key_cuts(records, order, split_rows)
    return [r["count"] for r in records.join(cuts, "key")
            .groupBy("key", co._chunk_number(order).alias("chunk")).count().collect()]


def test_hot_key_is_cut_into_even_chunks(spark):
    recs = co.drop_null_keys(skewed_records(spark))
    sizes = chunk_sizes(recs, 1000)
    assert sum(sizes) == 10_000 and max(sizes) < 1500


def test_uneven_timestamps_leave_chunks_even(spark):
    recs = co.drop_null_keys(skewed_records(spark)).where("key = 'hot'")
    long_ago = recs.withColumn("ts", F.when(F.col("offset") == 0, F.timestamp_seconds(F.lit(0)))
                               .otherwise(F.col("ts")))
    burst = recs.withColumn("ts", F.when(F.col("offset") % 2 == 0, F.timestamp_seconds(F.lit(1_770_000_000)))
                            .otherwise(F.col("ts")))
    for uneven in (long_ago, burst):
        assert max(chunk_sizes(uneven, 1000)) < 1500


def test_split_run_equals_unsplit_run(spark):
    recs = skewed_records(spark)
    def outcome_rows(split_rows):
        arr = co.annotate_arrivals(recs, split_rows=split_rows)
        return sorted(map(tuple, arr.select("side", "partition", "offset", "outcome",
                                            "prev_offset", "seq", "is_last").collect()))
    assert outcome_rows(1000) == outcome_rows(0)


def test_flagship_on_skewed_input_matches_with_and_without_split(spark):
    recs = skewed_records(spark)
    def rated(split_rows):
        arr = co.annotate_arrivals(recs, split_rows=split_rows)
        return sorted(map(tuple, pairing.rated_movies(arr, on_conflict="discard")
                          .drop("headers").collect()))
    assert rated(500) == rated(0)
