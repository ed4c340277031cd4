"""Batch jobs over the movie and rating logs, all built on one annotation.

``arrivals`` runs the consume-once engine once; every job below is a filter
or a projection of its result, so each costs one key shuffle.

A pair's *completing* record is the later one in processing order; its
*partner* is the record that was waiting. The movie of a pair is the
completing record when the side is L, else the partner; likewise the rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from oncepair.operators import consume_once as co
from oncepair.sources import logs

THRESHOLD = 50


def arrivals(movie_log: DataFrame, rating_log: DataFrame,
             order_by: Sequence[str] = co.DEFAULT_ORDER, **engine) -> DataFrame:
    """Every keyed record of both logs with the outcome of its arrival."""
    return co.annotate_arrivals(logs.log_records(movie_log, rating_log),
                                order_by=order_by, **engine)


def _is_left() -> Column:
    return F.col("side") == F.lit(logs.LEFT)


def pair_title() -> Column:
    return F.when(_is_left(), F.col("title")).otherwise(F.col("prev_title"))


def pair_score() -> Column:
    return F.when(_is_left(), F.col("prev_score")).otherwise(F.col("score"))


def pair_arrived_rating() -> Column:
    return F.when(_is_left(), F.col("rating")).otherwise(F.col("prev_rating"))


def pairs(arr: DataFrame, on_conflict: str = "discard") -> DataFrame:
    """Paired arrivals with the pair's title and score resolved."""
    return (co.pairs_of(arr, on_conflict)
            .withColumn("pair_title", pair_title())
            .withColumn("pair_score", pair_score()))


def count_conflicts(arr: DataFrame, counter: Observation | str = "pairing") -> DataFrame:
    """The same arrivals, counting tombstone conflicts as they pass.

    The count costs no pass of its own: when a query over the result ends,
    ``conflicts`` is among its observed metrics, in ``counter`` if that is an
    ``Observation``, and in query listeners under its name.
    """
    return arr.observe(counter, F.count_if(F.col("outcome") == co.CONFLICT).alias("conflicts"))


def match_once(arr: DataFrame, on_conflict: str = "discard") -> DataFrame:
    """One row per pair: the pair's title and score, completing record, partner position."""
    return pairs(arr, on_conflict).select(
        "key", F.col("pair_title").alias("title"), F.col("pair_score").alias("score"),
        "side", "partition", "offset", "ts",
        F.col("prev_partition").alias("partner_partition"),
        F.col("prev_offset").alias("partner_offset"))


def completed_by(matches: DataFrame, side: str) -> DataFrame:
    """The pairs of ``match_once`` that a record of one side completed."""
    return matches.where(F.col("side") == side).drop("side")


def match_on_movie(arr: DataFrame) -> DataFrame:
    """Pairs completed by a movie arriving while a rating waited."""
    return completed_by(match_once(arr), logs.LEFT)


def match_on_rating(arr: DataFrame) -> DataFrame:
    """Pairs completed by a rating arriving while a movie waited."""
    return completed_by(match_once(arr), logs.RIGHT)


def merge_matches(on_movie: DataFrame, on_rating: DataFrame) -> DataFrame:
    """Bag union of the pairs completed by movies and by ratings, duplicates kept.

    The two inputs come from one shared state, so no pair is in both.
    """
    return (on_movie.withColumn("side", F.lit(logs.LEFT))
            .unionByName(on_rating.withColumn("side", F.lit(logs.RIGHT)))
            .select("key", "title", "score", "side", "partition", "offset", "ts",
                    "partner_partition", "partner_offset"))


def enrich_rating(arr: DataFrame) -> DataFrame:
    """Each matched movie with the score as its rating, and the rating it came with."""
    return pairs(arr).select(
        "key", F.col("pair_title").alias("title"), F.col("pair_score").alias("rating"),
        pair_arrived_rating().alias("arrived_rating"), "side", "partition", "offset")


def carry_metadata(arr: DataFrame) -> DataFrame:
    """Completing record's metadata (which the output carries) and the partner's position."""
    return pairs(arr).select(
        "side", "partition", "offset", "ts", "headers",
        F.col("prev_side").alias("partner_side"),
        F.col("prev_partition").alias("partner_partition"),
        F.col("prev_offset").alias("partner_offset"),
        F.col("prev_ts").alias("partner_ts"))


def threshold_filter(arr: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The keep/drop decision for every pair: score strictly above the threshold."""
    return pairs(arr).select(
        "key", "side", "partition", "offset", F.col("pair_score").alias("score"),
        (F.col("pair_score") > threshold).alias("passed"))


def rated_movies(arr: DataFrame, threshold: int = THRESHOLD,
                 on_conflict: str = "error") -> DataFrame:
    """The flagship output: matched movies rated above the threshold.

    The rating is the matched score; timestamp, position and headers are the
    completing record's. The threshold applies after pairing, as a low score
    still uses up both records. With ``on_conflict='error'`` (the default,
    strict setting) the run fails at the first tombstone conflict.
    """
    return (pairs(arr, on_conflict)
            .where(F.col("pair_score") > threshold)
            .select("key", F.col("pair_title").alias("title"),
                    F.col("pair_score").alias("rating"),
                    "side", "ts", "partition", "offset", "headers"))


def censored_movies(arr: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Matched movies that the threshold withholds (score at or below it)."""
    return (pairs(arr).where(F.col("pair_score") <= threshold)
            .select("key", F.col("pair_title").alias("title"),
                    F.col("pair_score").alias("rating"),
                    "side", "partition", "offset", "ts"))


def threshold_sweep(arr: DataFrame, thresholds: Sequence[int] = range(0, 101, 10)) -> DataFrame:
    """How many pairs pass at each threshold, from one pass over the pairs."""
    thresholds = list(thresholds)
    counts = pairs(arr).agg(*[
        F.count_if(F.col("pair_score") > t).alias(f"p{i}") for i, t in enumerate(thresholds)])
    stack = ", ".join(f"{t}, p{i}" for i, t in enumerate(thresholds))
    return counts.selectExpr(
        f"stack({len(thresholds)}, {stack}) as (threshold, passing)").select(
        F.col("threshold").cast("int"), F.col("passing").cast("long"))


def pending_records(arr: DataFrame) -> DataFrame:
    """Every record still waiting at the end: at most one per key."""
    return co.pending_of(arr).select("key", "side", "ts", "partition", "offset")


def pending_movies(arr: DataFrame) -> DataFrame:
    """Movies still waiting for a rating: the newest unmatched movie per key."""
    return (co.pending_of(arr).where(_is_left())
            .select("key", "title", "rating", "ts", "partition", "offset"))


def pending_ratings(arr: DataFrame) -> DataFrame:
    """Ratings still waiting for a movie: the newest unmatched rating per key."""
    return (co.pending_of(arr).where(~_is_left())
            .select("key", "movie_id", "score", "ts", "partition", "offset"))


def retract_tombstones(arr: DataFrame) -> DataFrame:
    """What each keyed tombstone did: withdrew, nothing, or conflict."""
    return (arr.where(F.col("is_tombstone"))
            .select("side", "partition", "offset", "key", "ts", "outcome"))


def tombstone_conflicts(arr: DataFrame) -> DataFrame:
    """Tombstones that met a waiting record of the other side, with that record."""
    return (arr.where(F.col("outcome") == co.CONFLICT)
            .select("key", "side", "partition", "offset", "ts",
                    F.col("prev_partition").alias("dropped_partition"),
                    F.col("prev_offset").alias("dropped_offset"),
                    F.col("prev_ts").alias("dropped_ts")))


def keyless_records(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Records without a key, one per log position; the pairing ignores them."""
    recs = logs.log_records(movie_log, rating_log).where(F.col("key").isNull())
    return logs.distinct_positions(recs, ["side", "partition", "offset"])


def record_outcomes(arr: DataFrame, movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Every record of both logs with what its arrival did, keyless ones included."""
    cols = ["side", "partition", "offset", "key", "ts"]
    keyless = keyless_records(movie_log, rating_log).select(
        *cols, F.lit(co.NO_KEY).alias("outcome"))
    return arr.select(*cols, "outcome").unionByName(keyless)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Records per side, UTC day and arrival outcome, keyless records included.

    A monitoring view of the pairing: a rise in conflicts, withdrawals or
    replaced waiters shows up on the day it happens. One aggregation,
    combined map-side.
    """
    return (outcomes.groupBy("side", logs.utc_day("ts").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("records")))


def _total_order() -> list[Column]:
    return [F.col("ts"), F.col("side"), F.col("partition"), F.col("offset")]


def oldest_pending(arr: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` waiting records that have waited longest, ranked."""
    top = pending_records(arr).orderBy(*_total_order()).limit(n)
    # The ranking window sees only the ``n`` rows the top-k left.
    return top.select(
        F.row_number().over(Window.orderBy(*_total_order())).cast("int").alias("rank"),
        "key", "side", "ts", "partition", "offset")


def pending_backlog_by_day(arr: DataFrame) -> DataFrame:
    """Waiting records counted by side and the UTC day they arrived."""
    return (pending_records(arr)
            .groupBy("side", logs.utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("waiting")))


AGE_BUCKETS = (("under_1h", 3_600), ("1h_to_1d", 86_400), ("1d_to_7d", 7 * 86_400),
               ("7d_or_more", None))


def pending_age_histogram(arr: DataFrame, as_of_us: int) -> DataFrame:
    """Waiting records per side and age bucket at ``as_of_us`` (epoch microseconds,
    the logs' latest ts).

    Shows how long the state has been holding records: a growing tail of old
    waiters means keys whose partner never comes.
    """
    age = (F.lit(as_of_us) - F.unix_micros("ts")) / 1_000_000
    bucket = F.when(F.lit(False), F.lit(None))
    for name, limit in AGE_BUCKETS:
        bucket = bucket.when(age < limit, F.lit(name)) if limit else bucket.otherwise(F.lit(name))
    return (pending_records(arr).groupBy("side", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("waiting"), F.min("ts").alias("oldest_ts")))


def current_rated_movies(rated: DataFrame) -> DataFrame:
    """Per key, the latest rated movie emitted, and how many were emitted.

    One aggregation: ``max_by`` over the processing order picks the latest row
    with a map-side partial aggregate, so a hot key costs no single large task.
    """
    order = F.struct("ts", "side", "offset", "partition")
    latest = F.max_by(F.struct("title", "rating", "ts"), order)
    return (rated.groupBy("key")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("emitted"))
            .select("key", "_l.title", "_l.rating", "_l.ts", "emitted"))


def match_latency(arr: DataFrame) -> DataFrame:
    """Per pair, how long the first record waited, in whole milliseconds."""
    waited = F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1000).cast("long")
    return pairs(arr).select("side", "partition", "offset", "key", waited.alias("waited_ms"))


def match_latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 waiting time per completing side, one pass.

    ``percentile_approx`` keeps a bounded summary per group with rank error
    about ``1/accuracy`` of the group size, and returns values that occur.
    """
    q = F.percentile_approx("waited_ms", [0.5, 0.9, 0.99], accuracy)
    return (latency.groupBy("side")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("side", "pairs",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def daily_match_stats(arr: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per UTC day: pairs formed, passed and censored, and tombstone conflicts."""
    score = pair_score()
    paired = F.col("outcome") == co.PAIRED
    return (arr.where(F.col("outcome").isin(co.PAIRED, co.CONFLICT))
            .groupBy(logs.utc_day("ts").alias("day"))
            .agg(F.count_if(paired).alias("pairs"),
                 F.count_if(paired & (score > threshold)).alias("passed"),
                 F.count_if(paired & (score <= threshold)).alias("censored"),
                 F.count_if(F.col("outcome") == co.CONFLICT).alias("conflicts")))


def key_match_counts(arr: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per key with pairs: how many, how many passed, first and last completion."""
    return (pairs(arr).groupBy("key")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("pair_score") > threshold).alias("passed"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def top_rated_keys(rated: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most rated movies, ties by key."""
    order = [F.col("rated").desc(), F.col("key").asc()]
    top = (rated.groupBy("key").agg(F.count(F.lit(1)).alias("rated"))
           .orderBy(*order).limit(n))
    # The ranking window sees only the ``n`` rows the top-k left.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "rated")
