"""Validation and skew reports over the two logs, run before pairing.

All reports count records, not rows: rows equal in their log position are
copies of one record and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncepair.operators import log_order
from oncepair.sources import logs


def _sided(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Position, key and ts of both logs, tagged by side."""
    cols = ["key", "ts", "partition", "offset"]
    return (movie_log.select(F.lit(logs.LEFT).alias("side"), *cols)
            .unionByName(rating_log.select(F.lit(logs.RIGHT).alias("side"), *cols)))


def _keyed_records(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    return logs.distinct_positions(
        _sided(movie_log, rating_log).where(F.col("key").isNotNull()),
        ["side", "partition", "offset"])


def interleave_logs(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Every record with the running timestamp that a log reader orders it by."""
    return (log_order.running_max_ts(_sided(movie_log, rating_log))
            .select("side", "partition", "offset", "key", "ts", "order_ts"))


def late_records(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Records stamped earlier than a record appended before them in the partition."""
    return (log_order.late_flagged(_sided(movie_log, rating_log))
            .where(F.col("lateness_ms").isNotNull())
            .select("side", "partition", "offset", "key", "ts",
                    "max_earlier_ts", "lateness_ms"))


def hot_keys(movie_log: DataFrame, rating_log: DataFrame, n: int = 10) -> DataFrame:
    """Per side, the ``n`` keys with the most records and their share.

    Per-key counts come from a map-side combined aggregation; the top ``n``
    per side is a bounded top-k, never a sort of all keys in one task.
    """
    counts = (_keyed_records(movie_log, rating_log)
              .groupBy("side", "key").agg(F.count(F.lit(1)).alias("records")))
    totals = counts.groupBy("side").agg(F.sum("records").alias("_total"))
    order = [F.col("records").desc(), F.col("key").asc()]
    tops = None
    for side in (logs.LEFT, logs.RIGHT):
        top = counts.where(F.col("side") == side).orderBy(*order).limit(n)
        # The ranking window sees only the ``n`` rows the top-k left.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        tops = ranked if tops is None else tops.unionByName(ranked)
    # ``totals`` has one row per side: two rows at most.
    return (tops.join(F.broadcast(totals), "side")
            .select("side", "rank", "key", "records",
                    (F.col("records") / F.col("_total")).cast("double").alias("share")))


def approx_hot_keys(movie_log: DataFrame, rating_log: DataFrame,
                    report_share: float = 0.0075, most_keys: int = 200,
                    counters: int = 10_000) -> DataFrame:
    """Heavy-hitter keys per side, from one mergeable bounded-memory sketch each.

    Keys whose estimate reaches ``report_share`` of the side's keyed records
    are reported; at most 1 / ``report_share`` keys can. An estimate is off by
    at most the side's records / ``counters``, so every key holding 1% is
    reported and none under 0.5% is.
    """
    tops = (_keyed_records(movie_log, rating_log).groupBy("side")
            .agg(F.expr(f"approx_top_k(key, {most_keys}, {counters})").alias("_top"),
                 F.count(F.lit(1)).alias("_n")))
    return (tops.select("side", "_n", F.inline("_top").alias("key", "records"))
            .where(F.col("records") >= F.col("_n") * report_share)
            .select("side", "key", F.col("records").cast("long")))


def approx_keys_per_day(movie_log: DataFrame, rating_log: DataFrame,
                        rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per side and UTC day (HyperLogLog++, ~1% error).

    Copies share their key, so no de-duplication pass is needed; partial
    sketches merge map-side.
    """
    return (_sided(movie_log, rating_log).where(F.col("key").isNotNull())
            .groupBy("side", logs.utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("key", rsd).alias("keys")))


def _mismatch_kind() -> F.Column:
    return (F.when(F.col("movie_id") == "", F.lit("empty"))
            .when(F.lower("movie_id") == F.lower("key"), F.lit("case_only"))
            .otherwise(F.lit("other")))


def movie_id_mismatch(rating_log: DataFrame) -> DataFrame:
    """Ratings whose movieId differs from the record key, which pairing ignores."""
    # Copies are equal in every column, so the few mismatches can be found first.
    found = (rating_log.select("partition", "offset", "key",
                               F.col("value.movieId").alias("movie_id"), "ts")
             .where(F.col("movie_id") != F.col("key")))
    return logs.distinct_positions(found).withColumn("kind", _mismatch_kind())


QUALITY_RULES_LEFT = ["repeated_row", "null_key", "empty_key", "tombstone", "late",
                      "arrived_rated"]
QUALITY_RULES_RIGHT = ["repeated_row", "null_key", "empty_key", "tombstone", "late",
                       "movie_id_mismatch", "score_out_of_range"]


def log_quality_report(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Counts of repeated, keyless, empty-key, tombstone, late and odd records per side.

    One scan and one block shuffle per log: copies are removed and lateness
    found in the same offset-ordered window, then every rule is a conditional
    count in a single aggregation.
    """
    def one(df: DataFrame, side: str, extra: dict[str, F.Column]) -> DataFrame:
        flagged = log_order.late_flagged(df.withColumn("side", F.lit(side)),
                                         keep_copies=True)
        rules = {
            "null_key": F.col("key").isNull(),
            "empty_key": F.col("key") == "",
            "tombstone": F.col("value").isNull(),
            "late": F.col("lateness_ms").isNotNull(),
            **extra,
        }
        record = ~F.col("is_copy")
        both = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                           F.count_if(record).alias("_distinct"),
                           *[F.count_if(record & F.coalesce(c, F.lit(False))).alias(r)
                             for r, c in rules.items()])
        names = ["repeated_row", *rules]
        stack = ", ".join(f"'{r}', `{r}`" for r in names)
        return (both.withColumn("repeated_row", F.col("_rows") - F.col("_distinct"))
                .selectExpr(f"stack({len(names)}, {stack}) as (rule, records)")
                .select(F.lit(side).alias("side"), "rule",
                        F.col("records").cast("long")))

    movie_extra = {"arrived_rated": F.col("value.rating").isNotNull()}
    mid = F.col("value.movieId")
    score = F.col("value.score")
    rating_extra = {
        "movie_id_mismatch": F.col("key").isNotNull() & F.col("value").isNotNull()
        & (mid != F.col("key")),
        "score_out_of_range": (score < 0) | (score > 100),
    }
    return one(movie_log, logs.LEFT, movie_extra).unionByName(
        one(rating_log, logs.RIGHT, rating_extra))
