"""Physical plan shape of the pairing: one key shuffle, no Python, pruned scans."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from oncepair.plans import log_quality, pairing
from oncepair.sources import logs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairing_is_one_shuffle_without_python(spark, sf001):
    ml, rl = logs.read_movie_log(spark, sf001), logs.read_rating_log(spark, sf001)
    plan = plan_of(pairing.rated_movies(pairing.arrivals(ml, rl), on_conflict="discard"))
    assert plan.count("Exchange hashpartitioning(key") == 1
    assert "Exchange" not in plan.replace("Exchange hashpartitioning(key", "")
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan
    assert "PushedFilters: [IsNotNull(key)]" in plan


def test_unused_columns_are_not_read(spark, sf001):
    ml, rl = logs.read_movie_log(spark, sf001), logs.read_rating_log(spark, sf001)
    plan = plan_of(pairing.pending_records(pairing.arrivals(ml, rl)))
    assert "headers" not in plan


def test_hot_keys_are_split_behind_broadcasts(spark, sf001):
    ml, rl = logs.read_movie_log(spark, sf001), logs.read_rating_log(spark, sf001)
    matched = pairing.match_once(pairing.arrivals(ml, rl, split_rows=500))
    first = plan_of(matched)
    matched.collect()
    final = plan_of(matched).split("== Initial Plan ==")[0]
    for plan in (first, final):
        assert plan.count("BroadcastHashJoin") == 3
        assert "SortMergeJoin" not in plan
        # Records are shuffled by key and chunk; by key alone, only the summary of the chunks is.
        chunks = re.findall(r"Exchange hashpartitioning\(key#\d+(, _chunk#\d+L)?, ", plan)
        assert sum(map(bool, chunks)) >= 2
        assert chunks.count("") == 1


def test_a_hot_key_spreads_over_tasks(spark, sf001):
    ml, rl = logs.read_movie_log(spark, sf001), logs.read_rating_log(spark, sf001)
    per_task = lambda split: [r["count"] for r in pairing.arrivals(ml, rl, split_rows=split)
                              .groupBy(F.spark_partition_id(), "key").count().collect()]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so that the small test tables are not put into one task
    try:
        assert max(per_task(50)) < max(per_task(0)) / 3
    finally:
        spark.conf.set(coalesce, "true")


def test_quality_report_is_jvm_only_and_reads_needed_columns(spark, sf001):
    ml, rl = logs.read_movie_log(spark, sf001), logs.read_rating_log(spark, sf001)
    plan = plan_of(log_quality.log_quality_report(ml, rl))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python_node not in plan
    assert "headers" not in plan
