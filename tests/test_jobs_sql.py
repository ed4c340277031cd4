"""Every job that has reference SQL equals it on the landed tables.

The reference SQL walks each key one record at a time (a recursive query), a
different formulation from the engine's windows.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from oncepair import jobs
from oncepair.plans import log_quality_sql as lq
from oncepair.plans import pairing_sql as ps

TABLES = ["movie_log", "rating_log", "wire_log", "schema_registry"]

CHECKS = {
    "scan_movies": (jobs.scan_movies, ps.SCAN_MOVIES_SQL),
    "scan_ratings": (jobs.scan_ratings, ps.SCAN_RATINGS_SQL),
    "drop_null_keys": (jobs.drop_null_keys, ps.DROP_NULL_KEYS_SQL),
    "match_once": (jobs.match_once, ps.MATCH_ONCE_SQL),
    "merge_matches": (jobs.merge_matches, ps.MATCH_ONCE_SQL),
    "match_on_movie": (jobs.match_on_movie, ps.MATCH_ON_MOVIE_SQL),
    "match_on_rating": (jobs.match_on_rating, ps.MATCH_ON_RATING_SQL),
    "enrich_rating": (jobs.enrich_rating, ps.ENRICH_RATING_SQL),
    "carry_metadata": (jobs.carry_metadata, ps.CARRY_METADATA_SQL),
    "threshold_filter": (jobs.threshold_filter, ps.THRESHOLD_FILTER_SQL),
    "censored_movies": (jobs.censored_movies, ps.CENSORED_MOVIES_SQL),
    "threshold_sweep": (jobs.threshold_sweep, ps.THRESHOLD_SWEEP_SQL),
    "rated_movies": (jobs.rated_movies, ps.RATED_MOVIES_SQL),
    "current_rated_movies": (jobs.current_rated_movies, ps.CURRENT_RATED_MOVIES_SQL),
    "top_rated_keys": (jobs.top_rated_keys, ps.TOP_RATED_KEYS_SQL),
    "pending_records": (jobs.pending_records, ps.PENDING_RECORDS_SQL),
    "pending_movies": (jobs.pending_movies, ps.PENDING_MOVIES_SQL),
    "pending_ratings": (jobs.pending_ratings, ps.PENDING_RATINGS_SQL),
    "oldest_pending": (jobs.oldest_pending, ps.OLDEST_PENDING_SQL),
    "pending_backlog_by_day": (jobs.pending_backlog_by_day, ps.PENDING_BACKLOG_BY_DAY_SQL),
    "pending_age_histogram": (jobs.pending_age_histogram, ps.PENDING_AGE_HISTOGRAM_SQL),
    "retract_tombstones": (jobs.retract_tombstones, ps.RETRACT_TOMBSTONES_SQL),
    "tombstone_conflicts": (jobs.tombstone_conflicts, ps.TOMBSTONE_CONFLICTS_SQL),
    "record_outcomes": (jobs.record_outcomes, ps.RECORD_OUTCOMES_SQL),
    "outcome_counts": (jobs.outcome_counts, ps.OUTCOME_COUNTS_SQL),
    "match_latency": (jobs.match_latency, ps.MATCH_LATENCY_SQL),
    "daily_match_stats": (jobs.daily_match_stats, ps.DAILY_MATCH_STATS_SQL),
    "key_match_counts": (jobs.key_match_counts, ps.KEY_MATCH_COUNTS_SQL),
    "sink_rated_movies": (jobs.sink_rated_movies, ps.RATED_MOVIES_SQL),
    "resume_match_once": (jobs.resume_match_once, ps.RESUME_MATCH_ONCE_SQL),
    "resume_rated_movies": (jobs.resume_rated_movies, ps.RESUME_RATED_MOVIES_SQL),
    "interleaved_rated_movies": (jobs.interleaved_rated_movies,
                                 ps.INTERLEAVED_RATED_MOVIES_SQL),
    "hot_keys": (jobs.hot_keys, lq.HOT_KEYS_SQL),
    "movie_id_mismatch": (jobs.movie_id_mismatch, lq.MOVIE_ID_MISMATCH_SQL),
    "log_quality_report": (jobs.log_quality_report, lq.LOG_QUALITY_REPORT_SQL),
    "interleave_logs": (jobs.interleave_logs, lq.INTERLEAVE_LOGS_SQL),
    "late_records": (jobs.late_records, lq.LATE_RECORDS_SQL),
    "stream_match_once": (jobs.stream_match_once, ps.MATCH_ONCE_SQL),
    "stream_rated_movies": (jobs.stream_rated_movies, ps.RATED_MOVIES_SQL),
    "stream_pending_records": (jobs.stream_pending_records, ps.PENDING_RECORDS_SQL),
    "stream_overdue_records": (jobs.stream_overdue_records, ps.OVERDUE_RECORDS_SQL),
    "stream_daily_match_stats": (jobs.stream_daily_match_stats, ps.DAILY_MATCH_STATS_SQL),
}

# Day-by-day runs make one run per day; they are checked on the smallest tables.
DAILY = {
    "daily_rated_movies": (jobs.daily_rated_movies, ps.DAILY_RATED_MOVIES_SQL),
    "upsert_pending_store": (jobs.upsert_pending_store, ps.PENDING_RECORDS_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark, folder, fn, sql):
    df = fn(spark, folder)
    rel = duck(folder).sql(sql)
    assert df.columns == rel.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_equals_reference_sql(spark, sf001, name):
    assert_same(spark, sf001, *CHECKS[name])


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_equals_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(spark, odd, *CHECKS[name])


@pytest.mark.parametrize("name", sorted(DAILY))
def test_daily_runs_equal_reference_sql(spark, sf0001, name):
    assert_same(spark, sf0001, *DAILY[name])


@pytest.mark.parametrize("split_rows", [300, 40])
def test_split_hot_keys_equal_reference_sql(spark, sf001, split_rows):
    # Small thresholds make many keys hot: sampled detection at 300, exact at 40.
    from oncepair.plans import pairing
    from oncepair.sources import logs

    def run(spark, folder):
        ml, rl = logs.read_movie_log(spark, folder), logs.read_rating_log(spark, folder)
        return pairing.match_once(pairing.arrivals(ml, rl, split_rows=split_rows))
    assert_same(spark, sf001, run, ps.MATCH_ONCE_SQL)
