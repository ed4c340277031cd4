"""The pairing engine against the worked cases and a one-record-at-a-time model."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from log_cases import T0, build_logs
from oncepair.operators import consume_once as co
from oncepair.plans import pairing
from oncepair.sources import logs
from sequential_model import default_order, walk


def rated(spark, cases, on_conflict="discard", **engine):
    ml, rl = build_logs(spark, cases)
    arr = pairing.arrivals(ml, rl, **engine)
    rows = pairing.rated_movies(arr, on_conflict=on_conflict).collect()
    out = {}
    for r in rows:
        out.setdefault(r.key, []).append((r.offset, f"{r.title}={r.rating}@{r.offset}"))
    return {k: [s for _, s in sorted(v)] for k, v in out.items()}


def waiting(spark, cases, **engine):
    ml, rl = build_logs(spark, cases)
    arr = pairing.arrivals(ml, rl, **engine)
    rows = pairing.pending_records(arr).join(
        logs.log_records(ml, rl).select("key", "side", "offset", "title", "score"),
        ["key", "side", "offset"]).collect()
    return {r.key: (f"M:{r.title}" if r.side == "L" else f"R:{r.score}") for r in rows}


# Each case: arrivals, rated output after the threshold, record left waiting.
EDGE_CASES = {
    "movie first": (["M:a", "R:80"], ["a=80@2"], None),
    "rating first": (["R:80", "M:a"], ["a=80@2"], None),
    "at the threshold": (["M:a", "R:50"], [], None),
    "just above it": (["M:a", "R:51"], ["a=51@2"], None),
    "no range check": (["M:a", "R:-5", "M:b", "R:999"], ["b=999@4"], None),
    "latest movie wins": (["M:a", "M:b", "R:80"], ["b=80@3"], None),
    "latest rating wins": (["R:90", "R:60", "M:a"], ["a=60@3"], None),
    "low score replaces high": (["R:90", "R:10", "M:a"], [], None),
    "movie is used once": (["M:a", "R:80", "R:90"], ["a=80@2"], "R:90"),
    "rating is used once": (["R:80", "M:a", "M:b"], ["a=80@2"], "M:b"),
    "low score uses up the movie": (["M:a", "R:10", "R:90"], [], "R:90"),
    "rematch other way round": (["M:a", "R:80", "R:90", "M:b"], ["a=80@2", "b=90@4"], None),
    "duplicates are kept": (["M:a", "R:80", "M:a", "R:80"], ["a=80@2", "a=80@4"], None),
    "odd alternation": (["M:a", "R:60", "M:b", "R:70", "M:c"], ["a=60@2", "b=70@4"], "M:c"),
    "movie withdrawn": (["M:a", "M:-", "R:80"], [], "R:80"),
    "rating withdrawn": (["R:80", "R:-", "M:a"], [], "M:a"),
    "tombstone after a match": (["M:a", "R:80", "M:-"], ["a=80@2"], None),
    "movie tombstone conflict": (["R:80", "M:-"], [], None),
    "rating tombstone conflict": (["M:a", "R:-"], [], None),
    "arrived rated still waits": (["M:a/99", "R:70"], ["a=70@2"], None),
    "": (["M:e", "R:77"], ["e=77@2"], None),
}


@pytest.mark.parametrize("split_rows", [co.DEFAULT_SPLIT_ROWS, 1])
def test_edge_cases(spark, split_rows):
    cases = {name: arr for name, (arr, _, _) in EDGE_CASES.items()}
    got = rated(spark, cases, split_rows=split_rows)
    left = waiting(spark, cases, split_rows=split_rows)
    for name, (_, expected, waits) in EDGE_CASES.items():
        assert got.get(name, []) == expected, name
        assert left.get(name) == waits, name


def test_three_movies_then_their_ratings(spark):
    # Three unrated movies (made-up titles), then their ratings: only scores
    # above 50 come out.
    cases = {"A-ClassMovie": ["M:Best Movie Ever Made", "R:100"],
             "B-ClassMovie": ["M:Your Average Action Movie", "R:65"],
             "Z-ClassMovie": ["M:Complete Trash", "R:12"]}
    got = rated(spark, cases)
    assert got == {"A-ClassMovie": ["Best Movie Ever Made=100@2"],
                   "B-ClassMovie": ["Your Average Action Movie=65@2"]}


def test_conflicts_are_counted_while_pairing(spark, sf001):
    ml, rl = logs.read_movie_log(spark, sf001), logs.read_rating_log(spark, sf001)
    arr, counter = pairing.arrivals(ml, rl), Observation("conflicts")
    pairing.match_once(pairing.count_conflicts(arr, counter)).collect()
    assert counter.get["conflicts"] == pairing.tombstone_conflicts(arr).count() > 0


@pytest.mark.parametrize("case", ["movie tombstone conflict", "rating tombstone conflict"])
def test_conflict_fails_by_default(spark, case):
    ml, rl = build_logs(spark, {case: EDGE_CASES[case][0]})
    arr = pairing.arrivals(ml, rl)
    with pytest.raises(PySparkException, match="tombstone conflict"):
        pairing.rated_movies(arr).collect()
    with pytest.raises(PySparkException, match="tombstone conflict"):
        pairing.rated_movies(arr).count()


def test_null_keys_never_pair_and_empty_keys_do(spark):
    movies = [(None, ("a", None), T0, 0, 1, None), ("", ("e", None), T0, 0, 2, None)]
    ratings = [(None, ("x", 90), T0 + dt.timedelta(seconds=5), 0, 1, None),
               ("", ("", 90), T0 + dt.timedelta(seconds=5), 0, 2, None)]
    ml = spark.createDataFrame(movies, logs.MOVIE_LOG_SCHEMA)
    rl = spark.createDataFrame(ratings, logs.RATING_LOG_SCHEMA)
    arr = pairing.arrivals(ml, rl)
    out = pairing.rated_movies(arr, on_conflict="discard").collect()
    assert [(r.key, r.title, r.rating) for r in out] == [("", "e", 90)]
    assert pairing.pending_records(arr).count() == 0
    outcomes = pairing.record_outcomes(arr, ml, rl).groupBy("outcome").count().collect()
    assert dict((r.outcome, r["count"]) for r in outcomes) == {
        "no_key": 2, "stored": 1, "paired": 1}


def test_movie_id_is_ignored_and_keys_compare_exactly(spark):
    # Keys that differ only by case, a trailing space or a no-break space are distinct.
    movies = [("k", ("a", None), T0, 0, 1, None), ("K", ("b", None), T0, 0, 2, None),
              ("k ", ("c", None), T0, 0, 3, None), ("k ", ("d", None), T0, 0, 4, None)]
    ratings = [("k", ("other-id", 60), T0 + dt.timedelta(seconds=1), 0, 1, None)]
    arr = pairing.arrivals(spark.createDataFrame(movies, logs.MOVIE_LOG_SCHEMA),
                           spark.createDataFrame(ratings, logs.RATING_LOG_SCHEMA))
    out = pairing.match_once(arr).collect()
    assert [(r.key, r.title, r.score) for r in out] == [("k", "a", 60)]


def test_completing_record_keeps_its_own_older_timestamp(spark):
    # Processing order comes from order_by; the output carries the completing
    # record's own ts even when it is older than its partner's.
    movies = [("k", ("a", None), T0 + dt.timedelta(hours=1), 0, 1, None)]
    ratings = [("k", ("k", 70), T0, 0, 9, None)]
    ml = spark.createDataFrame(movies, logs.MOVIE_LOG_SCHEMA)
    rl = spark.createDataFrame(ratings, logs.RATING_LOG_SCHEMA)
    recs = logs.log_records(ml, rl).withColumn(
        "arrival", F.when(F.col("side") == "L", 1).otherwise(2))
    arr = co.annotate_arrivals(recs, order_by=["arrival", "side", "offset", "partition"])
    r = pairing.rated_movies(arr, on_conflict="discard").collect()[0]
    naive = T0.replace(tzinfo=None)
    assert (r.side, r.ts, r.rating) == ("R", naive, 70)
    meta = pairing.carry_metadata(arr).collect()[0]
    assert meta.partner_ts == naive + dt.timedelta(hours=1)


def test_headers_survive_exactly(spark):
    # Made-up headers: repeated names, arbitrary bytes and a null list.
    def headers(key, n):
        if n == 2 and key == "h2":
            return None
        return [("trace", bytes([0, 255, n])), ("trace", b"\x00"), ("retry", b"1")]
    ml, rl = build_logs(spark, {"h1": ["M:a", "R:80"], "h2": ["M:b", "R:90"]}, headers)
    out = {r.key: r.headers for r in
           pairing.rated_movies(pairing.arrivals(ml, rl), on_conflict="discard").collect()}
    assert [tuple(h) for h in out["h1"]] == [("trace", bytes([0, 255, 2])),
                                              ("trace", b"\x00"), ("retry", b"1")]
    assert out["h2"] is None


def test_copies_of_a_record_count_once(spark):
    ml, rl = build_logs(spark, {"c": ["M:a", "R:80", "R:90"]})
    arr = pairing.arrivals(ml.unionByName(ml), rl.unionByName(rl).unionByName(rl))
    assert [r.score for r in pairing.match_once(arr).collect()] == [80]
    assert pairing.pending_ratings(arr).collect()[0].score == 90


def _sequence_cases(max_len: int) -> dict[str, list[str]]:
    tokens = ["M:m", "R:70", "M:-", "R:-"]
    cases = {}
    for n in range(1, max_len + 1):
        for seq in itertools.product(tokens, repeat=n):
            cases["|".join(seq)] = list(seq)
    return cases


@pytest.mark.parametrize("split_rows", [co.DEFAULT_SPLIT_ROWS, 2])
def test_all_short_sequences_match_the_model(spark, split_rows):
    cases = _sequence_cases(5)
    ml, rl = build_logs(spark, cases)
    arr = pairing.arrivals(ml, rl, split_rows=split_rows)
    got = {(r.side, r.partition, r.offset): (r.outcome, r.prev_offset)
           for r in arr.select("side", "partition", "offset", "outcome", "prev_offset").collect()}
    records = [r.asDict() for r in logs.log_records(ml, rl)
               .select("key", "side", "is_tombstone", "ts", "partition", "offset").collect()]
    outcomes, pairs, pending = walk(records, default_order)
    for r in records:
        assert got[(r["side"], r["partition"], r["offset"])][0] == outcomes[id(r)], r
    for c, w in pairs:
        assert got[(c["side"], c["partition"], c["offset"])][1] == w["offset"]
    assert pairing.pending_records(arr).count() == len(pending)


record_st = st.tuples(
    st.sampled_from(["a", "b", "", "A", None]),
    st.sampled_from(["L", "R"]),
    st.booleans(),
    st.integers(0, 6),
    st.integers(0, 2),
    st.integers(-5, 120),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(record_st, min_size=1, max_size=40), st.sampled_from([co.DEFAULT_SPLIT_ROWS, 3]))
def test_random_logs_match_the_model(spark, rows, split_rows):
    # Timestamps tie often; offsets are unique per side and partition.
    movies, ratings, records = [], [], []
    counters = {}
    for key, side, tomb, tsec, part, score in rows:
        off = counters.setdefault((side, part), 0)
        counters[(side, part)] = off + 1
        ts = T0 + dt.timedelta(seconds=tsec)
        if side == "L":
            movies.append((key, None if tomb else (f"t{off}", None), ts, part, off, None))
        else:
            ratings.append((key, None if tomb else (key or "", score), ts, part, off, None))
        records.append({"key": key, "side": side, "is_tombstone": tomb, "ts": ts,
                        "partition": part, "offset": off})
    ml = spark.createDataFrame(movies, logs.MOVIE_LOG_SCHEMA)
    rl = spark.createDataFrame(ratings, logs.RATING_LOG_SCHEMA)
    arr = pairing.arrivals(ml.unionByName(ml.limit(3)), rl, split_rows=split_rows)
    got = {(r.side, r.partition, r.offset): r.outcome
           for r in arr.select("side", "partition", "offset", "outcome").collect()}
    outcomes, pairs, pending = walk(records, default_order)
    for r in records:
        if r["key"] is not None:
            assert got[(r["side"], r["partition"], r["offset"])] == outcomes[id(r)]
    assert len(got) == sum(1 for r in records if r["key"] is not None)
    assert pairing.pending_records(arr).count() == len(pending)
