"""Continuous jobs equal their batch forms, over several micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from log_cases import build_logs
from oncepair.plans import pairing, wire
from oncepair.sources import logs
from oncepair.streaming import runs, topics

CUTS = [dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc) for d in (8, 15, 22)]


def land_in_slices(df, folder, cuts=CUTS, upto=None):
    """Write a table as one file per ts slice, oldest first."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        if upto is not None and i >= upto:
            break
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("ts") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("ts") < F.lit(bounds[i + 1]))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def landed(spark, sf0001, scratch):
    ml, rl = logs.read_movie_log(spark, sf0001), logs.read_rating_log(spark, sf0001)
    land_in_slices(ml, f"{scratch}/movies")
    land_in_slices(rl, f"{scratch}/ratings")
    return ml, rl, f"{scratch}/movies", f"{scratch}/ratings", scratch


def test_stream_equals_batch_over_many_micro_batches(spark, landed):
    ml, rl, msrc, rsrc, scratch = landed
    got = runs.stream_rated_movies(spark, msrc, rsrc, f"{scratch}/out", max_files_per_trigger=1)
    want = pairing.rated_movies(pairing.arrivals(ml, rl), on_conflict="discard")
    assert rows(got) == rows(want)


def test_waiting_state_equals_pending_records(spark, landed):
    ml, rl, msrc, rsrc, scratch = landed
    got = runs.stream_pending_records(spark, msrc, rsrc, f"{scratch}/out", max_files_per_trigger=1)
    want = pairing.pending_records(pairing.arrivals(ml, rl))
    assert rows(got) == rows(want)


def test_overdue_records_are_told_of_once_while_they_wait(spark, scratch):
    # The n-th arrival comes n seconds after the start, in a micro-batch of its own.
    ml, rl = build_logs(spark, {"clock": ["M:-"] * 6, "waits": ["M:a"], "pairs_late": ["M:a", "M:-", "R:80"],
                                "replaced": ["M:a", "M:b"], "last": ["M:-", "M:-", "M:-", "R:9"]})
    gone = (F.col("key") == "pairs_late") & (F.col("offset") == 2)  # so that a gap lies between the others
    ml = ml.where(~gone).withColumn("key", F.expr("nullif(key, 'clock')"))
    found = []
    for n in range(1, 7):
        ml.where(F.col("offset") == n).write.mode("append").parquet(f"{scratch}/m")
        rl.where(F.col("offset") == n).write.mode("append").parquet(f"{scratch}/r")
        got = runs.stream_overdue_records(spark, f"{scratch}/m", f"{scratch}/r", f"{scratch}/out",
                                          limit=dt.timedelta(seconds=2))
        found.append(sorted((r["key"], r["offset"]) for r in got.collect()))
    third = [("pairs_late", 1), ("waits", 1)]
    fourth = sorted([*third, ("replaced", 2)])
    assert found == [[], [], third, fourth, fourth, sorted([*fourth, ("last", 4)])]


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, sf0001, scratch):
    ml, rl = logs.read_movie_log(spark, sf0001), logs.read_rating_log(spark, sf0001)
    msrc, rsrc = f"{scratch}/movies", f"{scratch}/ratings"
    land_in_slices(ml, msrc, upto=2)
    land_in_slices(rl, rsrc, upto=2)
    runs.stream_rated_movies(spark, msrc, rsrc, f"{scratch}/out", max_files_per_trigger=1)
    bounds = [CUTS[1]]
    ml.where(F.col("ts") >= F.lit(bounds[0])).write.mode("append").parquet(msrc)
    rl.where(F.col("ts") >= F.lit(bounds[0])).write.mode("append").parquet(rsrc)
    got = runs.stream_rated_movies(spark, msrc, rsrc, f"{scratch}/out")
    want = pairing.rated_movies(pairing.arrivals(ml, rl), on_conflict="discard")
    assert rows(got) == rows(want)


def test_daily_counts_stream_equals_batch(spark, landed):
    ml, rl, msrc, rsrc, scratch = landed
    got = runs.stream_daily_match_stats(spark, msrc, rsrc, f"{scratch}/out",
                                        max_files_per_trigger=1)
    assert rows(got) == rows(pairing.daily_match_stats(pairing.arrivals(ml, rl)))


def test_wire_streams_equal_batch(spark, sf0001, scratch):
    wl, reg = logs.read_wire_log(spark, sf0001), logs.read_schema_registry(spark, sf0001)
    src = f"{scratch}/wire"
    land_in_slices(wl, src)
    decoded = runs.stream_decode_records(spark, src, reg, f"{scratch}/dec",
                                         max_files_per_trigger=1)
    assert rows(decoded) == rows(wire.decode_records(wl, reg, on_bad_frame="quarantine"))
    quarantine = spark.read.parquet(f"{scratch}/dec/quarantine").drop("batch")
    bad = rows(wire.quarantine_bad_frames(wl, reg))
    assert rows(quarantine) == bad
    framed = runs.stream_wire_rated_movies(spark, src, reg, f"{scratch}/rated",
                                           max_files_per_trigger=1)
    assert rows(framed) == rows(wire.wire_rated_movies(wl, reg, on_bad_frame="quarantine"))
    assert rows(spark.read.parquet(f"{scratch}/rated/quarantine/sink")) == bad


def test_topic_replay_publishes_each_rated_movie_with_its_origin(spark, sf0001, scratch):
    wl, reg = logs.read_wire_log(spark, sf0001), logs.read_schema_registry(spark, sf0001)
    src = f"{scratch}/wire"
    land_in_slices(wl, src)
    published = topics.topic_rated_movies(spark, reg, f"{scratch}/topic", landed_topics=src)
    batch = wire.wire_rated_movies(wl, reg, on_bad_frame="quarantine")
    assert rows(published, ["key", "value"]) == rows(batch, ["key", "value"])
    origins = [dict((h.key, bytes(h.value)) for h in r.headers)[topics.ORIGIN_HEADER]
               for r in published.collect()]
    assert len(set(origins)) == len(origins) == batch.count()
    assert {r.topic for r in published.collect()} == {"rated_movies"}


def test_edge_cases_stream_as_in_batch(spark, scratch):
    from test_engine import EDGE_CASES
    cases = {name: arr for name, (arr, _, _) in EDGE_CASES.items()}
    ml, rl = build_logs(spark, cases)
    # Each arrival index lands in its own file, so every micro-batch advances
    # every key by one record.
    for n in range(1, 6):
        ml.where(F.col("offset") == n).write.mode("append").parquet(f"{scratch}/m")
        rl.where(F.col("offset") == n).write.mode("append").parquet(f"{scratch}/r")
    got = runs.stream_match_once(spark, f"{scratch}/m", f"{scratch}/r", f"{scratch}/out", max_files_per_trigger=1)
    assert rows(got) == rows(pairing.match_once(pairing.arrivals(ml, rl)))


def test_strict_stream_stops_at_a_conflict(spark, scratch):
    ml, rl = build_logs(spark, {"ok": ["M:a", "R:80"], "clash": ["R:80", "M:-"]})
    ml.write.parquet(f"{scratch}/m")
    rl.write.parquet(f"{scratch}/r")
    with pytest.raises(Exception, match="tombstone conflict"):
        runs.stream_rated_movies(spark, f"{scratch}/m", f"{scratch}/r", f"{scratch}/out",
                                 on_conflict="error")


def test_crash_between_output_and_commit_repeats_nothing(spark, landed):
    ml, rl, msrc, rsrc, scratch = landed
    runs.stream_rated_movies(spark, msrc, rsrc, f"{scratch}/out", max_files_per_trigger=1)
    # Made-up failure: the last micro-batch wrote its output and state but was not committed.
    commits = f"{scratch}/out/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    got = runs.stream_rated_movies(spark, msrc, rsrc, f"{scratch}/out", max_files_per_trigger=1)
    want = pairing.rated_movies(pairing.arrivals(ml, rl), on_conflict="discard")
    assert rows(got) == rows(want)


def test_a_micro_batch_writes_only_the_keys_it_touches(spark, scratch):
    ml, rl = build_logs(spark, {f"k{i}": ["M:one", "M:two"] for i in range(200)})
    ml.where("offset = 1").write.parquet(f"{scratch}/m")
    rl.write.parquet(f"{scratch}/r")
    runs.stream_match_once(spark, f"{scratch}/m", f"{scratch}/r", f"{scratch}/out")
    ml.where("offset = 2 and key = 'k7'").write.mode("append").parquet(f"{scratch}/m")
    query = runs.start_rated_movies(spark, f"{scratch}/m", f"{scratch}/r", f"{scratch}/out", runs.NOW)
    query.awaitTermination()
    pairing_state = [p for p in query.recentProgress if p["numInputRows"]][-1]["stateOperators"][0]
    assert (pairing_state["numRowsTotal"], pairing_state["numRowsUpdated"]) == (200, 1)
    waiting = {r.key: r.title for r in runs.read_waiting(spark, f"{scratch}/out").collect()}
    assert len(waiting) == 200 and waiting["k7"] == "two" and waiting["k8"] == "one"


def test_copies_and_late_records_of_later_batches(spark, scratch):
    ml, rl = build_logs(spark, {"a": ["M:one", "R:80", "M:two"], "b": ["M:x", "R:60"]})
    # Made-up landings: the rating of "a" lands again after it, with the next
    # movie; the rating of "b" lands late.
    landings = [(ml.where("offset = 1"), rl.where("key = 'a'")), (ml.where("offset = 3"), rl.where("key = 'a'")),
                (ml.where("offset = 3"), rl.where("key = 'b'"))]
    for i, (movies, ratings) in enumerate(landings):
        movies.coalesce(1).write.mode("append").parquet(f"{scratch}/movie_log.parquet")
        ratings.coalesce(1).write.mode("append").parquet(f"{scratch}/rating_log.parquet")
        got = runs.stream_match_once(spark, f"{scratch}/movie_log.parquet",
                                     f"{scratch}/rating_log.parquet", f"{scratch}/out")
    assert rows(got) == rows(pairing.match_once(pairing.arrivals(ml, rl)))
    waiting = runs.read_waiting(spark, f"{scratch}/out").collect()
    assert [(r.key, r.title) for r in waiting] == [("a", "two")]


def test_job_runs_until_it_is_stopped(spark, scratch):
    ml, rl = build_logs(spark, {"a": ["M:one", "R:80"], "b": ["R:70", "M:two"]})
    ml.write.parquet(f"{scratch}/m")
    rl.where("key = 'a'").write.parquet(f"{scratch}/r")
    query = runs.start_rated_movies(spark, f"{scratch}/m", f"{scratch}/r", f"{scratch}/out",
                                    {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
        rl.where("key = 'b'").write.mode("append").parquet(f"{scratch}/r")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(r.title for r in spark.read.parquet(f"{scratch}/out/sink").collect()) == ["one", "two"]


def test_a_stateful_step_gets_large_packs_a_few_at_a_time(spark, scratch):
    class Sizes(StatefulProcessor):
        def init(self, handle):
            pass

        def handleInputRows(self, key, chunks, timer):
            for chunk in chunks:
                yield pd.DataFrame({"size": [int(chunk["records"].str.len().sum())]})

        def close(self):
            pass

    packs = spark.range(40).selectExpr("0 as bucket", "cast(repeat('x', 1000000) as binary) as records")
    packs.coalesce(1).write.parquet(f"{scratch}/packs")
    stream = spark.readStream.schema(packs.schema).parquet(f"{scratch}/packs")
    sizes = stream.groupBy("bucket").transformWithStateInPandas(Sizes(), "size long", "append", "none")
    writer = sizes.writeStream.format("parquet").option("path", f"{scratch}/sizes")
    runs.start(spark, writer, f"{scratch}/checkpoint", runs.NOW).awaitTermination()
    found = [r["size"] for r in spark.read.parquet(f"{scratch}/sizes").collect()]
    assert sum(found) == 40_000_000 and max(found) <= 10_000_000
