"""Jobs over landings, against a model that takes one record at a time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from oncepair import jobs
from oncepair.sources import logs
from oncepair.streaming import runs
from test_streaming import land_in_slices, rows


def rated(landed, order) -> dict:
    """Title and score of every rated movie by completing record, and pairs, conflicts and waiters by landing."""
    first = {}
    for r in sorted(landed, key=lambda r: r.landing):
        first.setdefault((r.topic, r.partition, r.offset), r)
    waiting, found, counts = {}, {}, {}
    for r in sorted((r for r in first.values() if r.key is not None), key=order):
        other = waiting.pop(r.key, None)
        tally = counts.setdefault(r.landing, [0, 0, 0])
        if r.value is None:
            tally[1] += other is not None and other.topic != r.topic
        elif other is None or other.topic == r.topic:
            waiting[r.key] = r
        else:
            tally[0] += 1
            movie, rating = (r, other) if r.topic == "movies" else (other, r)
            if rating.value.score is not None and rating.value.score > 50:
                found[r.topic, r.partition, r.offset] = (movie.value.title, rating.value.score)
        tally[2] = len(waiting)
    return found, counts


IN_TIME = lambda r: (r.ts, r.topic, r.offset, r.partition)
AS_LANDED = lambda r: (r.landing, *IN_TIME(r))


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return logs.read_landed_log(spark, sf0001).collect()


def test_live_job_starts_before_the_first_landing_and_ignores_repeats(spark, sf0001, scratch, landed):
    table, source = logs.read_landed_log(spark, sf0001), f"{scratch}/landed_log"
    start = lambda: runs.start_live_rated_movies(spark, source, f"{scratch}/out", {"processingTime": "0 seconds"})
    query = start()
    assert runs.read_live_rated_movies(spark, f"{scratch}/out").count() == 0
    last = max(r.landing for r in landed)
    for low, high in ((0, 5), (5, 9), (0, 4), (9, last)):
        table.where(F.col("landing").between(low + 1, high)).write.mode("append").parquet(source)
        query.processAllAvailable()
        if high == 9:
            query.stop()
            query = start()
    query.stop()
    got = {(r.topic, r.partition, r.offset): (r.title, r.rating)
           for r in runs.read_live_rated_movies(spark, f"{scratch}/out").collect()}
    assert got == rated(landed, AS_LANDED)[0]


@pytest.fixture()
def sources(spark, sf0001, scratch):
    land_in_slices(logs.read_movie_log(spark, sf0001), f"{scratch}/movies")
    land_in_slices(logs.read_rating_log(spark, sf0001), f"{scratch}/ratings")
    return f"{scratch}/movies", f"{scratch}/ratings", f"{scratch}/out"


def test_streamed_outcomes_equal_the_audit(spark, sf0001, sources):
    got = runs.stream_record_outcomes(spark, *sources, max_files_per_trigger=1)
    assert rows(got) == rows(jobs.record_outcomes(spark, sf0001))
