"""Frames that could not be decoded at first are paired once their schemas are known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oncepair.plans import pairing, quarantine, wire
from oncepair.sources import logs
from sequential_model import default_order, walk


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_replay_pairs_what_can_be_decoded_by_now(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    wire_log, registry = logs.read_wire_log(spark, folder), logs.read_schema_registry(spark, folder)
    found = quarantine.replay_quarantine(spark, wire_log, registry, scratch).collect()

    # The same by a walk over single records: first those that the old schemas decode, then the rest.
    decoded = [wire.classify_frames(wire_log, known).where("status in ('ok', 'tombstone')").select(
        "topic", "partition", "offset", "ts", "key", "value", "title", "score").collect()
        for known in (registry.where("version = 1"), registry)]
    first = {r[:3] for r in decoded[0]}
    records = [{**r.asDict(), "side": "L" if r.topic == "movies" else "R", "is_tombstone": r.value is None,
                "key": None if r.key is None else bytes(r.key), "run": 1 if r[:3] in first else 2}
               for r in decoded[1] if r.topic in ("movies", "ratings")]
    _, pairs, _ = walk(records, lambda r: (r["run"], *default_order(r)))
    expected = set()
    for done, waited in pairs:
        movie, rating = (done, waited) if done["side"] == "L" else (waited, done)
        if rating["score"] > pairing.THRESHOLD:
            expected.add((done["run"], done["topic"], done["partition"], done["offset"], done["ts"],
                          done["key"], movie["title"], rating["score"]))
    assert {(*r[:5], bytes(r.key), r.title, r.rating) for r in found} == expected
    assert len(found) == len(expected) and {r.run for r in found} == {1, 2}

    left = quarantine.read_quarantine(spark, scratch, 2).select(
        "topic", "partition", "offset", "ts", "reason", "schema_id")
    assert rows(left) == rows(wire.quarantine_bad_frames(wire_log, registry))
    quarantine.replay(spark, registry, scratch, 3)
    assert rows(quarantine.read_output(spark, scratch)) == sorted(map(repr, found))
    assert quarantine.read_quarantine(spark, scratch, 3).count() == left.count()


def test_nothing_is_left_when_all_schemas_are_known(spark, sf0001, scratch):
    registry = logs.read_schema_registry(spark, sf0001)
    good = wire.classify_frames(logs.read_wire_log(spark, sf0001), registry).where("status = 'ok'")
    found = quarantine.replay_quarantine(
        spark, good.select(*logs.WIRE_LOG_SCHEMA.names), registry.where(F.col("schema_id").isNotNull()),
        scratch, known_versions=99)
    assert {r.run for r in found.select("run").distinct().collect()} == {1}
    assert quarantine.read_quarantine(spark, scratch, 2).isEmpty()
