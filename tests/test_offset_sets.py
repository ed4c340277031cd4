"""Handled log positions as intervals, against sets of single positions."""

from __future__ import annotations

import random

from oncepair.operators import offset_sets


def test_intervals_hold_the_positions_given_so_far(spark, monkeypatch):
    monkeypatch.setattr(offset_sets, "BLOCK_OFFSETS", 50)
    rng, seen = random.Random(3), set()
    handled = spark.createDataFrame([], offset_sets.SCHEMA)
    for _ in range(4):
        landed = {(rng.choice("LR"), rng.randrange(2), rng.randrange(160)) for _ in range(150)}
        rows = spark.createDataFrame([(*place, "x") for place in landed],
                                     "side string, partition int, offset long, title string")
        new = {tuple(r)[:3] for r in offset_sets.not_handled(rows, handled).collect()}
        assert new == landed - seen
        fresh = spark.createDataFrame([(*place, "x") for place in new], rows.schema)
        intervals = offset_sets.with_positions(handled, fresh).collect()
        seen |= landed
        assert {(r.side, r.partition, i) for r in intervals for i in range(r.first, r.last + 1)} == seen
        gaps = sum((side, part, at - 1) not in seen or at % 50 == 0 for side, part, at in seen)
        assert len(intervals) == gaps
        handled = spark.createDataFrame(intervals, offset_sets.SCHEMA)
