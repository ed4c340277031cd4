"""Consume-once, latest-wins pairing of two record sides under one key.

Per key, records are processed in a total order. A key holds at most one
waiting record. An arriving record with a value pairs with a waiting record
of the other side (the key empties), or else becomes the waiting record,
replacing one of its own side. An arriving tombstone (null value) empties the
key: it withdraws a waiting record of its own side, finds nothing, or meets a
waiting record of the other side -- a conflict.

Batch formulation
-----------------
The waiting record, when there is one, is always the previous record of the
key: a record waits after its arrival exactly when it has a value and did not
complete a pair. Number the key's records 1..n and call record i a *flip*
when record i-1 exists, has a value and is of the other side. Record i
*meets* a waiting partner exactly when it flips and record i-1 did not itself
meet one, so meetings alternate inside each run of flips. With ``A_i`` the
last position <= i that does not flip, record i meets its predecessor iff
``i - A_i`` is odd. ``A_i`` is a running maximum, so the whole state machine
is a lag and a running max over a window ordered within the key: one hash
shuffle on the key, one sort, no Python.

Hot keys
--------
A single key is processed in key order, so a key holding a large share of the
rows would become one long task. Keys with more than ``split_rows`` records
(found on a sample) are cut into contiguous chunks at quantiles of their
sampled records, so bursts and stray timestamps leave the chunks even. The cuts
are few and broadcast, so every record knows its chunk before it is shuffled, and
goes straight to the window partition of its key and chunk. Row numbers and the
running maximum are prefix sums and prefix maxima, so each chunk is stitched to the
ones before it by what these add up to: one broadcast row for each chunk (count,
last record, last non-flip position). The result is exactly that of an unsplit run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Processing order within a key: timestamp, left side first on ties, then the
# log position. Partition is last so that the order is total.
DEFAULT_ORDER = ("ts", "side", "offset", "partition")

# Columns taken over from the waiting partner when a pair completes.
DEFAULT_CARRY = ("partition", "offset", "ts", "title", "rating", "movie_id", "score")

# Record outcomes at arrival.
PAIRED = "paired"
STORED = "stored"
REPLACED = "replaced"
WITHDREW = "withdrew"
NOTHING = "nothing"
CONFLICT = "conflict"
NO_KEY = "no_key"
OUTCOMES = (PAIRED, STORED, REPLACED, WITHDREW, NOTHING, CONFLICT, NO_KEY)

DEFAULT_SPLIT_ROWS = 2_000_000


# Sampled rows expected from a key holding exactly ``split_rows`` records.
SAMPLE_PER_SPLIT = 256


# Cuts are searched in two steps, so that a row is compared with few of them.
CUTS_PER_GROUP = 256

# All cuts together are broadcast. Beyond so many, chunks grow instead.
MOST_CUTS = 100_000


def _hot_key_cuts(keyed: DataFrame, order_by: list[str], split_rows: int) -> DataFrame | None:
    """Per hot key, the records where its chunks begin, in order; None without hot keys.

    Hot keys are found on a Bernoulli sample sized so that a key at the split
    threshold shows about ``SAMPLE_PER_SPLIT`` sampled rows; every so many of
    them there is a cut. This only balances the work: any cuts give the exact
    result, so a missed or extra key changes task sizes, never rows. The driver
    gets one small row for each ``split_rows`` records of hot keys and passes on
    at most ``MOST_CUTS`` of them, so the table can be broadcast.
    """
    fraction = min(1.0, SAMPLE_PER_SPLIT / split_rows)
    sample = keyed.sample(fraction=fraction, seed=17) if fraction < 1.0 else keyed
    per_chunk = max(1, round(split_rows * fraction))
    # Keys near the threshold are kept too, as sampling varies.
    threshold = per_chunk * (0.75 if fraction < 1.0 else 1.0)
    place = F.struct(*order_by)
    in_key = Window.partitionBy("key")
    cuts = (sample.select("key", place.alias("place"))
            .withColumn("n", F.count(F.lit(1)).over(in_key)).where(F.col("n") > threshold)
            .withColumn("i", F.row_number().over(in_key.orderBy("place")))
            .where(F.col("i") % per_chunk == 0))
    found = sorted(cuts.select("key", "i", "place").collect(), key=lambda row: (row["key"], row["i"]))
    by_key: dict[str, list] = {}
    for row in found[::-(-len(found) // MOST_CUTS) or 1]:
        by_key.setdefault(row["key"], []).append(row["place"])
    if not by_key:
        return None
    schema = T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("_cuts", T.ArrayType(sample.select(place.alias("place")).schema["place"].dataType)),
    ])
    return F.broadcast(keyed.sparkSession.createDataFrame(list(by_key.items()), schema))


def _chunk_number(order_by: list[str]) -> Column:
    """1 + the number of cuts at or before the row; 0 for keys without cuts."""
    place = F.struct(*order_by)
    passed = lambda cuts: F.size(F.filter(cuts, lambda c: c <= place))
    heads = F.transform(F.sequence(F.lit(1), F.size("_cuts"), F.lit(CUTS_PER_GROUP)),
                        lambda i: F.element_at("_cuts", i))
    group = F.greatest(passed(heads) - 1, F.lit(0)) * CUTS_PER_GROUP
    return F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
        1 + group + passed(F.slice("_cuts", group + 1, F.lit(CUTS_PER_GROUP)))).cast("long")


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Records that can take part in pairing: keyless records never touch state.

    An empty string is a key like any other. Applied before the key shuffle,
    so Parquet scans get the ``IsNotNull(key)`` filter pushed down.
    """
    return records.where(F.col("key").isNotNull())


def hot_key_cuts(records: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER,
                 split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame | None:
    """Where to cut the hot keys of records that are annotated several times; None without any."""
    return _hot_key_cuts(drop_null_keys(records), list(order_by), split_rows) if split_rows else None


def annotate_arrivals(records: DataFrame,
                      order_by: Sequence[str] = DEFAULT_ORDER,
                      carry: Sequence[str] = DEFAULT_CARRY,
                      dedupe_positions: Sequence[str] | None = ("side", "partition", "offset"),
                      split_rows: int = DEFAULT_SPLIT_ROWS,
                      expire_after: dt.timedelta | None = None,
                      cuts: DataFrame | None = None) -> DataFrame:
    """Annotate every keyed record with what its arrival did.

    ``records`` needs ``key``, ``side`` ('L' or 'R'), ``is_tombstone`` and the
    ``order_by`` and ``carry`` columns. Null keys are dropped first. When
    ``dedupe_positions`` is given, rows equal in those columns are copies of one
    record and count once; copies are removed inside the key shuffle, where
    they sit next to each other, so this costs no shuffle of its own.

    Adds: ``seq`` (position within the key), ``outcome`` (paired, stored,
    replaced, withdrew, nothing, conflict), ``is_last`` (last record of the
    key), ``prev_side``, ``prev_is_tombstone`` and ``prev_<c>`` for each carry
    column -- the previous record of the key, which is the waiting partner of
    a paired record and the discarded record of a conflict.

    With ``expire_after``, a waiting record is gone for arrivals whose ``ts`` is
    more than that after its own. Such an arrival finds nothing, just as after a
    tombstone, and ``prev_is_tombstone`` is then true.

    Hot keys are looked for unless ``split_rows`` is 0. Runs over the same records
    can share the ``cuts`` of one ``hot_key_cuts`` instead; they then share the key
    shuffle too.
    """
    order_by = list(order_by)
    carry = [c for c in carry if c not in ("side", "is_tombstone")]
    lagged = ["side", "is_tombstone", *carry]
    gone = _expired(expire_after)
    keyed = drop_null_keys(records)

    hot = _hot_key_cuts(keyed, order_by, split_rows) if cuts is None and split_rows else cuts
    if hot is None:
        staged = _within_chunks(keyed.withColumn("_chunk", F.lit(0).cast("long")),
                                order_by, lagged, dedupe_positions, gone)
    else:
        chunked = lambda how: (keyed.join(hot, "key", how)
                               .withColumn("_chunk", _chunk_number(order_by)).drop("_cuts"))
        staged = _within_chunks(chunked("left"), order_by, lagged, dedupe_positions, gone)

    fix_cols = ["_off", "_g_first", "_carried", "_last_chunk",
                *[f"_p_{c}" for c in lagged]]
    if hot is None:
        for c in fix_cols:
            staged = staged.withColumn(c, F.lit(None))
    else:
        # Only the hot keys' records are read here, and of them only what a chunk hands on.
        fix = _chunk_carry(_within_chunks(chunked("inner"), order_by, lagged, dedupe_positions, gone),
                           lagged, gone)
        staged = staged.join(F.broadcast(fix), ["key", "_chunk"], "left")

    off = F.coalesce(F.col("_off").cast("long"), F.lit(0).cast("long"))
    g_first = F.coalesce(F.col("_g_first").cast("boolean"), F.lit(False))
    first_anchor = F.when(~g_first, off + 1)
    carried = F.col("_carried").cast("long")
    lrn = F.col("_lrn").cast("long")
    seq = off + lrn
    a_cur = F.greatest(carried, first_anchor, off + F.col("_la_cur"))
    a_prev = F.when(lrn == 1, carried).otherwise(
        F.greatest(carried, first_anchor, off + F.col("_la_prev")))
    meets = ((seq - a_cur) % 2) == 1
    prev_meets = ((seq - 1 - a_prev) % 2) == 1

    out = staged.withColumn("seq", seq)
    for c in lagged:
        out = out.withColumn(
            f"prev_{c}",
            F.when(lrn == 1, F.col(f"_p_{c}").cast(staged.schema[c].dataType))
            .otherwise(F.col(f"_lag_{c}")))
    prev_waiting = ((F.col("seq") > 1) & ~F.col("prev_is_tombstone")
                    & ~F.coalesce(prev_meets, F.lit(False)))
    other = F.col("prev_side") != F.col("side")
    tomb = F.col("is_tombstone")
    out = out.withColumn(
        "outcome",
        F.when(~tomb & meets, F.lit(PAIRED))
        .when(~tomb & prev_waiting, F.lit(REPLACED))
        .when(~tomb, F.lit(STORED))
        .when(meets, F.lit(CONFLICT))
        .when(prev_waiting & ~other, F.lit(WITHDREW))
        .otherwise(F.lit(NOTHING)))
    out = out.withColumn(
        "is_last",
        F.col("_next").isNull() & F.coalesce(F.col("_last_chunk").cast("boolean"),
                                             F.lit(True)))
    internal = [c for c in out.columns if c.startswith("_")]
    return out.drop(*internal)


def _expired(expire_after: dt.timedelta | None) -> Callable[[Column, Column], Column]:
    """Whether a record that waits since one time is gone at another."""
    if expire_after is None:
        return lambda since, now: F.lit(False)
    limit = expire_after // dt.timedelta(microseconds=1)
    return lambda since, now: F.unix_micros(now) - F.unix_micros(since) > limit


def _within_chunks(records: DataFrame, order_by: list[str], lagged: list[str],
                   dedupe_positions: Sequence[str] | None,
                   gone: Callable[[Column, Column], Column]) -> DataFrame:
    """What a record's place and predecessor inside its own chunk tell; copies are dropped."""
    wc = Window.partitionBy("key", "_chunk").orderBy(*order_by)
    if dedupe_positions:
        same = [F.lag(c).over(wc) == F.col(c) for c in dedupe_positions]
        dup = same[0]
        for s in same[1:]:
            dup = dup & s
        records = (records.withColumn("_dup", F.coalesce(dup, F.lit(False)))
                   .where(~F.col("_dup")).drop("_dup"))
    records = records.withColumn("_lrn", F.row_number().over(wc))
    for c in lagged:
        records = records.withColumn(f"_lag_{c}", F.lag(c).over(wc))
    records = records.withColumn("_lag_is_tombstone", F.col("_lag_is_tombstone") | gone(
        F.lag("ts").over(wc), F.col("ts")))
    records = records.withColumn("_next", F.lead(F.lit(1)).over(wc))
    flip_local = ((F.col("_lrn") > 1) & ~F.col("_lag_is_tombstone")
                  & (F.col("_lag_side") != F.col("side")))
    return (records
            .withColumn("_brk", F.when((F.col("_lrn") > 1) & ~flip_local, F.col("_lrn")))
            .withColumn("_la_cur", F.max("_brk").over(
                wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_la_prev", F.max("_brk").over(
                wc.rowsBetween(Window.unboundedPreceding, -1))))


def _chunk_carry(hot_rows: DataFrame, lagged: list[str],
                 gone: Callable[[Column, Column], Column]) -> DataFrame:
    """Per hot chunk: what it inherits from the chunks before it in its key."""
    last = F.struct(*[F.col(c) for c in lagged], F.col("ts").alias("_ts"))
    summ = (hot_rows.groupBy("key", "_chunk")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min_by("side", "_lrn").alias("_first_side"),
                 F.min_by("ts", "_lrn").alias("_first_ts"),
                 F.max_by(last, "_lrn").alias("_last"),
                 F.max("_brk").alias("_la_end")))
    w2 = Window.partitionBy("key").orderBy("_chunk")
    summ = (summ
            .withColumn("_off", F.coalesce(
                F.sum("_n").over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0)).cast("long"))
            .withColumn("_p", F.lag("_last").over(w2))
            .withColumn("_p", F.when(F.col("_p").isNotNull(), F.col("_p").withField(
                "is_tombstone", F.col("_p.is_tombstone") | gone(F.col("_p._ts"), F.col("_first_ts")))))
            .withColumn("_last_chunk", F.lead("_chunk").over(w2).isNull()))
    g_first = (F.col("_p").isNotNull() & ~F.col("_p.is_tombstone")
               & (F.col("_p.side") != F.col("_first_side")))
    summ = summ.withColumn("_g_first", F.coalesce(g_first, F.lit(False)))
    summ = summ.withColumn("_anchor", F.greatest(
        F.col("_off") + F.col("_la_end"),
        F.when(~F.col("_g_first"), F.col("_off") + 1)))
    summ = summ.withColumn("_carried", F.max("_anchor").over(
        w2.rowsBetween(Window.unboundedPreceding, -1)))
    return summ.select("key", "_chunk", "_off", "_g_first", "_carried", "_last_chunk",
                       *[F.col(f"_p.{c}").alias(f"_p_{c}") for c in lagged])


def _conflict_error(on_conflict: str) -> Column:
    if on_conflict not in ("error", "discard"):
        raise ValueError(f"on_conflict must be 'error' or 'discard', not {on_conflict!r}")
    return F.raise_error(F.concat(
        F.lit("tombstone conflict under key '"), F.col("key"),
        F.lit("' at side "), F.col("side"), F.lit(" partition "),
        F.col("partition").cast("string"), F.lit(" offset "),
        F.col("offset").cast("string"))).cast("boolean")


def keep_where(arrivals: DataFrame, condition: Column, on_conflict: str = "error") -> DataFrame:
    """Filter arrivals; with ``on_conflict='error'`` a conflict row fails the run.

    The error sits inside the filter predicate itself, which every row
    reaching the filter evaluates, so neither a later filter nor a bare
    ``count()`` can prune it away. With ``'discard'`` a conflict drops the
    tombstone and the waiting record it met, and the run goes on.
    """
    if on_conflict == "discard":
        return arrivals.where(condition)
    return arrivals.where(
        F.when(F.col("outcome") == CONFLICT, _conflict_error(on_conflict))
        .otherwise(condition))


def pairs_of(arrivals: DataFrame, on_conflict: str = "discard") -> DataFrame:
    """The completed pairs: one row per paired arrival."""
    return keep_where(arrivals, F.col("outcome") == PAIRED, on_conflict)


def pending_of(arrivals: DataFrame, on_conflict: str = "discard") -> DataFrame:
    """The records still waiting: each key's last record, if it waits."""
    return keep_where(
        arrivals, F.col("is_last") & F.col("outcome").isin(STORED, REPLACED), on_conflict)
