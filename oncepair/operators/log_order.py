"""Log-order operators: running timestamps along each log partition.

A log reader takes a partition's records in offset order and, between
sources, the one whose running (largest so far) timestamp is smaller first.
The running maximum along a partition is a prefix scan over offsets. A log
partition can be arbitrarily long, so the scan is split into offset blocks:
each block computes its own running maximum in a window of bounded size, and
the maximum of all earlier blocks is added from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block of the prefix scan; bounds the rows of one window task.
DEFAULT_BLOCK_OFFSETS = 1 << 20


def running_max_ts(records: DataFrame, group: list[str] | None = None,
                   block_offsets: int = DEFAULT_BLOCK_OFFSETS,
                   keep_copies: bool = False) -> DataFrame:
    """Add ``order_ts`` (largest ts at or before the offset) and
    ``max_earlier_ts`` (largest ts strictly before it), per log partition.

    ``records`` needs ``ts``, ``offset`` and the ``group`` columns (default
    side and partition). Rows equal in group and offset are copies of one
    record; only one is kept, inside the block shuffle. With ``keep_copies``
    they are kept and all but one flagged in ``is_copy``.
    """
    group = group or ["side", "partition"]
    blocked = records.withColumn("_block", F.floor(F.col("offset") / block_offsets).cast("long"))
    wb = Window.partitionBy(*group, "_block").orderBy("offset")
    dup = F.coalesce(F.lag("offset").over(wb) == F.col("offset"), F.lit(False))
    blocked = blocked.withColumn("is_copy", dup)
    if not keep_copies:
        blocked = blocked.where(~F.col("is_copy")).drop("is_copy")
    blocked = (blocked
               .withColumn("_in_cur", F.max("ts").over(
                   wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_in_prev", F.max("ts").over(
                   wb.rowsBetween(Window.unboundedPreceding, -1))))
    per_block = records.groupBy(
        *group, F.floor(F.col("offset") / block_offsets).cast("long").alias("_block")
    ).agg(F.max("ts").alias("_bmax"))
    wk = Window.partitionBy(*group).orderBy("_block")
    carried = per_block.select(
        *group, "_block",
        F.max("_bmax").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    out = blocked.join(carried, [*group, "_block"], "left")
    return (out
            .withColumn("order_ts", F.greatest("_carried", "_in_cur"))
            .withColumn("max_earlier_ts", F.greatest("_carried", "_in_prev"))
            .drop("_block", "_in_cur", "_in_prev", "_carried"))


def late_flagged(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS,
                 keep_copies: bool = False) -> DataFrame:
    """Records with ``max_earlier_ts`` and ``lateness_ms`` (null when not late)."""
    out = running_max_ts(records, block_offsets=block_offsets, keep_copies=keep_copies)
    late = F.col("ts") < F.col("max_earlier_ts")
    ms = F.floor((F.unix_micros("max_earlier_ts") - F.unix_micros("ts")) / 1000).cast("long")
    return out.withColumn("lateness_ms", F.when(late, ms))
