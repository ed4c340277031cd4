"""Handled log positions as intervals of offsets.

What runs have handled is kept as a table of intervals, a few for each gap in a
log and not one for each record. Intervals end at the borders of offset blocks, so
that every step works on one block at a time, however long a log partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1 << 17
BLOCK = ["side", "partition", "block"]
SCHEMA = "side string, partition int, block bigint, first bigint, last bigint"


def _blocked(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS).cast("long"))


def not_handled(records: DataFrame, handled: DataFrame) -> DataFrame:
    """The records whose offset lies in none of the intervals."""
    intervals = handled.select(*BLOCK, F.col("first").alias("offset"), F.col("last").alias("until"))
    both = _blocked(records).withColumn("is_record", F.lit(True)).unionByName(intervals, allowMissingColumns=True)
    # The nearest interval that begins at or before a record; at the same offset it comes first.
    along = Window.partitionBy(*BLOCK).orderBy("offset", F.col("is_record").isNotNull())
    reached = F.last("until", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("reached", reached)
            .where(F.col("is_record") & (F.col("reached").isNull() | (F.col("offset") > F.col("reached"))))
            .select(*records.columns))


def with_positions(handled: DataFrame, records: DataFrame) -> DataFrame:
    """The intervals with the offsets of further records in them; neighbours are joined."""
    single = _blocked(records).select(*BLOCK, F.col("offset").alias("first"), F.col("offset").alias("last"))
    along = Window.partitionBy(*BLOCK).orderBy("first")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (handled.select(*BLOCK, "first", "last").unionByName(single)
            .withColumn("is_new", is_new).withColumn("group", F.sum("is_new").over(along))
            .groupBy(*BLOCK, "group").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("group"))
