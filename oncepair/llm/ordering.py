"""Running totals over a whole table without putting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts at most, on average, and the most buckets there may be.
ROWS_PER_BUCKET = 20_000
MOST_BUCKETS = 100_000


def bucket_count(rows: int) -> int:
    """Number of buckets for a table of so many rows."""
    return max(1, min(MOST_BUCKETS, rows // ROWS_PER_BUCKET))


def running_total(rows: DataFrame, name: str, value: str, bucket: Column,
                  order: Sequence[str | Column], within: Sequence[str] = ()) -> DataFrame:
    """Add column `name`: the sum of `value` over all rows that come before.

    Rows are ordered by `bucket`, then by `order`, separately for each value of
    the `within` columns, which may not be null. A task sorts one bucket of one
    group; what the buckets before it hold is summed from one row for each
    bucket. So a group may hold any share of the rows. `rows` is read twice and
    must give the same rows both times; its column names may not start with
    `_bucket`.
    """
    keys = [*within, "_bucket"]
    before = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("_bucket", bucket)
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_bucket_sum"))
    earlier = F.sum("_bucket_sum").over(
        Window.partitionBy(*within).orderBy("_bucket").rowsBetween(*before))
    bases = sums.select(*keys, F.coalesce(earlier, F.lit(0)).alias("_bucket_base"))
    own = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before))
    return (rows.withColumn(name, F.coalesce(own, F.lit(0)))
            .join(bases, keys)
            .withColumn(name, F.col(name) + F.col("_bucket_base"))
            .drop("_bucket", "_bucket_base"))
