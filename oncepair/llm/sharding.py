"""Reproducible shuffle of a table into equal shards.

Every row gets a global number, and a keyed permutation of those numbers says
where it goes. The permutation is a function: the place of any row, and the
row at any place, can be computed without a lookup table and without sorting
the data by random keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.ordering import bucket_count, running_total

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = x.astype(np.uint64) + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [int(k) for k in _mix(np.arange(1, ROUNDS + 1), seed % 2**64)]


def _sides(n: int) -> tuple[int, int]:
    """Two factors whose product is n or little more."""
    rows = int(np.ceil(np.sqrt(n)))
    return rows, -(-n // rows)


def _pass(x: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    """One pass of the Feistel network over the numbers below the sides' product."""
    a, b = _sides(n)
    left, right = x // b, x % b
    rounds = list(enumerate(_keys(seed)))
    for i, key in reversed(rounds) if back else rounds:
        if i % 2:
            step = (_mix(left, key) % np.uint64(b)).astype(np.int64)
            right = (right - step if back else right + step) % b
        else:
            step = (_mix(right, key) % np.uint64(a)).astype(np.int64)
            left = (left - step if back else left + step) % a
    return left * b + right


def permute(x: np.ndarray, n: int, seed: int, back: bool = False) -> np.ndarray:
    """Where each number below n goes in the permutation, or with `back` comes from.

    A number that lands at n or above is sent on until it lands below n, which
    keeps the mapping one to one.
    """
    x = _pass(np.asarray(x, dtype=np.int64), n, seed, back)
    while (out := x >= n).any():
        x[out] = _pass(x[out], n, seed, back)
    return x


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add columns row_number, shard and slot.

    Shards differ by one row at most, and the slots of a shard run from 0
    without gaps. The result depends on the rows and the seed alone, not on how
    the table is partitioned. Rows that are equal in every column are
    interchangeable; a null key is a key like any other; an empty table gives
    an empty one. `rows` should hold only what the result needs, since it is
    shuffled once.
    """
    total = rows.count()
    order = [F.col(key), F.xxhash64(*rows.columns), *map(F.col, rows.columns)]
    numbered = running_total(
        rows.withColumn("_one", F.lit(1)), "row_number", "_one",
        F.pmod(F.xxhash64(key), F.lit(bucket_count(total))), order).drop("_one")

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    return (numbered.withColumn("_place", place("row_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards))
            .drop("_place"))
