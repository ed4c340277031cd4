"""Hard negatives: close vectors with another label than the anchor's.

Vectors are dealt into shards, which store them by dimension. An anchor reads a
shard's dimensions from its own largest number to its smallest, adding to every
candidate's score. What the unread dimensions can still add lies between bounds
given by their smallest and largest numbers in the shard. Candidates that these
bounds put outside the wanted scores, or behind enough better ones, are struck
off; the few that are left get exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncepair.llm.saved import saved

ROWS_PER_SHARD = 20_000
ANCHORS_PER_BLOCK = 20_000
# Dimensions read between two looks at the bounds.
STEP = 8
LEAST, MOST = -2**63, 2**63 - 1


class Shard:
    """Vectors by dimension, with each dimension's smallest and largest number."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.smallest, self.largest = vectors.min(axis=0), vectors.max(axis=0)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: np.ndarray, k: int
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the k best of the candidate rows in it and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.smallest, anchor * self.largest], axis=0)[:, order]
        # What the dimensions from each place in the order on add at least and at most.
        rest = np.cumsum(np.pad(ends, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1]
        score = np.zeros(len(rows), np.int64)
        for begin in range(0, len(order), STEP):
            read = order[begin:begin + STEP]
            for dimension in read:
                score += anchor[dimension] * self.columns[dimension][rows]
            least, most = rest[:, begin + len(read)]
            possible = self._possible(score + least, score + most, windows, k)
            rows, score = rows[possible], score[possible]
        for low, high in windows:
            inside = np.flatnonzero((score >= low) & (score <= high))
            first = inside[np.lexsort((self.ids[rows[inside]], -score[inside]))[:k]]
            yield rows[first], score[first]

    @staticmethod
    def _possible(least: np.ndarray, most: np.ndarray, windows: np.ndarray, k: int) -> np.ndarray:
        """Which candidates may be among the k best of a window, by the bounds of their scores."""
        possible = np.zeros(len(least), bool)
        for low, high in windows:
            certain = least[(least >= low) & (most <= high)]
            if len(certain) >= k:
                low = max(low, np.partition(certain, -k)[-k])
            possible |= (most >= low) & (least <= high)
        return possible


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _scan(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Search anchors in shards. Both have size, shard and block; a row of anchors is one window."""
    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(asked):
            shard = Shard(own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"]))
            asked = asked.sort_by("vec_id")
            ids, labels, anchors = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), _matrix(asked["vector"])
            windows = np.stack([asked["low"].to_numpy(), asked["high"].to_numpy()], axis=1)
            limits = [*np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), len(ids)]
            for a, b in zip(limits, limits[1:]):
                fits = (shard.labels == labels[a]) == same_label
                rows = np.flatnonzero(fits & (shard.ids != ids[a]))
                for window, (best, score) in enumerate(shard.best(anchors[a], rows, windows[a:b], k), start=a):
                    found.append((np.full(len(best), window), shard.ids[best], score))
        window, vec_id, score = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
        return pa.table({"anchor_id": asked["vec_id"].to_numpy()[window],
                         "window": asked["window"].to_numpy()[window], "vec_id": vec_id, "score": score})

    keys = ("size", "shard", "block")
    anchors = anchors.toDF(*anchors.columns)  # both sides come from one table
    return (vectors.groupBy(*keys).cogroup(anchors.groupBy(*keys))
            .applyInArrow(search, "anchor_id long, window long, vec_id long, score long"))


def _best(vectors: DataFrame, anchors: DataFrame, shards: int, k: int, same_label: bool, name: str) -> DataFrame:
    """The k best candidates of every anchor and window, ranked.

    Each anchor first searches its own shard. The k-th score found there raises
    the lower end of the window for all others.
    """
    first = saved(_scan(vectors, anchors.withColumn("shard", F.col("home")), k, same_label), f"{name}_at_home")
    reached = (first.groupBy(F.col("anchor_id").alias("vec_id"), "window")
               .agg(F.when(F.count("*") >= k, F.min("score")).alias("reached")))
    others = (anchors.join(reached, ["vec_id", "window"], "left")
              .withColumn("low", F.greatest("low", "reached"))
              .withColumn("shard", _numbers(shards)).where("shard <> home"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    found = first.unionByName(_scan(vectors, others, k, same_label)).withColumn("rank", rank)
    return saved(found.where(F.col("rank") <= k), name)


def _numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _floor_of_percent(score: str, percent: int) -> Column:
    """Largest whole number that is not above so many hundredths of a score."""
    return F.expr(f"({score} * {percent} - pmod({score} * {percent}, 100)) div 100")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has vec_id, label (a whole number) and vector, an array of whole
    numbers; `is_anchor` is a condition on vec_id. Scores are inner products and
    must fit 64 bits. An anchor's positives are the best other vectors of its
    label. For each of them come the best vectors of other labels whose score is
    `least_percent` to `most_percent` in a hundred of the positive's, ranked from
    1. Equal scores are ordered by smaller id. Where fewer fit, all are given.

    Only vectors of the same length are compared. Rows with a null id, label,
    vector or number and empty vectors take no part. Of rows with the same id,
    repeated or not, only the one with the smallest label and numbers counts.
    Further columns are left out, and an empty table gives an empty one.
    """
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("first")
    vectors = saved(vectors.where(
        "vec_id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first)
        .select("vec_id", "first.*", F.size("first.vector").alias("size")), "labelled_vectors")
    shards = -(-vectors.count() // ROWS_PER_SHARD) or 1
    blocks = -(-vectors.where(is_anchor).count() // ANCHORS_PER_BLOCK) or 1
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    # Another hash, so that the anchors of a shard are in all blocks.
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")
    dealt = vectors.withColumn("shard", home).withColumn("block", _numbers(blocks))
    anchors = vectors.where(is_anchor).withColumn("home", home).withColumn("block", block)

    any_score = (anchors.withColumn("window", F.lit(0).cast("long"))
                 .withColumn("low", F.lit(LEAST)).withColumn("high", F.lit(MOST)))
    close = _best(dealt, any_score, shards, positives, True, "positives").select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("window"), F.col("score").alias("positive_score"))
    windows = (anchors.join(close, "vec_id")
               .withColumn("low", -_floor_of_percent("positive_score", -least_percent))
               .withColumn("high", _floor_of_percent("positive_score", most_percent))
               .where("low <= high").drop("positive_score"))
    found = _best(dealt, windows, shards, negatives, False, "negatives")
    return found.join(close.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
