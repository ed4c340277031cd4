"""Exact top-k search by inner product, with a ball tree in every shard.

All vectors are dealt into shards. A block of queries descends a shard's tree,
the child with the larger upper bound first, and leaves out a ball for those
queries whose k-th best score is above what any vector in it could reach. Each
query first searches one shard; the k-th score found there goes along to all
others, which can then leave out most of their balls from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncepair.llm.saved import saved

ROWS_PER_SHARD = 20_000
QUERIES_PER_BLOCK = 5_000
LEAF_ROWS = 256
# Up to here, sums of products are exact in double precision.
_EXACT = 2.0**52


@dataclass
class Ball:
    """A centre, the distance of its farthest vector, and either rows or two smaller balls."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple[Ball, ...] = ()


def build(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF_ROWS) -> Ball:
    """Halve the rows along the line between two far ones until few are left."""
    own = vectors[rows]
    centre = own.mean(axis=0)
    far = ((own - centre) ** 2).sum(axis=1)
    ball = Ball(centre, float(np.sqrt(far.max())), rows)
    if len(rows) > leaf:
        one = own[far.argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (one - other), kind="stable")
        half = len(rows) // 2
        ball.parts = build(vectors, rows[order[:half]], leaf), build(vectors, rows[order[half:]], leaf)
    return ball


class Search:
    """Best k rows for a block of queries, by score and then by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.query_ids, self.k, self.least = ids, query_ids, k, least.astype(np.float64)
        self.vectors, self.queries = vectors.astype(np.float64), queries.astype(np.float64)
        self.norms = np.sqrt((self.queries ** 2).sum(axis=1))
        longest = np.sqrt((self.vectors ** 2).sum(axis=1).max(initial=0))
        exact = self.norms.max(initial=0) * longest < _EXACT
        self.factors = (self.queries, self.vectors) if exact else (queries, vectors)
        self.best = [np.empty(0, np.int64)] * 3  # query, score and row of what was found
        if len(ids) and len(query_ids):
            tree = build(self.vectors, np.arange(len(ids)))
            self._visit(tree, np.arange(len(query_ids)), self._bound(tree, np.arange(len(query_ids))))

    def _bound(self, ball: Ball, who: np.ndarray) -> np.ndarray:
        most = self.queries[who] @ ball.centre + self.norms[who] * ball.radius
        return most + 1e-9 * (1 + np.abs(most) + self.norms[who] * np.abs(ball.centre).sum())

    def _visit(self, ball: Ball, who: np.ndarray, bound: np.ndarray) -> None:
        who = who[bound >= self.least[who]]
        if not len(who):
            return
        if not ball.parts:
            self._compare(who, ball.rows)
            return
        bounds = [self._bound(part, who) for part in ball.parts]
        for i in sorted(range(len(bounds)), key=lambda i: -bounds[i].sum()):
            self._visit(ball.parts[i], who, bounds[i])

    def _compare(self, who: np.ndarray, rows: np.ndarray) -> None:
        queries, vectors = self.factors
        scores = queries[who] @ vectors[rows].T
        fits = (scores >= self.least[who][:, None]) & (self.ids[rows] != self.query_ids[who][:, None])
        q, r = np.nonzero(fits)
        found = who[q], scores[q, r].astype(np.int64), rows[r]
        query, score, row = (np.concatenate(x) for x in zip(self.best, found))
        order = np.lexsort((self.ids[row], -score, query))
        query, score, row = query[order], score[order], row[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self.k
        last = np.arange(len(query)) - first == self.k - 1
        self.best = [query[kept], score[kept], row[kept]]
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each query in its shard; both have shard and block, queries also least (may be null)."""
    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = own["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        query = score = row = np.empty(0, np.int64)
        if len(ids) and len(query_ids):
            least = asked["least"].to_numpy().astype(np.float64)
            found = Search(ids, _matrix(own["vector"]), query_ids, _matrix(asked["vector"]),
                           np.where(np.isnan(least), -np.inf, least), k)
            query, score, row = found.best
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score})

    keys = ("size", "shard", "block")
    queries = queries.toDF(*queries.columns)  # both sides come from one table
    return (vectors.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """Columns query_id, rank, vec_id and score: the k best partners of every query.

    `vectors` has the columns vec_id and vector, an array of whole numbers;
    `is_query` is a condition on vec_id. Partners are all other vectors of the
    same length, ranked by inner product and then by smaller id; with fewer
    than k of them, all are given. Rows with null id, null vector or a null
    number take no part, and repeated rows count once.
    """
    vectors = saved(vectors.select("vec_id", "vector").where(
        "vec_id is not null and vector is not null and size(vector) > 0 "
        "and forall(vector, x -> x is not null)").distinct()
        .withColumn("size", F.size("vector")), "vectors")
    rows, asked = vectors.count(), vectors.where(is_query).count()
    shards, blocks = -(-rows // ROWS_PER_SHARD) or 1, -(-asked // QUERIES_PER_BLOCK) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    # Another hash, so that the queries of a shard are in all blocks.
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")
    dealt = vectors.withColumn("shard", home).withColumn("block", numbers(blocks))
    queries = vectors.where(is_query).withColumn("home", home).withColumn("block", block)

    first = saved(_search(dealt, queries.withColumn("shard", F.col("home"))
                          .withColumn("least", F.lit(None).cast("long")), k), "first_shard")
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = (queries.join(least, F.col("vec_id") == F.col("query_id"), "left")
              .withColumn("shard", numbers(shards)).where("shard <> home"))
    found = first.unionByName(_search(dealt, others, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
