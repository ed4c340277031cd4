"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.saved import saved


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, or to itself if that is smaller."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _to_least_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; here a > b in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return (edges.join(least, "a").select(ends, F.col("least").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root: the smallest node that each linked node can reach.

    `edges` has the columns a and b, which hold numbers, in either order and
    repeated or not. Roots themselves and nodes without links are left out. The
    links of a component are drawn together in alternating steps until all
    point at its smallest node, which takes about as many steps as the
    logarithm of its size. Only sums of links reach the driver.
    """
    edges, before = edges.where("a <> b").select("a", "b"), None
    while True:
        edges = saved(_to_least_smaller(_to_least_neighbour(edges)), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
