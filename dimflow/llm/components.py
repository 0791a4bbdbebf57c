"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.session import materialize


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    ``edges`` has (a, b). With ``larger_only`` only neighbours above the node move, so
    the links a node has to smaller ones survive; that is the first half of a round.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` holds pairs of long ids in its first two columns, in any order and with
    repeats. Returns (node, component) for every node with a link to another node;
    pairs with a null or with equal ids link nothing. Each round halves the depth of
    the trees at least, and only sums over the links reach the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = materialize(_towards_minimum(_towards_minimum(both, True), False))
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                          F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
