"""Connected components of a large graph, by alternating star contraction.

Each round links every node's neighbours to the smallest of them, first over
the larger neighbours and then over the smaller ones, until the edges are
stars around the smallest node of each component.  A round is two grouped
joins on node ids.  Links stay on the executors; each round is written to the
shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where("u <> v")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (
        down.join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(least.select("u", F.col("m").alias("v")))
        .where("u <> v")
        .distinct()
    )


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``edges`` has two comparable columns ``u`` and ``v``; repeated links, links
    of a node to itself and both directions are fine, and rows with a null end
    are no links.  Returns ``node, component``.  Nodes without a link to
    another node are absent: each is its own component.
    """
    edges = checkpointed(edges.select("u", "v").where("u <> v").distinct(), spark)
    before = None
    while True:
        edges = checkpointed(_small_star(_large_star(edges)), spark)
        # Stars that no longer change: same number of links and same sum of link hashes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
