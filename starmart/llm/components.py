"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.star_store import checkpointed


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, counting ``a`` itself."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (two long columns, any order).

    ``root`` is the smallest node of the component. Links move to ever smaller
    nodes until each node points to its root: first every larger neighbour of a
    node is linked to the node's smallest one, then every smaller neighbour.
    """
    left, right = links.columns
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = checkpointed(edges.where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smaller = larger.join(_lowest(larger), "a")
        edges = checkpointed(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smaller.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
