"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link.

    ``links`` has two columns of type long; direction, repeats and self-links don't
    matter. In each round every node joins its neighbour with the most links (ties:
    a hash that changes by round), chains of such joins are shortened, and the graph
    shrinks to the joined nodes. Each round leaves a fraction of the nodes, so their
    number of rounds grows with its logarithm. Work on a hub is aggregated per task first.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda node, links: F.struct((-F.col(links)).alias("links"), F.xxhash64(node, F.lit(len(joined))).alias("hash"), F.col(node).alias("node"))
        degrees = edges.groupBy("a").agg(F.count("*").alias("n"))
        best = edges.join(degrees.select(F.col("a").alias("b"), F.col("n").alias("m")), "b").groupBy("a").agg(F.min(order("b", "m")).alias("best"))
        target = F.least(F.col("best"), order("a", "n"))["node"]
        parent = materialize(best.join(degrees, "a").select(F.col("a").alias("node"), target.alias("parent")))
        for _ in range(2):
            above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            parent = parent.join(above, "parent").select("node", F.col("above").alias("parent"))
        parent = materialize(parent)
        joined.append(parent)
        ends = [parent.select(F.col("node").alias(c), F.col("parent").alias(f"{c}2")) for c in "ab"]
        edges = materialize(edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct())
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(labels: DataFrame, parent: DataFrame) -> DataFrame:
        above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        return labels.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))

    labels = reduce(follow, joined[1:], joined[0])
    smallest = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return materialize(labels.join(smallest, "parent").select("node", "component"))
