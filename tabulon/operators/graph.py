"""Connected components of an edge list, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import shared_dir


def connected_components(edges: DataFrame, src_col: str = "src", dst_col: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``: the smallest node it is connected to.

    Each round contracts the graph: a node joins the one that comes first in a
    hashed order among all at most two edges away (itself included), and its
    edges move there. A star contracts in one round. The hashed order makes the
    nodes left in other shapes fall by a constant factor per round, so chains
    take few rounds too. The loop ends
    when no edge is left. Edges and labels are checkpointed every round; only a
    row count reaches the driver. Edges with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b")) \
        .where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct() \
        .withColumn("root", F.col("node"))
    edges = edges.where("a != b")
    step = 0
    while True:
        both = edges.union(edges.select("b", "a"))
        # A new order each round: a fixed one could stall on an unlucky graph.
        own, other = (F.struct(F.xxhash64(F.lit(step), F.col(c)).alias("rank"), F.col(c).alias("node"))
                      for c in ("a", "b"))
        near = both.groupBy("a").agg(F.min(other).alias("near")) \
            .select(F.col("a").alias("b"), F.least(own, "near").alias("near"))
        hook = both.join(near, "b").groupBy("a").agg(F.min("near").alias("near")) \
            .select("a", F.col("near.node").alias("to")).checkpoint()
        if hook.isEmpty():
            break
        labels = labels.join(hook.withColumnRenamed("a", "root"), "root", "left") \
            .select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        edges = edges.join(hook, "a").select(F.col("to").alias("c"), "b") \
            .join(hook.withColumnRenamed("a", "b").withColumnRenamed("to", "d"), "b") \
            .where("c != d") \
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")) \
            .distinct().checkpoint()
        step += 1
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
