"""Connected components of a graph given as links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnrisk.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (a, b); the component is its smallest node.

    Each round first links every node's larger neighbours, then its smaller ones, to the smallest node it
    knows. The links shrink to stars within a logarithmic number of rounds, and a node with very many links
    is only ever aggregated and joined, never gathered in one place. Links of a node to itself have no effect.
    The joins are merged, not broadcast: both sides grow with the graph, and a broadcast passes through the driver.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(low).distinct()
        edges = materialize(smaller)
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
