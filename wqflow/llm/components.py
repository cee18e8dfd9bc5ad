"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wqflow.sources.sinks import store


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with its neighbours ``v`` and the smallest of them, ``low``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node that it can reach.

    Returns ``id`` and ``component``.  Alternates the large-star and small-star steps, which keep the number of edges
    bounded and need about log(n) passes whatever the shape of the graph; each pass is written and read back, so a
    lost executor costs one pass.  Nodes with a null id are left out; loops and repeated edges change nothing.
    """
    spark = edges.sparkSession
    current = store(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = state
        both = current.union(current.select("v", "u"))
        large = _toward_smallest(both).where("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        small = _toward_smallest(large)
        current = store(spark, small.select("u", F.col("low").alias("v")).union(
            small.where("v <> low").select("v", "low")).distinct(), "edges")
