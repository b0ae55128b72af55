"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has columns ``a`` and ``b``.  Alternates two steps that hang
    every node's neighbours under the smallest of them, until the edges are
    stars around each component's smallest node.  A node's neighbours are
    never gathered: each step is an aggregation and a join.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(ordered, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        larger = stored(larger, "edges")
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a")
        edges = stored(smaller.select("a", F.col("low").alias("b"))
                       .union(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct(), "edges")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
