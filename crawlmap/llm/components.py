"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.llm.storage import staged


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("known"))
    return (both.join(smallest, "high").where("low > high")
            .select(F.col("low").alias("high"), F.least("known", "high").alias("low")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("known"))
    moved = edges.join(smallest, "high").where("low > known").select(F.col("low").alias("high"), F.col("known").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("known", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Every round is two aggregations with map-side combining and two joins, so a node with
    very many links never meets in one task; rounds grow with the logarithm of the longest
    chain.  Self-links and repeated links are ignored; without links the result is empty.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
                   "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = staged(_link_smaller(_link_larger(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
