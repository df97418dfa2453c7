"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcensus.llm.tables import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); a component is its smallest node.

    Alternating star operations (Kiveris et al., 2014): each node points its
    larger neighbours, then its smaller ones, at the smallest it knows, until
    every edge points at its component's smallest node. Edges never grow in
    number, minima are aggregated before they are shuffled, and each round is
    written to the checkpoint folder. The edges of a component's centre may be
    split over several tasks. Edges with a null end or from a node to itself
    are ignored.
    """
    stars = materialized(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while state != (state := _fingerprint(stars)):
        stars = materialized(_small_star(_large_star(stars)))
    leaves = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(stars.select("low", "low").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and almost surely different otherwise."""
    folded = [F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))]
    return tuple(edges.agg(F.count("*"), *folded).first())


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """(``node``, ``least``): the smallest ``other`` that a node has an edge to.

    Spark splits a node with very many edges over several tasks only in joins
    whose sides are both shuffled for the join. Grouping by a struct sees to
    that: a result grouped by the node itself would be joined where it lies.
    """
    grouped = edges.groupBy(F.struct(node).alias("_of")).agg(F.min(other).alias("least"))
    return grouped.select(F.col(f"_of.{node}").alias(node), "least")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "next")
    moved = both.join(_least(both, "node", "next"), "node").filter("next > node")
    return moved.select(F.col("next").alias("high"), F.least("least", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least(edges, "high", "low")
    joined = edges.join(least, "high")
    moved = joined.filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
