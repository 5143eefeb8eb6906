"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``; ``component`` is its smallest reachable id.

    Every pass moves links towards the smallest neighbour, first of all larger
    neighbours, then of the smaller ones, until each node is linked with the
    smallest one alone.  The number of passes grows with the logarithm of the
    graph's size.  Links live in DataFrames throughout.  Links with a null end
    and links of a node with itself are ignored, so an empty table gives an
    empty result.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = cut_lineage(edges.distinct()), None
    while (now := _summary(edges)) != before:
        edges, before = cut_lineage(_to_smaller(_to_larger(edges))), now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours with its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours with the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
