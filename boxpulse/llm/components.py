"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, onto the smallest node it knows.  The
    number of edges never grows and the rounds grow with the logarithm of the longest path.  A node's smallest
    neighbour is an aggregate joined back to the edges, so the neighbours of a hub are never gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = up.distinct()
        low = _smallest(up)
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(low)
        edges = stored(down.where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    code = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 20))).first())
