"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a`` and ``b``, in either direction).

    Returns ``node`` and ``root``, the least node of its component, for nodes
    with a neighbour.  Each round ties larger neighbours, then smaller ones, to
    the least node around, until the edges are stars; rounds grow with the
    logarithm of the longest path.  A node of very many edges is spread by the
    partial aggregate and the skew join.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()  # every round reads them several times
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(smaller, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = tied.where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another."""
    ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.a").agg(F.sum("end.up").alias("up"), F.count_if(F.col("end.up") == 0).alias("down"))
    return nodes.where("up > 1 or (up = 1 and down > 0)").isEmpty()
