"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: the smallest node that each linked node can reach.

    Every round points a node's larger neighbours, then the node itself, at its
    smallest neighbour.  Links never outnumber those given, a hub's neighbours
    are summed up before they are shuffled, and the rounds end, after about the
    logarithm of the longest chain, when each node is linked to its component's
    smallest node alone.  Links with a null end and links from a node to itself
    are ignored; no links give an empty table.
    """
    links = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    while not _settled(links):
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).distinct().checkpoint()
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _settled(links: DataFrame) -> bool:
    """Whether each node is linked to one smaller node at most, and that one to none."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("below")).union(links.select("v", F.lit(0)))
    counted = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return counted.where("below > 1 or below = 1 and least = 0").isEmpty()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links from the larger neighbours (or the smaller ones and the node itself) to the smallest neighbour.

    ``links`` holds the larger end of each link first.
    """
    if larger:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        moved = links.join(least, F.col("v") == F.col("n")).select("u", F.col("m").alias("v"))
    else:
        least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), "m")
        joined = links.join(least, F.col("u") == F.col("n"))
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select(F.col("n").alias("u"), F.col("m").alias("v")))
    return moved.where(F.col("u") != F.col("v"))
