"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.llm.common import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a vertex that is not smaller than it, and the vertex itself, to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def _smaller_side(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a vertex to the smallest of them. Links point from the larger to the smaller end."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for every end of a
    link in ``links`` (``a``, ``b``); lone vertices are not listed.

    Alternates two steps that pull links toward the smallest vertices until
    each component is a star, in a number of rounds that grows with the
    logarithm of the component's size. Every round is stored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = stored(_smaller_side(_toward_smallest(links)), "links")
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("vertex"), F.col("b").alias("component"))).distinct()
