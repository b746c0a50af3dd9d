"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.stash import stash


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(moved)


def components(links: DataFrame) -> DataFrame:
    """Members of every component: (vertex, component), where component is its smallest vertex.

    ``links`` has two vertex columns; order, repeats and self-links don't
    matter.  The smallest vertices themselves and vertices without links have
    no row.  Stars are contracted in rounds, each a written table, until
    nothing changes; the number of rounds grows with the logarithm of the size.
    """
    x, y = links.columns
    edges = stash(
        links.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
        edges = stash(_small_star(_large_star(edges).distinct()).distinct(), "links")
