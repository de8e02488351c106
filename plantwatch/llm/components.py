"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.frames import written


def _large_star(links: DataFrame) -> DataFrame:
    """Joins each node's larger neighbours to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Joins each node's smaller neighbours, and the node, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b: longs).

    ``component`` is the smallest id that can be reached.  Large and small stars
    alternate until the links no longer change; then each id is linked to its
    component's smallest id.  The number of passes grows with the logarithm of
    the longest chain.  A busy id costs one row for each of its links, and its
    minimum is taken before the shuffle.
    """
    links = written(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state or not found[0]:
            break
        state = found
        links = written(_small_star(_large_star(links)).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
