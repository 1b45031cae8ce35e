"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.documents import settle


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.where("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    Links point from the larger to the smaller node.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (links.join(low, "a").where("b > low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link.

    ``links`` has two long columns ``a`` and ``b``; order, repeats, loops and
    nulls don't matter. ``component`` is the smallest node that can be
    reached. Each round turns neighbourhoods into stars around their smallest
    node, until nothing changes; minima are reduced before the shuffle, so a
    node with very many links is no hot spot.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # Every node of a finished forest has one link, to its component.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        if now[0]:
            links = settle(_small_star(_large_star(links)))
