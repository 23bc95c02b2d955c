"""Connected components of a table of links, found by Spark joins in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.session import ensure_checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Larger neighbours and then smaller ones are moved to the smallest node
    around, until every link leads straight to it. The links stay as many as
    they were, and rounds grow with the logarithm of the longest chain. A node
    with very many links is split over tasks by the joins.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
        links = small.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
