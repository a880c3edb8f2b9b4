"""Stored intermediate tables, and connected components by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import checkpoint_root, workspace


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to a new folder of the shared workspace and read from there."""
    path = workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _fold(links: DataFrame) -> DataFrame:
    """One round: tie every node's larger, then its smaller neighbours to the least node near it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least).distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Each round at least halves the depth of the trees that links form, so a chain
    of n nodes takes about log n rounds.  Rounds are checkpointed, so a lost
    executor costs one round at most.  Nodes without links are not returned, and
    links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, links = state, _fold(links).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
