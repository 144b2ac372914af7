"""Connected groups of a graph given by its links, however large the groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dockflow.llm.stages import kept


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of its ``b`` and itself, as ``low``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the smallest node that
    can be reached.

    Alternates the large-star and small-star steps of "Connected Components in MapReduce
    and Beyond" (2014) until the links no longer change. Each step is a pre-aggregated
    minimum and a join, so a node with very many links is never gathered in one place. No
    links, or only links of nodes to themselves, give no rows."""
    links = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest(large), "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").unionByName(small.select("a", F.col("low").alias("b")))
        links = kept(small.distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
