"""Connected components of a large link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: rows of ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one sortable type; direction,
    repeats, nulls and self-links don't matter.  Alternates the large-star and
    small-star steps, which keep the number of links from growing and settle
    after a logarithmic number of rounds; each round's links are written to
    the checkpoint folder, so a lost executor costs one round at most.
    """
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("node") != F.col("parent"))).distinct()
    before = None
    while True:
        tree = stored(_small_star(_large_star(tree)), "links")
        state = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == before:
            return tree.withColumnRenamed("parent", "component")
        before = state


def _large_star(tree: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one of its neighbourhood."""
    both = tree.union(tree.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    roots = both.groupBy("node").agg(F.min(F.least("node", "parent")).alias("root"))
    return (both.join(roots, "node").where(F.col("parent") > F.col("node"))
            .select(F.col("parent").alias("node"), F.col("root").alias("parent")).distinct())


def _small_star(tree: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    roots = tree.groupBy("node").agg(F.min("parent").alias("root"))
    others = (tree.join(roots, "node").where(F.col("parent") != F.col("root"))
              .select(F.col("parent").alias("node"), F.col("root").alias("parent")))
    return others.union(roots.select("node", F.col("root").alias("parent"))).distinct()


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the lowest one reachable through the links (a, b), within one task."""
    lowest = np.arange(count)
    while True:
        low = np.minimum(lowest[a], lowest[b])
        after = lowest.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, lowest[a], low)
        np.minimum.at(after, lowest[b], low)
        after = after[after]
        if (after == lowest).all():
            return lowest
        lowest = after
