"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.llm.staging import staged


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _digest(links: DataFrame) -> tuple:
    """The number of links and two hashes over all of them; equal for equal sets of links."""
    sides = [F.bit_xor(F.xxhash64(*order)) for order in (("a", "b"), ("b", "a"))]
    return tuple(links.agg(F.count("*"), *sides).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, component``.

    ``links`` has the columns ``a`` and ``b``, in any direction, repeats and loops
    allowed.  Each round hangs the neighbours of every node on the smallest
    of them, first the larger neighbours, then the smaller ones, until all
    links are stars; a chain of n links takes about log n rounds.  Only links are
    exchanged, and a node with very many of them is aggregated before the shuffle.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = staged(large.where("a != b").distinct(), "links")
        low = _lowest_neighbour(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        links = staged(small.where("a != b").distinct(), "links")
        after = _digest(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
