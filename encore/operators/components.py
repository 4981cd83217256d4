"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import written


def _digest(links: DataFrame) -> tuple:
    """Order-free summary of a link table; equal summaries mean that a round changed nothing."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of the component of every linked node but that member itself.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; direction, repeats and self-links
    don't matter.  Returns (node, root), one row per linked node that is not its component's smallest.

    Each round hangs every node's larger neighbours on its smallest one, then every node and its
    smaller neighbours on the smallest of those, until all components are stars.  A round consists
    of minima and equi-joins, so a node with very many links is spread over tasks.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = written(small, "links")
        after = _digest(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
