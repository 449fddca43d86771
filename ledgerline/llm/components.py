"""Connected components of a link table, by alternating star contraction.

Each round rewires every node to the smallest neighbour it knows, first among
larger nodes, then among smaller ones. The number of rounds grows with the
logarithm of the longest chain. Rounds are checkpointed, so a lost executor
costs at most one round, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import cut


def _rewire(links: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each node ``a`` that meet ``keep`` to the smallest of its neighbourhood."""
    # The minima are checkpointed so that the join shuffles both sides and skewed nodes can be split.
    least = cut(links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("m")))
    joined = links.join(least, "a")
    return joined.filter(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (longs ``a``, ``b``), its ``root``: the smallest node reachable.

    Nodes without links do not appear; self-links and repeated links have no effect.
    """
    links = cut(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _flat(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = cut(_rewire(both, "b > a").filter("a != b").distinct())
        ties = links.union(links.select("a", F.col("a").alias("b")))
        links = cut(_rewire(ties, "b <= a").filter("a != b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _flat(links: DataFrame) -> bool:
    """Whether every node has one link, and that to a node that has none."""
    several = links.groupBy("a").count().filter("count > 1")
    chained = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
    return several.isEmpty() and chained.isEmpty()
