"""Ancestor closure of a parent-pointer hierarchy, by iterative joins.

Starting from every node paired with itself at depth 0, each step follows
one parent edge from the current frontier; it stops when the frontier is
empty. The result has one row per (node, ancestor) with the distance
between them, from which levels, roots and roll-ups follow by plain
aggregation. A parent that is NULL or absent from the table ends the
chain (the node is a root). At most as many steps as there are nodes run,
so a cycle cannot loop forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestor_closure(
    nodes: DataFrame, node_col: str, parent_col: str, checkpoint_every: int = 8
) -> DataFrame:
    """Rows (node, ancestor, depth) for every node and each of its ancestors, itself included."""
    ids = nodes.select(F.col(node_col).alias("_id")).distinct()
    edges = (
        nodes.select(F.col(node_col).alias("_child"), F.col(parent_col).alias("_parent"))
        .join(ids, F.col("_parent") == F.col("_id"), "left_semi")
    )
    paths = nodes.select(
        F.col(node_col).alias("node"), F.col(node_col).alias("ancestor"), F.lit(0).alias("depth")
    )
    frontier = paths
    limit = nodes.count()
    for step in range(1, limit + 1):
        frontier = frontier.join(edges, frontier["ancestor"] == edges["_child"]).select(
            "node", F.col("_parent").alias("ancestor"), (F.col("depth") + 1).alias("depth")
        )
        if step % checkpoint_every == 0:
            frontier = frontier.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        paths = paths.unionByName(frontier)
    return paths
