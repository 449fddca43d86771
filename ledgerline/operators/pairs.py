"""Count the pairs of items that occur together in groups, however large a group is.

The items of a group are dealt into slices, and each two slices meet under a
join key of their own. A usual group has one slice; a group of a million items
spreads over many keys, none of which holds more than ``SLICE`` items a side.
Pairs are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1000


def count_pairs(held: DataFrame, group: str, item: str, slice_size: int = SLICE) -> DataFrame:
    """``a, b, together`` for every two items ``a < b`` of a common group: the number of such groups.

    ``held`` has one row per group and item.
    """
    sizes = held.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / slice_size).cast("int").alias("_slices"))
    dealt = held.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_slices")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    left = dealt.select(group, F.col(item).alias("a"), F.col("_own").alias("_i"), others.alias("_j"))
    right = dealt.select(group, F.col(item).alias("b"), others.alias("_i"), F.col("_own").alias("_j"))
    return (
        left.join(right, [group, "_i", "_j"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    )
