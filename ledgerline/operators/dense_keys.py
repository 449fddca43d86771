"""Dense 1..N numbering of rows in a stated order, computed in parallel.

``row_number() OVER (ORDER BY k)`` without a partition sends every row to
one task. Instead the rows are range-partitioned and sorted by ``k``; each
partition numbers its rows locally (``monotonically_increasing_id`` packs
the partition index in its upper bits and the row's position in the lower
33), the per-partition counts (one row per partition) are turned into
offsets, and each row's number is offset + position + 1. Because ``k`` is
totally ordered and unique, the result is the row's rank in ``k`` order
whatever the partitioning.

The numbered rows are checkpointed to the session's checkpoint folder so
the two passes over them (counts and numbering) see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def dense_number(df: DataFrame, order_col: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... in ascending ``order_col`` (values must be unique and non-NULL)."""
    mid = F.monotonically_increasing_id()
    key = F.col(order_col).asc()
    # Without a fixed count, adaptive execution sizes the range partitions to the data
    # (merging only neighbouring ranges, so the order is kept).
    ranged = df.repartitionByRange(num_partitions, key) if num_partitions else df.repartitionByRange(key)
    local = (
        ranged.sortWithinPartitions(order_col)
        .withColumn("_mid", mid)
        .withColumns(
            {
                "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
                "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
            }
        )
        .drop("_mid")
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset")
    )


def padded_code(prefix: str, number: F.Column, width: int = 6) -> F.Column:
    """``prefix`` + number zero-padded to ``width`` digits; longer numbers are written in full."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix),
        F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0")),
    )


def assign_keys(
    df: DataFrame, order_by: str, prefix: str, width: int = 6, id_col: str = "id", code_col: str = "code"
) -> DataFrame:
    """Add a dense surrogate key (1..N in ``order_by`` order) and a business code ``prefix`` + padded key.

    ``order_by`` must be unique and non-NULL, so the keys do not depend on
    how the data is split.
    """
    numbered = dense_number(df, order_by, id_col)
    return numbered.withColumn(code_col, padded_code(prefix, F.col(id_col), width))
