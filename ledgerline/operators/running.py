"""Running sums that stay distributed when a partition is large.

A window ``sum(...) OVER (PARTITION BY p ORDER BY b, k ROWS UNBOUNDED
PRECEDING)`` sends all rows of one partition ``p`` to one task. When ``p``
is coarse (a region and quarter) and grows with the data, that task grows
without bound. This operator splits the work in two levels:

1. totals per (p, b), where ``b`` is the leading sort key (a day), and a
   running sum over those totals: one row per bucket, so tiny;
2. a running sum within each (p, b), ordered by the remaining keys, plus the
   offset of all earlier buckets from level 1.

Each task then holds one bucket of one partition. NULL values are ignored
as in SQL: the running sum is NULL until the first non-NULL value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    partition: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``partition`` up to this row.

    Rows are ordered by ``bucket`` and then ``order``; ``bucket`` plus
    ``order`` must order the rows of a partition totally.
    """
    keys = [*partition, bucket]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_bucket_total"))
    earlier = (
        Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn("_offset", F.sum("_bucket_total").over(earlier)).drop("_bucket_total")
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    offset, inner = F.col("_offset"), F.col("_within")
    return (
        df.withColumn("_within", F.sum(value).over(within))
        .join(offsets, keys)
        .withColumn(
            out,
            F.when(offset.isNull() & inner.isNull(), F.lit(None)).otherwise(
                F.coalesce(offset, F.lit(0)) + F.coalesce(inner, F.lit(0))
            ),
        )
        .drop("_offset", "_within")
    )
