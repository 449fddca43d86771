"""Point-in-interval joins keyed by an entity.

A point (an order date) matches every interval of the same entity that
contains it; intervals may overlap, so a point can match several. The
entity equality stays in the join condition, so Spark plans an equi-join
(hash or sort-merge on the key) with the date range as a residual filter,
never a nested loop over all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def contains(point: Column, start: Column, end: Column, open_end: bool = False) -> Column:
    """``start <= point <= end``; with ``open_end`` a NULL end means the interval is still open."""
    upper = (end.isNull() | (point <= end)) if open_end else (point <= end)
    return (start <= point) & upper


def join_on_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point: str,
    start: str,
    end: str,
    how: str = "inner",
    open_end: bool = False,
) -> DataFrame:
    """Pair each row of ``points`` with the ``intervals`` of the same ``key`` containing ``point``.

    ``intervals`` must name its key column ``key`` as well; the result keeps
    one ``key`` column (the points' one).
    """
    iv = intervals.withColumnRenamed(key, "_interval_key")
    cond = (points[key] == iv["_interval_key"]) & contains(
        points[point], iv[start], iv[end], open_end
    )
    return points.join(iv, cond, how).drop("_interval_key")
