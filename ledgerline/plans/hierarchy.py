"""Revenue rolled up the product category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import net
from ledgerline.operators.hierarchy import ancestor_closure
from ledgerline.sources.star import Star


def category_tree_rollup(star: Star) -> DataFrame:
    """Every category with its level, root, own net and the net of itself plus all descendants.

    Lines are summed per product, then per category; only those
    sums travel up the (small, fixed) hierarchy.
    """
    cats = star.categories.select("category_id", "category_name", "parent_category_id")
    closure = ancestor_closure(cats, "category_id", "parent_category_id")
    direct = (
        star.lines.groupBy("product_id")
        .agg(F.sum(net()).alias("net"))
        .join(star.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.sum("net").alias("direct_revenue"))
    )
    direct = cats.select("category_id").join(direct, "category_id", "left").select(
        "category_id", F.coalesce(F.col("direct_revenue"), F.lit(0)).alias("direct_revenue")
    )
    deepest = Window.partitionBy("node").orderBy(F.col("depth").desc())
    shape = (
        closure.withColumn("_rank", F.row_number().over(deepest))
        .filter(F.col("_rank") == 1)
        .select(
            F.col("node").alias("category_id"),
            (F.col("depth") + 1).alias("level"),
            F.col("ancestor").alias("root_category_id"),
        )
    )
    rollup = (
        closure.join(direct, closure["node"] == direct["category_id"])
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(F.sum("direct_revenue").alias("rollup_revenue"))
    )
    out = cats.join(shape, "category_id").join(direct, "category_id").join(rollup, "category_id")
    return conform(
        out,
        "category_id bigint, category_name string, level int, root_category_id bigint, "
        "direct_revenue decimal(38,4), rollup_revenue decimal(38,4)",
    )
