"""Corrected KPI and view definitions: every line, return and quota row counted once.

The default definitions pair rows in ways that over-count (see
:mod:`ledgerline.plans.kpis` and :mod:`ledgerline.plans.views`). These
versions match each return to its own line, sum a quota row's sales before
comparing, and count the company quota of a quarter once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import month_start, percent, ratio
from ledgerline.plans import views
from ledgerline.plans.base import (
    enriched_orders,
    rep_day_sales,
    returned_per_line,
    sold_and_returned,
    with_customer,
    with_product,
)
from ledgerline.plans.kpis import line_margin_pct
from ledgerline.sources.star import Star


def _quota_sold(star: Star) -> DataFrame:
    """Per rep with quota rows: sales summed per quota row (0 when none), then per rep.

    Each quota row is counted once; a day under two overlapping quotas
    counts in both.
    """
    reps = star.reps.select("sales_rep_id")
    quotas = star.quotas.join(reps, "sales_rep_id", "left_semi").select(
        "quota_id", "sales_rep_id", "period_start", "period_end", "quota_amount"
    )
    days = rep_day_sales(star).withColumnRenamed("sales_rep_id", "day_rep")
    cond = (quotas["sales_rep_id"] == days["day_rep"]) & days["order_date"].between(
        quotas["period_start"], quotas["period_end"]
    )
    per_quota = (
        quotas.join(days, cond, "left")
        .groupBy("quota_id", "sales_rep_id", "quota_amount")
        .agg(F.coalesce(F.sum("net"), F.lit(0)).alias("sold"))
    )
    return per_quota.groupBy("sales_rep_id").agg(
        F.sum("sold").alias("revenue"), F.sum("quota_amount").alias("quota")
    )


def quota_attainment_corrected(star: Star) -> DataFrame:
    """100 x (sales in each quota period) / (quota), each quota row counted once, per rep."""
    out = _quota_sold(star).withColumn("quota_attainment", percent(F.col("revenue"), F.col("quota")))
    return conform(out, "sales_rep_id bigint, quota_attainment double")


def reps_below_quota_corrected(
    star: Star, min_revenue: float | Decimal = 1500, max_attainment: float | Decimal = 0.8
) -> DataFrame:
    """Reps with sales >= ``min_revenue`` but below ``max_attainment`` x quota, each quota once."""
    out = _quota_sold(star).filter(
        (F.col("revenue") >= F.lit(Decimal(str(min_revenue))))
        & (F.col("revenue") < F.lit(Decimal(str(max_attainment))) * F.col("quota"))
    )
    return conform(out, "sales_rep_id bigint, revenue decimal(38,4), quota decimal(38,2)")


def product_return_rate_corrected(star: Star) -> DataFrame:
    """Returned units as a percentage of sold units per product name, each line once."""
    out = (
        sold_and_returned(star, "product_id")
        .join(star.products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("returned").alias("returned"), F.sum("sold").alias("sold"))
        .withColumn("return_rate", percent(F.col("returned"), F.col("sold")))
    )
    return conform(out, "product_name string, return_rate double")


def weak_categories_corrected(
    star: Star, max_margin: float = 50, min_return_rate: float = 10
) -> DataFrame:
    """Categories with a low mean line margin or a high return rate, each line once."""
    margin = line_margin_pct()
    lines = F.col("n_lines")
    out = (
        sold_and_returned(star, "product_id", "unit_price")
        .join(star.products.select("product_id", "category_id", "unit_cost"), "product_id")
        .groupBy("category_id")
        .agg(
            ratio(F.sum(margin * lines), F.sum(F.when(margin.isNotNull(), lines))).alias("avg_margin"),
            F.sum("returned").alias("returned"),
            F.sum("sold").alias("sold"),
        )
        .withColumn("return_rate", percent(F.col("returned"), F.col("sold")))
        .filter((F.col("avg_margin") < max_margin) | (F.col("return_rate") > min_return_rate))
    )
    return conform(out, "category_id bigint, avg_margin double, return_rate double")


def _lines_with_returns(star: Star) -> DataFrame:
    """Lines whose product and category exist, with their own returned units (NULL when none), by order_id."""
    lines = star.line_keys.join(returned_per_line(star), "line_item_id", "left")
    return star.spread(with_product(lines, star, category_cols=("category_name",)), "order_id")


def _scoped_lines_with_returns(star: Star) -> DataFrame:
    """Lines in the base sales scope with their own returned units (NULL when none)."""
    attrs = enriched_orders(star).select("order_id", "customer_id", "country")
    return _lines_with_returns(star).join(attrs, "order_id")


def customer_returns_corrected(star: Star) -> DataFrame:
    """Units sold and returned per customer, each return matched to its own line.

    Customers are met by their sums, so orders are not shuffled on customer_id.
    """
    reps = star.reps.select("sales_rep_id")
    orders = star.orders.select("order_id", "customer_id", "sales_rep_id").join(reps, "sales_rep_id", "left_semi")
    units = (
        _lines_with_returns(star)
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("total_units_sold"), F.sum("returned").alias("total_units_returned"))
    )
    out = with_customer(units, star).withColumn(
        "return_rate_pct", percent(F.col("total_units_returned"), F.col("total_units_sold"))
    )
    return conform(
        out,
        "customer_id bigint, total_units_sold bigint, total_units_returned bigint, return_rate_pct double",
    )


def product_returns_corrected(star: Star) -> DataFrame:
    """Units sold and returned per product, each return matched to its own line."""
    out = (
        _scoped_lines_with_returns(star)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_units_sold"), F.sum("returned").alias("total_units_returned"))
    )
    return conform(out, "product_id bigint, total_units_sold bigint, total_units_returned bigint")


def returns_by_month_corrected(star: Star) -> DataFrame:
    """Returns per category, customer country, reason and return month, each matched to its own line."""
    scope = _scoped_lines_with_returns(star).select("line_item_id", "category_name", "country")
    out = (
        star.returns.join(scope, "line_item_id")
        .groupBy("category_name", "country", "reason", month_start("return_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("return_count"),
            F.sum("quantity").alias("total_units_returned"),
            F.sum(F.coalesce(F.col("return_amount"), F.lit(0))).alias("total_return_value"),
        )
    )
    return conform(
        out,
        "category_name string, country string, reason string, month date, return_count bigint, "
        "total_units_returned bigint, total_return_value decimal(38,2)",
    )


def sales_executive_summary_corrected(star: Star) -> DataFrame:
    """Region-month summary with the quarter's company quota counted once and revenue not multiplied."""
    quarter_quota = F.broadcast(
        star.quotas.groupBy(
            F.year("period_start").alias("year"), F.quarter("period_start").alias("quarter")
        ).agg(F.sum("quota_amount").alias("total_quota"))
    )
    out = (
        views.vw_summary_sales(star)
        .withColumns({"year": F.year("month"), "quarter": F.quarter("month")})
        .join(quarter_quota, ["year", "quarter"], "left")
        .withColumns(
            {
                "avg_order_value": ratio(F.col("total_revenue"), F.col("order_count")),
                "quota_attainment_pct": percent(F.col("total_revenue"), F.col("total_quota")),
            }
        )
    )
    return conform(out, views.EXECUTIVE_SUMMARY)


def monthly_trend_by_country(star: Star) -> DataFrame:
    """Monthly net per country (regions summed first) against the country's previous present month."""
    prev = Window.partitionBy("country").orderBy("month")
    out = (
        views.vw_summary_sales(star)
        .groupBy("country", "month")
        .agg(F.sum("total_revenue").alias("total_revenue"), F.sum("order_count").alias("order_count"))
        .withColumns(
            {
                "avg_order_value": ratio(F.col("total_revenue"), F.col("order_count")),
                "prev_month_revenue": F.lag("total_revenue").over(prev),
            }
        )
        .withColumn(
            "mom_change_pct",
            percent(F.col("total_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")),
        )
    )
    return conform(out, views.MONTHLY_TREND)

