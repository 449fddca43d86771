"""Revenue, margin, order-value, return-rate and quota KPIs, with their aggregate filters.

Several of these keep their default definitions even where they pair rows
in a way that weights them unevenly (a line with k returns counted k times,
a quota counted once per sold line); each docstring says so. The pairs are
never materialised: the per-pair sums are computed from per-group counts.
Definitions without the uneven weighting are in :mod:`ledgerline.plans.corrected`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import net, percent, ratio
from ledgerline.operators.interval_join import join_on_interval
from ledgerline.operators.topk import top_n
from ledgerline.plans.base import order_sales, rep_day_sales, sold_and_returned, with_customer
from ledgerline.sources.star import Star


def gross_revenue_by_month_country(star: Star) -> DataFrame:
    """Gross sales per calendar month and customer country, sorted by year, month, country."""
    out = (
        with_customer(order_sales(star, "customer_id", "order_date"), star, "country")
        .groupBy(
            F.year("order_date").alias("Year"),
            F.month("order_date").alias("Month"),
            F.col("country").alias("Country"),
        )
        .agg(F.sum("gross").alias("GrossRevenue"))
        .orderBy("Year", "Month", "Country")
    )
    return conform(out, "Year int, Month int, Country string, GrossRevenue decimal(38,2)")


def net_revenue_by_quarter_category(star: Star) -> DataFrame:
    """Net sales per calendar quarter and product category.

    Lines are summed per (order, category) on the lines' own partitioning,
    then meet orders at that grain.
    """
    cats = star.products.select("product_id", "category_id")
    per_order = (
        star.lines.join(cats, "product_id")
        .groupBy("order_id", "category_id")
        .agg(F.sum(net()).alias("net"))
    )
    out = (
        per_order.join(star.orders.select("order_id", "order_date"), "order_id")
        .groupBy(
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "category_id",
        )
        .agg(F.sum("net").alias("net_revenue"))
    )
    return conform(out, "year int, quarter int, category_id bigint, net_revenue decimal(38,4)")


def gross_margin_pct_by_category(star: Star) -> DataFrame:
    """100 x margin / net per category, at current cost, over lines with a net."""
    prods = star.products.select("product_id", "category_id", "unit_cost")
    per_product = star.lines.groupBy("product_id").agg(
        F.sum(net()).alias("net"), F.sum(F.when(net().isNotNull(), F.col("quantity"))).alias("quantity")
    )
    out = (
        per_product.join(prods, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum(F.col("net") - F.col("quantity") * F.col("unit_cost")).alias("margin"),
            F.sum("net").alias("net"),
        )
        .withColumn("gross_margin_percent", percent(F.col("margin"), F.col("net")))
    )
    return conform(out, "category_id bigint, gross_margin_percent double")


def avg_order_value_by_region_month(star: Star) -> DataFrame:
    """Net per distinct order, per customer region and month of the year (years pooled)."""
    cust = star.customers.select("customer_id", "region_id")
    out = (
        order_sales(star, "customer_id", "order_date")
        .join(cust, "customer_id")
        .groupBy("region_id", F.month("order_date").alias("month"))
        .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("orders"))
        .withColumn("avg_order_value", ratio(F.col("net"), F.col("orders")))
    )
    return conform(out, "region_id bigint, month int, avg_order_value double")


def product_return_rate(star: Star) -> DataFrame:
    """Returned units as a percentage of sold units per product name, on line-return pairs.

    A line with k returns adds its sold quantity k times, as the default
    query does; 0 for names without returns, NULL when nothing was sold.
    """
    out = (
        sold_and_returned(star, "product_id")
        .join(star.products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("returned").alias("returned"), F.sum("paired_sold").alias("sold"))
        .withColumn("return_rate", percent(F.col("returned"), F.col("sold")))
    )
    return conform(out, "product_name string, return_rate double")


def _quota_pairs(star: Star) -> DataFrame:
    """Per rep: net and quota summed over (line, covering quota) pairs.

    Lines are first reduced to one row per rep and day; each such row pairs
    with the rep's quota periods containing the day. A quota contributes its
    amount once per line it covers.
    """
    days = rep_day_sales(star)
    quotas = star.quotas.select("sales_rep_id", "period_start", "period_end", "quota_amount")
    paired = join_on_interval(days, quotas, "sales_rep_id", "order_date", "period_start", "period_end")
    return paired.groupBy("sales_rep_id").agg(
        F.sum("net").alias("revenue"),
        F.sum(F.col("quota_amount") * F.col("n_lines")).alias("quota"),
    )


def quota_attainment(star: Star) -> DataFrame:
    """100 x net / quota per rep, with the quota counted once per sold line in its period."""
    out = _quota_pairs(star).withColumn(
        "quota_attainment", percent(F.col("revenue"), F.col("quota"))
    )
    return conform(out, "sales_rep_id bigint, quota_attainment double")


def order_frequency(star: Star) -> DataFrame:
    """Orders per distinct quarter-of-year (1-4, years pooled) for each customer with orders."""
    out = (
        star.orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct(F.quarter("order_date")).alias("quarters"),
        )
        .join(star.customers.select("customer_id", "tier"), "customer_id")
        .withColumn("order_frequency", ratio(F.col("orders"), F.col("quarters")))
    )
    return conform(out, "customer_id bigint, tier string, order_frequency double")


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest all-time net; ties to the smaller name."""
    per_product = star.lines.groupBy("product_id").agg(F.sum(net()).alias("net"))
    names = star.products.select("product_id", "product_name")
    totals = (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(F.sum("net").alias("total_revenue"))
    )
    return conform(
        top_n(totals, n, "total_revenue", ["product_name"]),
        "product_name string, total_revenue decimal(38,4)",
    )


def line_margin_pct() -> Column:
    """100 x (unit_price - unit_cost) / unit_price for one line; NULL when the price is 0."""
    return percent(F.col("unit_price") - F.col("unit_cost"), F.col("unit_price"))


def weak_categories(star: Star, max_margin: float = 50, min_return_rate: float = 10) -> DataFrame:
    """Categories with a low mean line margin or a high return rate, on line-return pairs.

    Each (line, return) pair is one row, so a line with k returns weighs k
    times in both the margin mean and the sold units.
    """
    v = line_margin_pct()
    w = F.col("n_pairs")
    out = (
        sold_and_returned(star, "product_id", "unit_price")
        .join(star.products.select("product_id", "category_id", "unit_cost"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum(v * w).alias("margin_sum"),
            F.sum(F.when(v.isNotNull(), w)).alias("margin_rows"),
            F.sum("returned").alias("returned"),
            F.sum("paired_sold").alias("sold"),
        )
        .withColumns(
            {
                "avg_margin": ratio(F.col("margin_sum"), F.col("margin_rows")),
                "return_rate": percent(F.col("returned"), F.col("sold")),
            }
        )
        .filter((F.col("avg_margin") < max_margin) | (F.col("return_rate") > min_return_rate))
    )
    return conform(out, "category_id bigint, avg_margin double, return_rate double")


def reps_below_quota(
    star: Star, min_revenue: float | Decimal = 1500, max_attainment: float | Decimal = 0.8
) -> DataFrame:
    """Reps with net >= ``min_revenue`` but below ``max_attainment`` x quota, on line-quota pairs."""
    out = _quota_pairs(star).filter(
        (F.col("revenue") >= F.lit(Decimal(str(min_revenue))))
        & (F.col("revenue") < F.lit(Decimal(str(max_attainment))) * F.col("quota"))
    )
    return conform(out, "sales_rep_id bigint, revenue decimal(38,4), quota decimal(38,2)")


def frequent_low_value_customers(
    star: Star, min_orders: int = 6, max_value: float = 2200
) -> DataFrame:
    """Customers with more than ``min_orders`` orders whose mean gross line value is below ``max_value``."""
    out = (
        order_sales(star, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("gross").alias("gross"),
            F.sum("n_lines").alias("n_lines"),
        )
        .withColumn("avg_order_value", ratio(F.col("gross"), F.col("n_lines")))
        .filter((F.col("total_orders") > min_orders) & (F.col("avg_order_value") < max_value))
        .join(star.customers.select("customer_id"), "customer_id", "left_semi")
    )
    return conform(out, "customer_id bigint, total_orders bigint, avg_order_value double")

