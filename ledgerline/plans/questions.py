"""Business questions: filters, anti joins and top lists over customers, products, orders and reps."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import months_before
from ledgerline.operators.topk import top_n
from ledgerline.plans.base import customer_geo, order_sales
from ledgerline.sources.star import Star


def high_credit_customers(
    star: Star, country: str = "Belgium", tier: str = "Gold", min_credit: float | Decimal = 50000
) -> DataFrame:
    """Customers of one country and tier with credit above ``min_credit``; credit descending.

    Comparisons are exact: 'gold' or ' Gold' is not 'Gold'.
    """
    cust = customer_geo(
        star, "country", "region_name",
        customer_cols=("customer_code", "customer_name", "tier", "credit_limit"),
    )
    out = cust.filter(
        (F.col("country") == country)
        & (F.col("tier") == tier)
        & (F.col("credit_limit") > F.lit(Decimal(str(min_credit))))
    ).orderBy(F.col("credit_limit").desc())
    return conform(
        out,
        "customer_code string, customer_name string, tier string, credit_limit decimal(12,2), "
        "country string, region_name string",
    )


def open_orders_latest_quarter(
    star: Star, statuses: Sequence[str] = ("Pending", "Partially Delivered"), quarter: int = 3
) -> DataFrame:
    """Gross value of open orders placed in ``quarter`` of the latest year that has such orders.

    The year is a one-row aggregate over the orders table, broadcast to the
    filter; an order needs at least one line and an existing customer.
    """
    open_q = star.orders.filter(
        F.col("status").isin(list(statuses)) & (F.quarter("order_date") == quarter)
    )
    latest = F.broadcast(open_q.agg(F.max(F.year("order_date")).alias("latest_year")))
    chosen = open_q.join(latest, F.year("order_date") == F.col("latest_year")).select(
        "order_id", "customer_id", "order_date", "status"
    )
    names = star.customers.select("customer_id", "customer_name")
    out = (
        order_sales(star)
        .select("order_id", F.col("gross").alias("total_order_value"))
        .join(chosen, "order_id")
        .join(names, "customer_id")
    )
    return conform(
        out,
        "order_id bigint, customer_name string, order_date date, status string, "
        "total_order_value decimal(38,2)",
    )


def high_margin_products(star: Star, min_margin: float | Decimal = 0.3) -> DataFrame:
    """Products whose list-price margin (list - cost) / list exceeds ``min_margin``.

    The filter is exact decimal arithmetic on the unrounded margin; the
    margin is shown as a percentage rounded half up to one decimal.
    """
    lp, uc = F.col("list_price"), F.col("unit_cost")
    m = F.lit(Decimal(str(min_margin)))
    above = F.when(lp > 0, (lp - uc) > m * lp).when(lp < 0, (lp - uc) < m * lp)
    out = (
        star.products.filter(above)
        .withColumn("margin_percent", F.round((lp - uc) * F.lit(100) / lp, 1))
        .orderBy(F.col("margin_percent").desc())
    )
    return conform(
        out,
        "product_id bigint, product_name string, unit_cost decimal(10,2), "
        "list_price decimal(10,2), margin_percent decimal(38,1)",
    )


def unassigned_reps(star: Star, as_of: str = "2025-12-31", months: int = 6) -> DataFrame:
    """Reps with no assignment that is open or ended after ``as_of`` minus ``months``.

    Start dates are ignored, so future-dated assignments count as assigned.
    """
    cutoff = months_before(as_of, months)
    assigned = star.assignments.filter(
        F.col("end_date").isNull() | (F.col("end_date") > cutoff)
    ).select("sales_rep_id")
    out = star.reps.join(assigned, "sales_rep_id", "left_anti")
    return conform(out, "sales_rep_id bigint, full_name string")


def products_by_keyword(star: Star, keywords: Sequence[str] = ("Pro", "Plus", "Max")) -> DataFrame:
    """Products whose name contains any keyword as a substring, case ignored."""
    name = F.lower(F.trim(F.col("product_name")))
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | name.contains(kw.lower())
    return conform(star.products.filter(hit), "product_id bigint, product_name string")


def delayed_orders(star: Star, country: str = "Belgium", days: int = 14) -> DataFrame:
    """Orders of one country's customers shipped more than ``days`` days after being placed."""
    cust = customer_geo(star, "country").filter(F.col("country") == country).select("customer_id")
    out = star.orders.filter(
        F.datediff(F.col("shipping_date"), F.col("order_date")) > days
    ).join(cust, "customer_id", "left_semi")
    return conform(out, "order_id bigint, order_date date, shipping_date date")


def top_customers(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest all-time net; ties to the smaller id, NULL last."""
    names = star.customers.select("customer_id", "customer_name")
    totals = (
        order_sales(star, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("net").alias("lifetime_value"))
        .join(names, "customer_id")
    )
    return conform(
        top_n(totals, n, "lifetime_value", ["customer_id"]),
        "customer_id bigint, customer_name string, lifetime_value decimal(38,4)",
    )


def inactive_customers(star: Star, as_of: str = "2025-12-31", months: int = 6) -> DataFrame:
    """Customers whose last order is on or before the cutoff, or who never ordered."""
    last = star.orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    out = (
        star.customers.select("customer_id", "customer_name")
        .join(last, "customer_id", "left")
        .filter(F.col("last_order_date").isNull() | (F.col("last_order_date") <= months_before(as_of, months)))
    )
    return conform(out, "customer_id bigint, customer_name string, last_order_date date")


def unsold_products(star: Star) -> DataFrame:
    """Products on no order line at all (any line row counts as a sale).

    The sold product ids are de-duplicated map-side before the anti join,
    so a best-selling product sends one row per partition, not all its lines.
    """
    sold = star.raw("fact_order_line_items").select("product_id").distinct()
    return conform(
        star.products.join(sold, "product_id", "left_anti"), "product_id bigint, product_name string"
    )


def top_reps(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` existing reps with the highest all-time net on their orders."""
    names = star.reps.select("sales_rep_id", "full_name")
    totals = (
        order_sales(star, "sales_rep_id")
        .groupBy("sales_rep_id")
        .agg(F.sum("net").alias("total_revenue"))
        .join(names, "sales_rep_id")
    )
    return conform(
        top_n(totals, n, "total_revenue", ["sales_rep_id"]),
        "sales_rep_id bigint, full_name string, total_revenue decimal(38,4)",
    )

