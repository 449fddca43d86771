"""Join reports: denormalised lines, geography and customer revenue, rep activity, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import discount_amount, gross, line_cost, months_before, net, ratio
from ledgerline.operators.interval_join import join_on_interval
from ledgerline.operators.topk import top_n
from ledgerline.plans.base import order_sales, with_customer
from ledgerline.sources.star import Star

ORDER_SUMMARY = (
    "order_id bigint, order_date date, shipping_date date, status string, customer_id bigint, "
    "customer_code string, customer_name string, customer_tier string, region_id bigint, "
    "country string, region_name string, territory string, sales_rep_id bigint, "
    "employee_code string, sales_rep_name string, line_item_id bigint, product_id bigint, "
    "sku string, product_name string, category_id bigint, quantity int, unit_price decimal(10,2), "
    "discount decimal(5,2), total_price decimal(21,2), discount_amount decimal(27,4), "
    "net_price decimal(28,4)"
)


def order_summary(star: Star) -> DataFrame:
    """One row per distinct line whose order, customer, region, rep and product all exist.

    Orders are enriched at order grain first (customer, region, rep); lines
    meet their product first and then the enriched orders on order_id.
    """
    reps = star.reps.select(
        "sales_rep_id", "employee_code", F.col("full_name").alias("sales_rep_name")
    )
    orders = with_customer(
        star.orders.select("order_id", "order_date", "shipping_date", "status", "customer_id", "sales_rep_id")
        .join(reps, "sales_rep_id"),
        star, "country", "region_name", "territory",
        customer_cols=("customer_code", "customer_name", F.col("tier").alias("customer_tier")),
    )
    prods = star.products.select("product_id", "sku", "product_name", "category_id")
    out = (
        star.lines.join(prods, "product_id")
        .join(orders, "order_id")
        .withColumns({"total_price": gross(), "discount_amount": discount_amount(), "net_price": net()})
    )
    return conform(out, ORDER_SUMMARY)


def customers_without_orders(star: Star) -> DataFrame:
    """Customers on no order row, with their region's country and name (NULL if the region is missing)."""
    regs = star.regions.select("region_id", "country", "region_name")
    out = (
        star.customers.join(star.orders.select("customer_id"), "customer_id", "left_anti")
        .join(F.broadcast(regs), "region_id", "left")
        .orderBy("customer_id")
    )
    return conform(
        out,
        "customer_id bigint, customer_code string, customer_name string, tier string, "
        "credit_limit decimal(12,2), country string, region_name string",
    )


def rep_mismatch(star: Star) -> DataFrame:
    """Orders taken by a rep other than the customer's assigned rep on the order date, or unassigned.

    Each order pairs with every assignment of its customer valid on the
    order date (closed interval, NULL end = open). Output: orders with no
    valid assignment, and pairs whose assigned rep differs from the order's
    (a NULL order rep is not a difference).
    """
    orders = star.orders.select(
        "order_id", "order_date", "customer_id", F.col("sales_rep_id").alias("order_sales_rep_id")
    )
    assigns = star.assignments.select(
        "customer_id", "start_date", "end_date", F.col("sales_rep_id").alias("assigned_sales_rep_id")
    )
    paired = join_on_interval(
        orders, assigns, "customer_id", "order_date", "start_date", "end_date", how="left", open_end=True
    )
    mismatched = paired.filter(
        F.col("start_date").isNull() | (F.col("assigned_sales_rep_id") != F.col("order_sales_rep_id"))
    )
    order_rep = star.reps.select(
        F.col("sales_rep_id").alias("order_sales_rep_id"), F.col("full_name").alias("order_sales_rep_name")
    )
    assigned_rep = star.reps.select(
        F.col("sales_rep_id").alias("assigned_sales_rep_id"), F.col("full_name").alias("assigned_sales_rep_name")
    )
    # Customers come last: two joins on customer_id in a row would keep a key account's orders in one task.
    out = (
        mismatched.join(order_rep, "order_sales_rep_id", "left")
        .join(assigned_rep, "assigned_sales_rep_id", "left")
        .join(star.customers.select("customer_id", "customer_name"), "customer_id")
    )
    return conform(
        out,
        "order_id bigint, order_date date, customer_id bigint, customer_name string, "
        "order_sales_rep_id bigint, order_sales_rep_name string, assigned_sales_rep_id bigint, "
        "assigned_sales_rep_name string",
    )


def _customer_net(star: Star, *region_cols: str, since=None) -> DataFrame:
    """Order-level net joined to the existing customer and region (optionally orders since a date)."""
    sales = order_sales(star, "customer_id", "order_date")
    if since is not None:
        sales = sales.filter(F.col("order_date") >= since)
    return with_customer(sales, star, *region_cols)


def revenue_by_geography(star: Star) -> DataFrame:
    """Net per country, region and territory of the customer; sorted by the three keys."""
    out = (
        _customer_net(star, "country", "region_name", "territory")
        .groupBy("country", "region_name", "territory")
        .agg(F.sum("net").alias("net_revenue"))
        .orderBy("country", "region_name", "territory")
    )
    return conform(out, "country string, region_name string, territory string, net_revenue decimal(38,4)")


def realized_margin(star: Star) -> DataFrame:
    """Margin of every distinct line at the product's current unit cost; the percentage is a fraction of net."""
    prods = star.products.select("product_id", "product_name", "unit_cost")
    out = (
        star.lines.join(prods, "product_id")
        .withColumns({"net_price": net(), "total_cost": line_cost()})
        .withColumn("realized_margin_value", F.col("net_price") - F.col("total_cost"))
        .withColumn("realized_margin_pct", ratio(F.col("realized_margin_value"), F.col("net_price")))
    )
    return conform(
        out,
        "line_item_id bigint, order_id bigint, product_id bigint, product_name string, quantity int, "
        "unit_cost decimal(10,2), unit_price decimal(10,2), discount decimal(5,2), "
        "net_price decimal(28,4), total_cost decimal(21,2), realized_margin_value decimal(29,4), "
        "realized_margin_pct double",
    )


def stale_active_products(star: Star, as_of: str = "2025-12-31", months: int = 12) -> DataFrame:
    """Active products with no line on an order dated on or after ``as_of`` minus ``months``."""
    recent_orders = star.orders.filter(F.col("order_date") >= months_before(as_of, months)).select("order_id")
    recent = (
        star.raw("fact_order_line_items")
        .select("order_id", "product_id")
        .join(recent_orders, "order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    out = star.products.filter(F.col("is_active")).join(recent, "product_id", "left_anti")
    return conform(
        out, "product_id bigint, sku string, product_name string, category_id bigint, is_active boolean"
    )


def revenue_by_customer(star: Star) -> DataFrame:
    """All-time net per existing customer, descending."""
    names = star.customers.select("customer_id", "customer_name")
    out = (
        order_sales(star, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("net").alias("total_revenue"))
        .join(names, "customer_id")
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )
    return conform(out, "customer_id bigint, customer_name string, total_revenue decimal(38,4)")


def revenue_by_region(star: Star) -> DataFrame:
    """All-time net per country and region of the customer, descending."""
    out = (
        _customer_net(star, "country", "region_name")
        .groupBy("country", "region_name")
        .agg(F.sum("net").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )
    return conform(out, "country string, region_name string, total_revenue decimal(38,4)")


def rep_performance_ttm(star: Star, as_of: str = "2025-12-31", months: int = 12) -> DataFrame:
    """Trailing-window orders, distinct customers, net and net per order for each existing rep."""
    reps = star.reps.select(
        "sales_rep_id", "employee_code", F.col("full_name").alias("sales_rep_name")
    )
    out = (
        order_sales(star, "sales_rep_id", "customer_id", "order_date")
        .filter(F.col("order_date") >= months_before(as_of, months))
        .groupBy("sales_rep_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("customer_id").alias("distinct_customers"),
            F.sum("net").alias("net_revenue"),
        )
        .join(reps, "sales_rep_id")
        .withColumn("avg_order_value", ratio(F.col("net_revenue"), F.col("order_count")))
        .orderBy(F.col("net_revenue").desc_nulls_last())
    )
    return conform(
        out,
        "sales_rep_id bigint, employee_code string, sales_rep_name string, order_count bigint, "
        "distinct_customers bigint, net_revenue decimal(38,4), avg_order_value double",
    )


def top_customers_ttm(star: Star, as_of: str = "2025-12-31", months: int = 12, n: int = 50) -> DataFrame:
    """The ``n`` customers with the highest trailing-window net, with profile and geography."""
    totals = with_customer(
        order_sales(star, "customer_id", "order_date")
        .filter(F.col("order_date") >= months_before(as_of, months))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net_revenue")),
        star, "country", "region_name", "territory",
        customer_cols=("customer_code", "customer_name", F.col("tier").alias("customer_tier"), "credit_limit"),
    )
    return conform(
        top_n(totals, n, "net_revenue", ["customer_id"]),
        "customer_id bigint, customer_code string, customer_name string, customer_tier string, "
        "credit_limit decimal(12,2), country string, region_name string, territory string, "
        "order_count bigint, net_revenue decimal(38,4)",
    )
