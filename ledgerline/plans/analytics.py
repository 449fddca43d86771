"""Window and subquery analytics: RFM segments, month-over-month trends, running totals, rankings.

Scalars such as "the latest order date" or "the latest year" are one-row
aggregates broadcast to the rows that use them; nothing is collected to the
Spark driver. Rankings and top-k per group use window functions whose
partitions are small (regions, countries); the running total splits its
partitions by day (:mod:`ledgerline.operators.running`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import months_before, quarter_bounds, ratio
from ledgerline.functions.rfm import frequency_score, monetary_score, recency_score, segment
from ledgerline.operators.ranking import group_mean, rank_within
from ledgerline.operators.running import running_sum
from ledgerline.operators.topk import top_n_per_group
from ledgerline.plans.base import order_sales, order_totals, with_customer
from ledgerline.sources.star import Star


def rfm_segments(star: Star) -> DataFrame:
    """Score every customer on recency, frequency and monetary value and assign a segment.

    Frequency counts (order, line) rows, an order without lines counting
    once; recency is days before the latest order date of the whole orders
    table; customers without orders score as Lost with NULL recency.
    """
    anchor = F.broadcast(star.orders.agg(F.max("order_date").alias("anchor_date")))
    per_order = star.orders.select("order_id", "customer_id", "order_date").join(
        order_totals(star).select("order_id", "n_lines", "net"), "order_id", "left"
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.sum(F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1))).alias("frequency"),
        F.sum("net").alias("monetary"),
    )
    recency = F.datediff(F.col("anchor_date"), F.col("last_order_date"))
    out = (
        star.customers.select("customer_id", "customer_name")
        .join(per_customer, "customer_id", "left")
        .crossJoin(anchor)
        .withColumns(
            {
                "frequency": F.coalesce(F.col("frequency"), F.lit(0)),
                "monetary": F.coalesce(F.col("monetary"), F.lit(0)),
                "recency": recency,
            }
        )
        .withColumns(
            {
                "r_score": recency_score(F.col("recency")),
                "f_score": frequency_score(F.col("frequency")),
                "m_score": monetary_score(F.col("monetary"), floor_two=False),
            }
        )
        .withColumn("segment", segment(F.col("r_score"), F.col("f_score")))
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, last_order_date date, frequency bigint, "
        "monetary decimal(38,4), recency int, r_score int, f_score int, m_score int, segment string",
    )


def country_months(star: Star) -> DataFrame:
    """Net per customer country, year and month of order date, over orders with lines."""
    return (
        with_customer(order_sales(star, "customer_id", "order_date"), star, "country")
        .groupBy("country", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("net").alias("revenue"))
    )


def mom_revenue(star: Star) -> DataFrame:
    """Monthly net per country against the country's previous present month; change as a fraction."""
    prev = Window.partitionBy("country").orderBy("year", "month")
    out = (
        country_months(star)
        .withColumn("prev_revenue", F.lag("revenue").over(prev))
        .withColumn("change", F.col("revenue") - F.col("prev_revenue"))
        .withColumn("pct_change", ratio(F.col("change"), F.col("prev_revenue")))
    )
    return conform(
        out,
        "country string, year int, month int, revenue decimal(38,4), prev_revenue decimal(38,4), "
        "change decimal(38,4), pct_change double",
    )


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Monthly net per country with the previous present month and the difference; sorted."""
    prev = Window.partitionBy("country").orderBy("year", "month")
    out = (
        country_months(star)
        .withColumn("prev_revenue", F.lag("revenue").over(prev))
        .withColumn("diff", F.col("revenue") - F.col("prev_revenue"))
        .orderBy("country", "year", "month")
    )
    return conform(
        out,
        "country string, year int, month int, revenue decimal(38,4), prev_revenue decimal(38,4), "
        "diff decimal(38,4)",
    )


def running_total_by_quarter(star: Star) -> DataFrame:
    """Cumulative order net within each rep region and quarter, in order-date then order-id order.

    Orders need an existing rep with an existing region and at least one line.
    """
    reps = star.reps.select("sales_rep_id", "region_id").join(
        F.broadcast(star.regions.select("region_id", "region_name")), "region_id"
    )
    orders = (
        order_sales(star, "sales_rep_id", "order_date")
        .join(reps, "sales_rep_id")
        .select(
            "region_name",
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "order_date",
            "order_id",
            F.col("net").alias("order_revenue"),
        )
    )
    out = running_sum(
        orders,
        partition=["region_name", "year", "quarter"],
        bucket="order_date",
        order=["order_id"],
        value="order_revenue",
        out="running_total",
    )
    return conform(
        out,
        "region_name string, year int, quarter int, order_id bigint, order_revenue decimal(38,4), "
        "running_total decimal(38,4)",
    )


def _period_reps(star: Star, as_of: str) -> DataFrame:
    """Reps (with their own region) having an order in the quarter of ``as_of``, with that quarter's net."""
    start, end = quarter_bounds(as_of)
    period_orders = star.orders.filter(F.col("order_date").between(start, end)).select(
        "order_id", "sales_rep_id"
    )
    net = (
        period_orders.join(order_totals(star).select("order_id", "net"), "order_id", "left")
        .groupBy("sales_rep_id")
        .agg(F.sum("net").alias("revenue"))
    )
    reps = star.reps.select("sales_rep_id", "full_name", "region_id").join(
        F.broadcast(star.regions.select("region_id", "region_name")), "region_id"
    )
    return net.join(reps, "sales_rep_id")


def _rank_in_region(df: DataFrame) -> DataFrame:
    """Rank by attainment within the region name, and the region's mean attainment."""
    ranked = rank_within(df, ["region_name"], "attainment", "rank_in_region")
    return group_mean(ranked, ["region_name"], "attainment", "region_avg")


def rep_rank_in_region(star: Star, as_of: str = "2025-12-31") -> DataFrame:
    """Rank reps in their region by current-quarter attainment, by the default definition.

    Quotas pair with reps on the rep alone, so the quarter's revenue is
    multiplied by the rep's number of quota rows (of any period) and the
    quota is the rep's largest quota amount ever.
    """
    quota_stats = star.quotas.groupBy("sales_rep_id").agg(
        F.count(F.lit(1)).alias("quota_rows"), F.max("quota_amount").alias("quota")
    )
    out = (
        _period_reps(star, as_of)
        .join(quota_stats, "sales_rep_id", "left")
        .withColumn("revenue", F.col("revenue") * F.coalesce(F.col("quota_rows"), F.lit(1)))
        .withColumn("attainment", ratio(F.col("revenue"), F.col("quota")))
    )
    return conform(
        _rank_in_region(out),
        "sales_rep_id bigint, full_name string, region_name string, revenue decimal(38,4), "
        "quota decimal(12,2), attainment double, rank_in_region int, region_avg double",
    )


def rep_rank_in_region_corrected(star: Star, as_of: str = "2025-12-31") -> DataFrame:
    """Rank reps in their region by attainment of the quota rows starting in the current quarter."""
    start, end = quarter_bounds(as_of)
    quota = (
        star.quotas.filter(F.col("period_start").between(start, end))
        .groupBy("sales_rep_id")
        .agg(F.sum("quota_amount").alias("quota"))
    )
    out = (
        _period_reps(star, as_of)
        .join(quota, "sales_rep_id", "left")
        .withColumn("attainment", ratio(F.col("revenue"), F.col("quota")))
    )
    return conform(
        _rank_in_region(out),
        "sales_rep_id bigint, full_name string, region_name string, revenue decimal(38,4), "
        "quota decimal(38,2), attainment double, rank_in_region int, region_avg double",
    )


def _customer_revenue(star: Star, orders: DataFrame) -> DataFrame:
    """Net per customer over the given orders' lines, with name, tier and region country."""
    revenue = (
        orders.join(order_totals(star).select("order_id", "net"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("net").alias("revenue"))
    )
    return with_customer(revenue, star, "country", customer_cols=("customer_name", "tier"))


def top_customer_per_country(star: Star) -> DataFrame:
    """Each country's best customer by net in the year of the latest order."""
    latest = F.broadcast(star.orders.agg(F.year(F.max("order_date")).alias("latest_year")))
    orders = star.orders.join(latest, F.year("order_date") == F.col("latest_year")).select(
        "order_id", "customer_id"
    )
    out = top_n_per_group(_customer_revenue(star, orders), 1, ["country"], "revenue", ["customer_id"])
    return conform(
        out,
        "customer_id bigint, customer_name string, country string, tier string, "
        "revenue decimal(38,4), rn int",
    )


def top_n_customers_per_country(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` customers of each country with the highest all-time net; sorted by country, revenue."""
    orders = star.orders.select("order_id", "customer_id")
    out = top_n_per_group(
        _customer_revenue(star, orders), n, ["country"], "revenue", ["customer_id"]
    ).orderBy("country", F.col("revenue").desc_nulls_last(), "customer_id")
    return conform(out, "customer_id bigint, customer_name string, country string, revenue decimal(38,4)")


def products_absent_from_top_regions(
    star: Star, as_of: str = "2025-12-31", min_revenue: float = 1000000
) -> DataFrame:
    """Products never sold into a region whose trailing-year net exceeds ``min_revenue``.

    Top regions are a subset of the fixed region table, so they are
    broadcast; when none qualifies every product is returned.
    """
    top_regions = (
        with_customer(
            order_sales(star, "customer_id", "order_date").filter(F.col("order_date") > months_before(as_of, 12)),
            star,
        )
        .groupBy("region_id")
        .agg(F.sum("net").alias("net"))
        .filter(F.col("net") > F.lit(Decimal(str(min_revenue))))
        .select("region_id")
    )
    top_orders = (
        star.orders.select("order_id", "customer_id")
        .join(star.customers.select("customer_id", "region_id"), "customer_id")
        .join(F.broadcast(top_regions), "region_id", "left_semi")
        .select("order_id")
    )
    sold = (
        star.lines.select("order_id", "product_id")
        .join(top_orders, "order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    out = star.products.join(sold, "product_id", "left_anti")
    return conform(out, "product_id bigint, product_name string")
