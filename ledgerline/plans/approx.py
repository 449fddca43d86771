"""Approximate aggregates for dashboards over very large fact tables.

Both use fixed-size mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for percentiles) that combine map-side, so a
group's cost does not grow with its number of rows and hot groups never
gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import month_start
from ledgerline.plans.base import order_totals, with_customer
from ledgerline.sources.star import Star

KEYS = ["country", "region_name", "month"]


def approx_distinct_customers_by_region_month(
    star: Star, relative_sd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Estimated distinct buying customers per customer country, region and month.

    The estimate is HyperLogLog++ with ``relative_sd`` standard error (a 5%
    error is five standard errors at the default). Groups whose estimate is
    under ``exact_below`` are recounted exactly: small groups are where a
    relative error matters most, and counting them exactly costs little.
    """
    orders = with_customer(
        star.orders.select("customer_id", month_start("order_date").alias("month")), star, "country", "region_name"
    ).select(*KEYS, "customer_id")
    estimates = orders.groupBy(*KEYS).agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("estimate")
    )
    # One row per small group: bounded by regions x months, never by rows.
    small = F.broadcast(estimates.filter(F.col("estimate") < exact_below).select(*KEYS))
    exact = (
        orders.join(small, KEYS, "left_semi")
        .distinct()
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    out = estimates.join(exact, KEYS, "left").withColumn(
        "customers_estimate", F.coalesce(F.col("exact"), F.col("estimate"))
    )
    return conform(out, "country string, region_name string, month date, customers_estimate bigint")


def approx_order_value_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate 50th, 90th and 99th percentile of net order value per country.

    Orders need lines with a non-NULL net and an existing customer and
    region. With ``accuracy`` A the rank error is at most count / A.
    """
    values = with_customer(
        order_totals(star)
        .filter(F.col("net").isNotNull())
        .select("order_id", "net")
        .join(star.orders.select("order_id", "customer_id"), "order_id"),
        star,
        "country",
    )
    out = (
        values.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.percentile_approx("net", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .select("country", "order_count", *[F.col("p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )
    return conform(
        out, "country string, order_count bigint, p50 decimal(38,4), p90 decimal(38,4), p99 decimal(38,4)"
    )
