"""Promotion uplift and customer cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import month_start, net, percent
from ledgerline.operators.interval_join import join_on_interval
from ledgerline.sources.star import Star

UPLIFT = (
    "promotion_id bigint, product_id bigint, promotion_name string, discount_rate decimal(5,2), "
    "start_date date, end_date date, window_days int, promo_units bigint, prior_units bigint, "
    "promo_net decimal(38,4), prior_net decimal(38,4), uplift_pct double"
)


def promotion_uplift(star: Star) -> DataFrame:
    """Each valid promotion's net and units inside its window against the equally long window before it.

    A promotion covers [start_date, end_date]; the prior window is the same
    number of days ending the day before start_date. Sales are distinct lines
    of the promoted product on existing orders, by order date. Promotions
    ending before they start are left out. Lines are first summed per product
    and day, so a best-selling product meets its promotions one day at a time.
    """
    daily = (
        star.lines.join(star.orders.select("order_id", "order_date"), "order_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"), F.sum(net()).alias("net"))
    )
    days = F.datediff(F.col("end_date"), F.col("start_date")) + 1
    promos = (
        star.promotions.filter(F.col("end_date") >= F.col("start_date"))
        .withColumn("window_days", days)
        .withColumn("prior_start", F.date_sub(F.col("start_date"), days))
    )
    paired = join_on_interval(
        daily, promos.select("product_id", "promotion_id", "prior_start", "end_date", "start_date"),
        "product_id", "order_date", "prior_start", "end_date",
    )
    in_promo = F.col("order_date") >= F.col("start_date")
    sums = paired.groupBy("promotion_id").agg(
        F.sum(F.when(in_promo, F.col("units"))).alias("promo_units"),
        F.sum(F.when(~in_promo, F.col("units"))).alias("prior_units"),
        F.sum(F.when(in_promo, F.col("net"))).alias("promo_net"),
        F.sum(F.when(~in_promo, F.col("net"))).alias("prior_net"),
    )
    out = (
        promos.join(sums, "promotion_id", "left")
        .withColumns(
            {
                "promo_units": F.coalesce(F.col("promo_units"), F.lit(0)),
                "prior_units": F.coalesce(F.col("prior_units"), F.lit(0)),
                "promo_net": F.coalesce(F.col("promo_net"), F.lit(0)),
                "prior_net": F.coalesce(F.col("prior_net"), F.lit(0)),
            }
        )
        .withColumn("uplift_pct", percent(F.col("promo_net") - F.col("prior_net"), F.col("prior_net")))
    )
    return conform(out, UPLIFT)


COHORTS = (
    "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention_pct double"
)


def cohort_retention(star: Star) -> DataFrame:
    """Customers grouped by the month of their first order, and the share ordering in each later month.

    Orders of existing customers count. months_since is 0 for the first-order
    month. Each customer contributes one (customer, month) row per active
    month, de-duplicated map-side, so a customer with many orders costs no more
    than one with a single order per month.
    """
    active = (
        star.orders.join(star.customers.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, "customer_id").withColumn(
        "months_since", F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month").withColumn(
        "retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))
    )
    return conform(out, COHORTS)
