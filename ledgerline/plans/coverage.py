"""Territory coverage: how many of a rep's assigned customers order each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import month_start, percent
from ledgerline.sources.star import Star

COVERAGE = (
    "sales_rep_id bigint, month date, assigned_customers bigint, ordering_customers bigint, "
    "coverage_pct double"
)


def rep_territory_coverage(star: Star) -> DataFrame:
    """Per rep and month: customers assigned to it that month, and how many of them ordered then.

    Months run from the first to the last month with orders. An assignment
    covers a month when it starts on or before the month's last day and has
    not ended before its first day (a NULL end is open). A customer orders in
    a month when any of its orders, taken by any rep, is dated in it. Each
    assignment expands to at most the months of the order data, and customer
    months are de-duplicated map-side before they meet the assignments.
    """
    bounds = F.broadcast(
        star.orders.agg(
            month_start(F.min("order_date")).alias("first_month"),
            month_start(F.max("order_date")).alias("last_month"),
        )
    )
    start = F.greatest(month_start("start_date"), F.col("first_month"))
    end = F.least(month_start(F.coalesce(F.col("end_date"), F.col("last_month"))), F.col("last_month"))
    assigned = (
        star.assignments.crossJoin(bounds)
        .filter(start <= end)
        .select(
            "sales_rep_id",
            "customer_id",
            F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
        .distinct()
    )
    ordering = (
        star.orders.select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .withColumn("_ordered", F.lit(1))
    )
    out = (
        assigned.join(ordering, ["customer_id", "month"], "left")
        .groupBy("sales_rep_id", "month")
        .agg(
            F.count(F.lit(1)).alias("assigned_customers"),
            F.count("_ordered").alias("ordering_customers"),
        )
        .withColumn("coverage_pct", percent(F.col("ordering_customers"), F.col("assigned_customers")))
    )
    return conform(out, COVERAGE)
