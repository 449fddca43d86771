"""Nightly refresh: from raw extracts to stored, reconciled report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.plans import views
from ledgerline.plans.quality import clean_rows
from ledgerline.sources import storage
from ledgerline.sources.schema import TABLES
from ledgerline.sources.star import Star

#: The report tables and the column that is totalled in each.
CONTROLS = {
    "vw_sales_executive_summary": "total_revenue",
    "vw_customer_360": "lifetime_revenue",
    "vw_product_performance": "net_revenue",
    "vw_rep_performance_scorecard": "revenue",
    "vw_monthly_trend": "total_revenue",
    "vw_returns_analysis": "total_return_value",
}
SCORECARD = "vw_rep_performance_scorecard"
#: These cut the same net revenue in different ways, so their totals must agree.
SAME_REVENUE = ("vw_customer_360", "vw_product_performance", "vw_rep_performance_scorecard", "vw_monthly_trend")
#: Tables whose invalid rows are left out of the reports.
FACTS = ("fact_sales_orders", "fact_order_line_items", "fact_returns", "fact_quotas", "rep_customer_assignments")


class TotalsDiffer(RuntimeError):
    """Reports that cut the same revenue add up to different totals."""


def clean_star(star: Star, folder: str) -> Star:
    """``star`` with the invalid rows of its facts left out; clean rows are written below ``folder`` once."""
    frames = {name: star.raw(name) for name in TABLES if name not in FACTS}
    for name in FACTS:
        storage.replacing(clean_rows(star, name)).option("compression", "zstd").parquet(f"{folder}/{name}")
        frames[name] = star.spark.read.schema(star.raw(name).schema).parquet(f"{folder}/{name}")
    return Star(star.spark, frames, repeats=False)


def control_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Rows and control total of each report."""
    parts = [
        reports[name]
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(column).alias("control_total"))
        .select(F.lit(name).alias("report_name"), "row_count", F.col("control_total").cast("decimal(38,4)"))
        for name, column in CONTROLS.items()
    ]
    return conform(reduce(DataFrame.unionByName, parts), "report_name string, row_count bigint, control_total decimal(38,4)")


def refresh_report_tables(star: Star, target: str, as_of: str = "2025-12-31") -> DataFrame:
    """Build the six report tables from clean rows, reconcile and publish them; return their control totals.

    The tables are written aside and replace the published ones only after
    their totals agree, all at once. A run that fails before leaves the
    published tables as they are. Read a table with :func:`report_table`.
    """
    spark = star.spark
    folder = storage.next_edition(spark, target)
    stored = clean_star(star, f"{folder}/clean").storing(folder)
    reports = {name: views.VIEWS[name](stored) for name in CONTROLS if name != SCORECARD}
    # Stored under its plain name, whatever its day.
    reports[SCORECARD] = stored.shared(SCORECARD, lambda: views.VIEWS[SCORECARD].__wrapped__(stored, as_of))
    storage.replacing(control_totals(reports).coalesce(1)).parquet(f"{folder}/control_totals")
    totals = spark.read.parquet(f"{folder}/control_totals")
    found = {r.report_name: r.control_total for r in totals.collect()}
    if len({found[name] for name in SAME_REVENUE}) > 1:
        raise TotalsDiffer(", ".join(f"{name}: {found[name]}" for name in SAME_REVENUE))
    storage.publish_edition(spark, target)
    return totals


def report_table(star: Star, target: str, name: str) -> DataFrame:
    """Report ``name`` as last published at ``target``."""
    folder = storage.published(star.spark, target)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published at {target}")
    return star.spark.read.parquet(f"{folder}/{name}")
