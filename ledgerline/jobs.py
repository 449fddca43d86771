"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the eleven raw extracts from ``path`` with their declared
schemas and returns its result as a lazy DataFrame, with the report's
default parameters. Jobs that write tables write them below the session's
checkpoint folder (``spark.checkpoint.dir``), the shared location a cluster
names for intermediate data; see :func:`ledgerline.sources.storage.work_root`.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import (
    analytics,
    approx,
    baskets,
    bridge,
    controls,
    corrected,
    coverage,
    cube,
    hierarchy,
    kpis,
    loading,
    models,
    promotions,
    quality,
    questions,
    refresh,
    reports,
    views,
)
from ledgerline.sources.storage import file_state, job_folder
from ledgerline.streaming import revenue as streams
from ledgerline.sources.star import Star, read_star

Job = Callable[[SparkSession, str], DataFrame]


def on_star(report: Callable[..., DataFrame], **params) -> Job:
    """Turn ``report(star, **params)`` into a job of ``(spark, path)``."""

    @functools.wraps(report)
    def job(spark: SparkSession, path: str) -> DataFrame:
        star: Star = read_star(spark, path)
        return report(star, **params)

    return job


# Base, summary and report views.
vw_base_sales = on_star(views.vw_base_sales)
vw_base_returns = on_star(views.vw_base_returns)
vw_summary_sales = on_star(views.vw_summary_sales)
vw_summary_sales_category = on_star(views.vw_summary_sales_category)
vw_summary_customer = on_star(views.vw_summary_customer)
vw_summary_customer_returns = on_star(views.vw_summary_customer_returns)
vw_summary_product = on_star(views.vw_summary_product)
vw_summary_product_returns = on_star(views.vw_summary_product_returns)
vw_summary_returns = on_star(views.vw_summary_returns)
vw_summary_rep_period = on_star(views.vw_summary_rep_period)
vw_summary_quota_quarter = on_star(views.vw_summary_quota_quarter)
vw_sales_executive_summary = on_star(views.vw_sales_executive_summary)
vw_customer_360 = on_star(views.vw_customer_360)
vw_product_performance = on_star(views.vw_product_performance)
vw_rep_performance_scorecard = on_star(views.vw_rep_performance_scorecard)
vw_monthly_trend = on_star(views.vw_monthly_trend)
vw_returns_analysis = on_star(views.vw_returns_analysis)

# Business questions.
high_credit_customers = on_star(questions.high_credit_customers)
open_orders_latest_quarter = on_star(questions.open_orders_latest_quarter)
high_margin_products = on_star(questions.high_margin_products)
unassigned_reps = on_star(questions.unassigned_reps)
products_by_keyword = on_star(questions.products_by_keyword)
delayed_orders = on_star(questions.delayed_orders)
top_customers = on_star(questions.top_customers)
inactive_customers = on_star(questions.inactive_customers)
unsold_products = on_star(questions.unsold_products)
top_reps = on_star(questions.top_reps)

# KPIs and aggregate filters.
gross_revenue_by_month_country = on_star(kpis.gross_revenue_by_month_country)
net_revenue_by_quarter_category = on_star(kpis.net_revenue_by_quarter_category)
gross_margin_pct_by_category = on_star(kpis.gross_margin_pct_by_category)
avg_order_value_by_region_month = on_star(kpis.avg_order_value_by_region_month)
product_return_rate = on_star(kpis.product_return_rate)
quota_attainment = on_star(kpis.quota_attainment)
order_frequency = on_star(kpis.order_frequency)
top_products = on_star(kpis.top_products)
weak_categories = on_star(kpis.weak_categories)
reps_below_quota = on_star(kpis.reps_below_quota)
frequent_low_value_customers = on_star(kpis.frequent_low_value_customers)

# Corrected definitions.
quota_attainment_corrected = on_star(corrected.quota_attainment_corrected)
reps_below_quota_corrected = on_star(corrected.reps_below_quota_corrected)
product_return_rate_corrected = on_star(corrected.product_return_rate_corrected)
weak_categories_corrected = on_star(corrected.weak_categories_corrected)
customer_returns_corrected = on_star(corrected.customer_returns_corrected)
product_returns_corrected = on_star(corrected.product_returns_corrected)
returns_by_month_corrected = on_star(corrected.returns_by_month_corrected)
sales_executive_summary_corrected = on_star(corrected.sales_executive_summary_corrected)
monthly_trend_by_country = on_star(corrected.monthly_trend_by_country)

# Join reports.
order_summary = on_star(reports.order_summary)
customers_without_orders = on_star(reports.customers_without_orders)
rep_mismatch = on_star(reports.rep_mismatch)
revenue_by_geography = on_star(reports.revenue_by_geography)
realized_margin = on_star(reports.realized_margin)
stale_active_products = on_star(reports.stale_active_products)
revenue_by_customer = on_star(reports.revenue_by_customer)
revenue_by_region = on_star(reports.revenue_by_region)
rep_performance_ttm = on_star(reports.rep_performance_ttm)
top_customers_ttm = on_star(reports.top_customers_ttm)

# Window and subquery analytics.
rfm_segments = on_star(analytics.rfm_segments)
mom_revenue = on_star(analytics.mom_revenue)
running_total_by_quarter = on_star(analytics.running_total_by_quarter)
rep_rank_in_region = on_star(analytics.rep_rank_in_region)
rep_rank_in_region_corrected = on_star(analytics.rep_rank_in_region_corrected)
top_customer_per_country = on_star(analytics.top_customer_per_country)
products_absent_from_top_regions = on_star(analytics.products_absent_from_top_regions)
top_n_customers_per_country = on_star(analytics.top_n_customers_per_country)
monthly_revenue_trend = on_star(analytics.monthly_revenue_trend)


def writing(report: Callable[..., DataFrame], name: str, **params) -> Job:
    """Turn ``report(star, target, **params)`` into a job writing below the session's shared folder."""

    @functools.wraps(report)
    def job(spark: SparkSession, path: str) -> DataFrame:
        return report(read_star(spark, path), job_folder(spark, name, path), **params)

    return job


publish_reporting_views = writing(views.publish_reporting_views, "publish_reporting_views")
refresh_report_tables = writing(refresh.refresh_report_tables, "refresh_report_tables")

# Data quality.
check_unique = on_star(quality.check_unique)
check_foreign_keys = on_star(quality.check_foreign_keys)
check_not_null = on_star(quality.check_not_null)
check_domains = on_star(quality.check_domains)
validate_star_schema = writing(quality.validate_star_schema, "validate_star_schema")
quarantine_invalid_rows = writing(quality.quarantine_invalid_rows, "quarantine_invalid_rows")

# Loading and corrections.
load_star_schema = writing(loading.load_star_schema, "load_star_schema")
write_star_tables = writing(loading.write_star_tables, "write_star_tables", mode="replace")
line_amounts = on_star(loading.line_amounts)
assign_surrogate_keys = on_star(loading.assign_surrogate_keys)
round_robin_assign = on_star(loading.round_robin_assign)
quota_grid = on_star(loading.quota_grid)
cap_customer_lines = writing(loading.cap_customer_lines, "cap_customer_lines")
derive_full_returns = writing(loading.derive_full_returns, "derive_full_returns")
sample_returns_per_category = on_star(loading.sample_returns_per_category)


def streaming(run: Callable[..., DataFrame], name: str, table: str) -> Job:
    """Turn ``run(star, root, target)`` into a job streaming ``table`` at ``path``.

    A table kept as one file is streamed anew once that file is replaced.
    """

    @functools.wraps(run)
    def job(spark: SparkSession, path: str) -> DataFrame:
        source = path + file_state(spark, f"{path}/{table}.parquet")
        return run(read_star(spark, path), path, job_folder(spark, name, source))

    return job


# Streaming aggregates.
streaming_daily_revenue = streaming(streams.streaming_daily_revenue, "streaming_daily_revenue", "fact_order_line_items")
streaming_returns_by_month = streaming(streams.streaming_returns_by_month, "streaming_returns_by_month", "fact_returns")

# Approximate aggregates, hierarchy roll-up and predictive reports.
approx_distinct_customers_by_region_month = on_star(approx.approx_distinct_customers_by_region_month)
approx_order_value_percentiles = on_star(approx.approx_order_value_percentiles)
category_tree_rollup = on_star(hierarchy.category_tree_rollup)
customer_churn_model = on_star(models.customer_churn_model)
revenue_forecast_by_country = on_star(models.revenue_forecast_by_country)

# Promotion uplift, cohort retention and territory coverage.
promotion_uplift = on_star(promotions.promotion_uplift)
cohort_retention = on_star(promotions.cohort_retention)
rep_territory_coverage = on_star(coverage.rep_territory_coverage)

# Controls and market baskets.
credit_exposure = on_star(controls.credit_exposure)
daily_order_backlog = on_star(controls.daily_order_backlog)
audit_returns = on_star(controls.audit_returns)
duplicate_customer_accounts = on_star(controls.duplicate_customer_accounts)
products_bought_together = on_star(baskets.products_bought_together)
recommend_products = on_star(baskets.recommend_products)

# Sales by every combination of dimensions, and the change between years.
sales_cube = on_star(cube.sales_cube)
revenue_bridge = on_star(bridge.revenue_bridge)
