"""Laws that tie reports together, independence from partitioning, and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.dense_keys import dense_number
from ledgerline.plans import analytics, corrected, loading, reports, views
from ledgerline.sources.star import read_star


@pytest.fixture(scope="module")
def star(spark, root):
    return read_star(spark, os.path.join(root, "sf0.01"))


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_gross_is_net_plus_discount(star):
    bad = loading.line_amounts(star).filter(
        F.col("discount").isNotNull() & (F.col("total_price") != F.col("net_price") + F.col("discount_amount"))
    )
    assert bad.count() == 0


def test_net_totals_reconcile(star):
    base = total(views.vw_base_sales(star), "net_price")
    assert total(views.vw_summary_sales(star), "total_revenue") == base
    assert total(views.vw_summary_sales_category(star), "total_revenue") == base
    assert total(views.vw_summary_customer(star), "lifetime_revenue") == base
    assert total(views.vw_summary_product(star), "revenue") == base
    assert total(views.vw_summary_rep_period(star), "revenue") == base
    assert total(corrected.monthly_trend_by_country(star), "total_revenue") == base
    assert total(reports.revenue_by_geography(star), "net_revenue") == total(reports.revenue_by_region(star), "total_revenue")


def test_running_total_ends_at_partition_sum(star):
    df = analytics.running_total_by_quarter(star).join(star.orders.select("order_id", "order_date"), "order_id")
    keys = ["region_name", "year", "quarter"]
    last = df.groupBy(*keys).agg(
        F.max_by("running_total", F.struct("order_date", "order_id")).alias("last"),
        F.sum("order_revenue").alias("sum"),
    )
    assert last.filter(~F.col("last").eqNullSafe(F.col("sum"))).count() == 0


def test_running_total_matches_plain_window(star):
    from pyspark.sql import Window

    df = analytics.running_total_by_quarter(star).join(star.orders.select("order_id", "order_date"), "order_id")
    w = (
        Window.partitionBy("region_name", "year", "quarter")
        .orderBy("order_date", "order_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plain = df.withColumn("plain", F.sum("order_revenue").over(w))
    assert plain.filter(~F.col("plain").eqNullSafe(F.col("running_total"))).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, star, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    reference = sorted(map(tuple, analytics.top_n_customers_per_country(star).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = sorted(map(tuple, analytics.top_n_customers_per_country(star).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert again == reference


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_numbering_is_the_rank(spark, star, partitions):
    products = star.products.select("product_id", "sku")
    numbered = dense_number(products, "sku", "n", num_partitions=partitions)
    expected = sorted(r.sku for r in products.collect())
    got = sorted((r.n, r.sku) for r in numbered.collect())
    assert [n for n, _ in got] == list(range(1, len(expected) + 1))
    assert [s for _, s in got] == sorted(expected, key=lambda s: s.encode())


def test_surrogate_codes_widen_past_six_digits(spark):
    from ledgerline.operators.dense_keys import padded_code

    df = spark.createDataFrame([(7,), (1234567,)], "n long").select(padded_code("SKU", F.col("n")).alias("c"))
    assert sorted(r.c for r in df.collect()) == ["SKU000007", "SKU1234567"]


PLAN_QUERIES = [
    views.vw_summary_sales, views.vw_customer_360, views.vw_returns_analysis, analytics.rfm_segments,
    analytics.running_total_by_quarter, reports.order_summary, reports.rep_mismatch,
]


@pytest.mark.parametrize("report", PLAN_QUERIES, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_and_never_pair_large_inputs(star, report):
    plan = report(star)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "CartesianProduct" not in plan
    assert all("BuildRight" in node for node in plan.split("\n") if "BroadcastNestedLoopJoin" in node)


def test_lines_are_shuffled_once_for_the_sales_summary(star):
    plan = views.vw_summary_sales(star)._jdf.queryExecution().executedPlan().toString()
    # One exchange for the lines (de-duplication and per-order sums), one for orders, one for the final groups.
    assert plan.count("Exchange hashpartitioning") == 3


def test_scans_prune_columns_and_push_filters(star):
    from ledgerline.plans import questions

    plan = questions.delayed_orders(star)._jdf.queryExecution().executedPlan().toString()
    assert "shipping_date" in plan and "order_total" not in plan
