"""Streams equal their batch aggregate across batches and restarts; sketches and models meet their bounds."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.measures import month_start
from ledgerline.plans import approx, models
from ledgerline.plans.base import order_totals, with_customer
from ledgerline.plans.reference_sql import sql_for
from ledgerline.sources.star import read_star
from ledgerline.streaming import revenue
from tests.comparison import assert_matches_sql
from tests.fixtures import D, M, make_star

from ledgerline import jobs
from ledgerline.sources.schema import TABLES


def _staged(spark, root, table, parts):
    """A copy of the tables where ``table`` is a folder of ``parts`` files, shuffled and with re-sent rows."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in TABLES:
        if name != table:
            shutil.copy(os.path.join(root, "sf0.01", f"{name}.parquet"), folder)
    rows = spark.read.parquet(os.path.join(root, "sf0.01", f"{table}.parquet"))
    # Order the rows by a hash so later files hold rows dated long before earlier ones.
    shuffled = rows.withColumn("_part", F.abs(F.xxhash64(*rows.columns)) % parts)
    return folder, shuffled


def _write_part(shuffled, folder, table, part):
    df = shuffled.filter(F.col("_part") == part).drop("_part")
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_daily_revenue_stream_survives_batches_and_restart(spark, root):
    table = "fact_order_line_items"
    folder, shuffled = _staged(spark, root, table, 4)
    target = tempfile.mkdtemp(prefix="run-")
    for part in range(3):
        _write_part(shuffled, folder, table, part)
    star = read_star(spark, folder)
    revenue.streaming_daily_revenue(star, folder, target, max_files_per_trigger=1)
    # A restart with one more file, plus copies of rows already counted.
    _write_part(shuffled, folder, table, 3)
    _write_part(shuffled, folder, table, 0)
    star = read_star(spark, folder)
    revenue.streaming_daily_revenue(star, folder, target, max_files_per_trigger=1)
    assert_matches_sql(revenue.stream_result(spark, target), folder, sql_for("streaming_daily_revenue"))


def test_returns_stream_counts_resent_returns_once(spark, root):
    table = "fact_returns"
    folder, shuffled = _staged(spark, root, table, 3)
    for part in (0, 1, 2, 1):
        _write_part(shuffled, folder, table, part)
    star = read_star(spark, folder)
    result = revenue.streaming_returns_by_month(star, folder, tempfile.mkdtemp(prefix="run-"), max_files_per_trigger=2)
    assert_matches_sql(result, folder, sql_for("streaming_returns_by_month"))


@pytest.fixture(scope="module")
def star(spark, root):
    return read_star(spark, os.path.join(root, "sf0.01"))


def test_distinct_customer_estimates_within_bounds(star):
    keys = ["country", "region_name", "month"]
    exact = (
        with_customer(star.orders.select("customer_id", month_start("order_date").alias("month")), star,
                      "country", "region_name")
        .groupBy(*keys)
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    got = approx.approx_distinct_customers_by_region_month(star).join(exact, keys, "full")
    rows = got.collect()
    assert all(r.exact is not None and r.customers_estimate is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert r.customers_estimate == r.exact
        assert abs(r.customers_estimate - r.exact) <= 0.05 * r.exact


def test_large_group_estimate_within_five_percent(spark):
    # One region-month with 5,000 distinct customers, made up for the test.
    from tests.fixtures import D, M, make_star

    customers = [{"customer_id": i, "customer_code": f"C{i}", "customer_name": "x", "region_id": 1,
                  "credit_limit": M(1)} for i in range(5000)]
    orders = [{"order_id": i, "customer_id": i, "order_date": D("2024-01-05"), "order_date_id": D("2024-01-05")}
              for i in range(5000)]
    star = make_star(spark, dim_regions=[{"region_id": 1, "country": "X", "region_name": "Y", "territory": "North"}],
                     dim_customers=customers, fact_sales_orders=orders)
    est = approx.approx_distinct_customers_by_region_month(star).first().customers_estimate
    assert abs(est - 5000) <= 250


def test_percentiles_within_one_percent_of_rank(star):
    values = with_customer(
        order_totals(star).filter(F.col("net").isNotNull()).select("order_id", "net")
        .join(star.orders.select("order_id", "customer_id"), "order_id"),
        star, "country",
    )
    by_country: dict[str, list] = {}
    for r in values.select("country", "net").collect():
        by_country.setdefault(r.country, []).append(r.net)
    for r in approx.approx_order_value_percentiles(star).collect():
        vals = sorted(by_country[r.country])
        n = len(vals)
        assert r.order_count == n
        for k, got in [(50, r.p50), (90, r.p90), (99, r.p99)]:
            target = math.ceil(k / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_churn_model_beats_chance_on_held_out_customers(star):
    fitted = models.train_churn_model(star)
    assert fitted.holdout_auc > 0.6
    scores = models.customer_churn_model(star)
    rows = scores.collect()
    assert sorted(r.customer_id for r in rows) == sorted(r.customer_id for r in star.customers.collect())
    ordered = {r.customer_id for r in star.orders.select("customer_id").distinct().collect()}
    assert all((r.frequency > 0) == (r.customer_id in ordered) for r in rows)
    assert all(r.churn_probability == 1.0 for r in rows if r.customer_id not in ordered)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert {r.churn_risk for r in rows} <= {"high", "medium", "low"}
    assert rows[0].holdout_auc == pytest.approx(fitted.holdout_auc)


def test_forecast_matches_brute_force_least_squares(star):
    hist = {}
    for r in models.monthly_history(star).collect():
        hist.setdefault(r.country, []).append((r.t, r.revenue))
    for r in models.revenue_forecast_by_country(star).collect():
        t = np.array([p[0] for p in hist[r.country]], dtype=float)
        y = np.array([p[1] for p in hist[r.country]], dtype=float)
        slope, intercept = np.polyfit(t, y, 1)
        resid = y - (intercept + slope * t)
        se = np.sqrt(resid @ resid / (len(t) - 2) / ((t - t.mean()) @ (t - t.mean())))
        assert r.trend_t_stat == pytest.approx(slope / se, rel=1e-6)
        used = slope if abs(slope / se) >= models.TREND_MIN_T else 0.0
        start = int(t.max()) - int(t.max()) % 3 + 3
        expected = sum(y.mean() + used * (m - t.mean()) for m in range(start, start + 3))
        assert r.forecast_revenue == pytest.approx(max(0.0, expected), rel=1e-6)
        assert r.quarter_start.month in (1, 4, 7, 10)


def _sales_star(spark, sales):
    """One customer per country; ``sales`` maps (country, month) to revenue."""
    countries = sorted({c for c, _ in sales})
    orders = [{"order_id": i, "customer_id": countries.index(c), "order_date": D(f"{m}-10"), "order_date_id": D(f"{m}-10")}
              for i, (c, m) in enumerate(sales)]
    lines = [{"line_item_id": i, "order_id": i, "product_id": 1, "quantity": 1, "unit_price": M(v), "discount": M(0)}
             for i, v in enumerate(sales.values())]
    regions = [{"region_id": i, "country": c, "region_name": c, "territory": "North"} for i, c in enumerate(countries)]
    customers = [{"customer_id": i, "customer_code": c, "customer_name": c, "region_id": i, "credit_limit": M(1)}
                 for i, c in enumerate(countries)]
    return make_star(spark, dim_regions=regions, dim_customers=customers, fact_sales_orders=orders,
                     fact_order_line_items=lines)


def test_forecast_counts_missing_months_and_never_falls_below_zero(spark):
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    sales = {("Falling", m): 1200 - 109 * i for i, m in enumerate(months)}
    sales |= {("Sparse", m): 600 for m in months[::4]}
    found = {r.country: r for r in models.revenue_forecast_by_country(_sales_star(spark, sales)).collect()}
    assert found["Falling"].forecast_revenue == 0.0
    assert found["Sparse"].forecast_revenue == pytest.approx(3 * 150)
    assert {r.quarter_start for r in found.values()} == {D("2025-01-01")}
    assert {r.history_months for r in found.values()} == {12}


def _without_orders_from(star, spark, first_day):
    from ledgerline.sources.schema import TABLES
    from ledgerline.sources.star import Star

    frames = {name: star.raw(name) for name in TABLES}
    frames["fact_sales_orders"] = star.orders.filter(F.col("order_date") < first_day)
    return Star(spark, frames)


def test_forecast_beats_last_quarter_over_held_out_quarters(spark, root):
    # Rolling origin: forecast each of the last eight quarters from the months before it only,
    # and compare the summed absolute errors with repeating the last quarter.
    import datetime as dt

    star = read_star(spark, os.path.join(root, "sf0.1"))
    monthly = {}
    for r in models.monthly_history(star).collect():
        monthly[(r.country, r.t)] = r.revenue
    model_error = naive_error = 0.0
    for year, month in [(2024, 1), (2024, 4), (2024, 7), (2024, 10), (2025, 1), (2025, 4), (2025, 7), (2025, 10)]:
        first = dt.date(year, month, 1)
        t0 = year * 12 + month - 1
        past = _without_orders_from(star, spark, first.isoformat())
        for r in models.revenue_forecast_by_country(past).collect():
            assert r.quarter_start == first
            actual = sum(monthly.get((r.country, t), 0.0) for t in range(t0, t0 + 3))
            model_error += abs(r.forecast_revenue - actual)
            naive_error += abs(r.last_quarter_revenue - actual)
    assert model_error < naive_error


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "name",
    ["approx_distinct_customers_by_region_month", "approx_order_value_percentiles", "customer_churn_model",
     "revenue_forecast_by_country", "publish_reporting_views"],
)
def test_reports_without_sql_run_on_odd_and_small_tables(spark, root, name, folder):


    df = getattr(jobs, name)(spark, os.path.join(root, folder))
    rows = df.collect()
    assert rows
    key = df.columns[0]
    if name != "publish_reporting_views":
        keys = [r[key] for r in rows] if name != "approx_distinct_customers_by_region_month" else [tuple(r[:3]) for r in rows]
        assert len(keys) == len(set(keys))


def test_lines_that_arrive_before_their_orders_count_once_the_orders_are_there(spark, root):
    folder, shuffled = _staged(spark, root, "fact_sales_orders", 2)
    target = tempfile.mkdtemp(prefix="run-")
    for part in range(2):
        _write_part(shuffled, folder, "fact_sales_orders", part)
        result = revenue.streaming_daily_revenue(read_star(spark, folder), folder, target)
        assert_matches_sql(result, folder, sql_for("streaming_daily_revenue"))


def test_replaced_returns_file_is_streamed_anew(spark, root):
    folder = tempfile.mkdtemp(prefix="run-")
    for size in ("sf0.001", "sf0.01"):
        for name in TABLES:
            shutil.copyfile(os.path.join(root, size, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        assert_matches_sql(jobs.streaming_returns_by_month(spark, folder), folder, sql_for("streaming_returns_by_month"))
