"""Audits find planted violations; writes are rerun-safe; corrections never touch their input."""

from __future__ import annotations

import os
import tempfile

import pytest
from ledgerline.plans import loading, quality
from ledgerline.plans.views import VIEWS, publish_reporting_views
from ledgerline.sources import storage
from ledgerline.sources.calendar import build_calendar
from ledgerline.sources.schema import SCHEMAS
from ledgerline.sources.star import read_star
from tests.fixtures import D, M, basic_dims, make_star


def report(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


@pytest.fixture(scope="module")
def damaged(spark):
    """A small star with one planted violation of each kind (made-up rows)."""
    dims = basic_dims(customers=[
        {"customer_id": 1, "customer_code": "C1", "customer_name": "One", "region_id": 1, "credit_limit": M(-5), "tier": "gold"},
        {"customer_id": 2, "customer_code": "C1", "customer_name": "x" * 101, "region_id": 99, "credit_limit": M(0), "tier": None},
    ])
    line = {"line_item_id": 1, "order_id": 1, "product_id": 7, "quantity": 0, "unit_price": M(10), "discount": M("1.50")}
    return make_star(
        spark, **dims,
        fact_sales_orders=[
            {"order_id": 1, "customer_id": 1, "sales_rep_id": None, "order_date": D("2024-01-01"), "order_date_id": D("2030-01-01")},
            {"order_id": 2, "customer_id": 3, "sales_rep_id": 100, "order_date": D("2024-01-02"), "order_date_id": D("2024-01-02")},
        ],
        fact_order_line_items=[line, line, {**line, "line_item_id": 2, "order_id": 9, "quantity": 1, "discount": None}],
        fact_returns=[{"return_id": 1, "line_item_id": 5, "return_date": D("2024-01-03"), "return_date_id": D("2024-01-03"), "quantity": 1}],
        product_promotions=[{"promotion_id": 1, "product_id": 7, "promotion_name": "Spring", "discount_rate": M("0.10"),
                             "start_date": D("2024-03-01"), "end_date": D("2024-02-01")}],
    )


def test_unique_counts_every_row_including_copies(damaged):
    r = report(quality.check_unique(damaged))
    assert r[("dim_customers", "unique:customer_code")] == 1
    assert r[("fact_order_line_items", "unique:line_item_id")] == 1
    assert r[("dim_regions", "unique:country,region_name,territory")] == 0
    assert len(r) == 15


def test_foreign_keys_find_orphans_and_calendar_misses(damaged):
    r = report(quality.check_foreign_keys(damaged))
    assert r[("dim_customers", "fk:region_id")] == 1
    assert r[("fact_sales_orders", "fk:customer_id")] == 1
    assert r[("fact_sales_orders", "fk:sales_rep_id")] == 0  # NULL passes
    assert r[("fact_sales_orders", "fk:order_date_id")] == 1
    assert r[("fact_order_line_items", "fk:order_id")] == 1  # copies count once
    assert r[("fact_returns", "fk:line_item_id")] == 1
    assert len(r) == 19


def test_not_null_and_domains(damaged):
    nn = report(quality.check_not_null(damaged))
    assert nn[("fact_sales_orders", "not_null:sales_rep_id")] == 1
    assert ("fact_sales_orders", "not_null:status") not in nn
    dom = report(quality.check_domains(damaged))
    assert dom[("dim_customers", "domain:credit_limit")] == 1
    assert dom[("dim_customers", "domain:tier")] == 1  # 'gold' breaks, NULL passes
    assert dom[("dim_customers", "length:customer_name")] == 1
    assert dom[("fact_order_line_items", "domain:quantity")] == 1
    assert dom[("fact_order_line_items", "domain:discount")] == 1


def test_quarantine_splits_each_distinct_row_once(spark, damaged):
    target = tempfile.mkdtemp(prefix="run-")
    bad = {(r.table_name, r.row_id, r.rule) for r in quality.quarantine_invalid_rows(damaged, target).collect()}
    assert ("product_promotions", 1, "interval:end_date") in bad
    assert ("fact_order_line_items", 1, "domain:quantity") in bad
    assert ("fact_order_line_items", 2, "fk:order_id") in bad
    clean, held = (spark.read.parquet(f"{target}/{part}/fact_order_line_items") for part in ("clean", "quarantined"))
    assert clean.columns == damaged.lines.columns
    assert held.columns == [*clean.columns, "broken_rules"]
    assert clean.count() + held.count() == 2  # two distinct rows, each in exactly one of the two
    assert spark.read.parquet(f"{target}/clean/fact_sales_orders").count() == 0


def test_validate_strict_mode_fails_after_writing(spark, damaged):
    target = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(quality.ValidationFailed):
        quality.validate_star_schema(damaged, target, strict=True)
    assert spark.read.parquet(target).count() == 15 + 19 + len(report(quality.check_not_null(damaged))) + 23


def test_calendar_weeks_start_on_sunday(spark):
    days = {r.date_id.isoformat(): r for r in build_calendar(spark, "2023-01-01", "2023-01-08").collect()}
    assert days["2023-01-01"].day_of_week == 1 and days["2023-01-01"].week_number == 1
    assert days["2023-01-07"].week_number == 1 and days["2023-01-08"].week_number == 2
    assert days["2023-01-02"].day_name == "Monday" and days["2023-01-02"].is_business_day
    assert days["2023-01-01"].month_name == "January" and not days["2023-01-01"].is_business_day


def test_write_star_tables_is_rerun_safe(spark, root):
    star = read_star(spark, os.path.join(root, "sf0.001"))
    target = tempfile.mkdtemp(prefix="run-")
    first = {r.table_name: (r.action, r.row_count) for r in loading.write_star_tables(star, target, "if_empty").collect()}
    assert {a for a, _ in first.values()} == {"loaded"}
    again = {r.table_name: (r.action, r.row_count) for r in loading.write_star_tables(star, target, "if_empty").collect()}
    assert {a for a, _ in again.values()} == {"skipped"}
    assert {t: n for t, (_, n) in again.items()} == {t: n for t, (_, n) in first.items()}
    replaced = {r.table_name: (r.action, r.row_count) for r in loading.write_star_tables(star, target, "replace").collect()}
    assert {t: n for t, (_, n) in replaced.items()} == {t: n for t, (_, n) in first.items()}
    assert first["fact_order_line_items"][1] == star.lines.count()


def test_tables_with_rows_are_kept_without_a_success_marker(spark, root):
    star = read_star(spark, os.path.join(root, "sf0.001"))
    target = tempfile.mkdtemp(prefix="run-")
    star.raw("dim_regions").limit(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{target}/dim_regions")
    found = {r.table_name: (r.action, r.row_count) for r in loading.write_star_tables(star, target, "if_empty").collect()}
    assert found["dim_regions"] == ("skipped", 3)


def test_reload_replaces_all_years_where_the_session_overwrites_partitions(spark, root):
    from ledgerline.sources.star import Star

    star = read_star(spark, os.path.join(root, "sf0.001"))
    target = tempfile.mkdtemp(prefix="run-")
    frames = {name: star.raw(name) for name in SCHEMAS}
    frames["fact_sales_orders"] = star.orders.filter("year(order_date) = 2023")
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        loading.load_star_schema(star, target)
        loading.load_star_schema(Star(spark, frames), target)
    finally:
        spark.conf.set(key, before)
    years = spark.read.parquet(f"{target}/fact_sales_orders").select("order_year").distinct().collect()
    assert [r.order_year for r in years] == [2023]


def test_load_star_schema_partitions_orders_and_reruns(spark, root):
    star = read_star(spark, os.path.join(root, "sf0.001"))
    target = tempfile.mkdtemp(prefix="run-")
    first = sorted(map(tuple, loading.load_star_schema(star, target).collect()))
    second = sorted(map(tuple, loading.load_star_schema(star, target).collect()))
    assert first == second and len(first) == 12
    assert any(n.startswith("order_year=") for n in os.listdir(f"{target}/fact_sales_orders"))
    lines = spark.read.parquet(f"{target}/fact_order_line_items")
    assert {"total_price", "discount_amount", "net_price"} <= set(lines.columns)


def test_corrections_write_new_versions(spark, root):
    path = os.path.join(root, "sf0.001")
    star = read_star(spark, path)
    target = tempfile.mkdtemp(prefix="run-")
    loading.cap_customer_lines(star, f"{target}/lines")
    loading.cap_customer_lines(star, f"{target}/lines")
    assert storage.versions(spark, f"{target}/lines") == [1, 2]
    derived = loading.derive_full_returns(star, target)
    returns = storage.read_current(spark, f"{target}/fact_returns")
    assert returns.count() == star.returns.count() + derived.count()
    assert returns.select("return_id").distinct().count() == returns.count()


def test_publish_registers_every_view_with_its_row_count(spark, root):
    star = read_star(spark, os.path.join(root, "sf0.001"))
    target = tempfile.mkdtemp(prefix="run-")
    counts = {r.view_name: r.row_count for r in publish_reporting_views(star, target).collect()}
    assert set(counts) == set(VIEWS)
    for name, build in VIEWS.items():
        assert spark.table(name).count() == counts[name] == build(star).count()
        assert spark.table(name).dtypes == build(star).dtypes
    again = {r.view_name: r.row_count for r in publish_reporting_views(star, target).collect()}
    assert again == counts


def test_defaults_fill_only_missing_columns(spark):
    import datetime as dt

    from ledgerline.sources.defaults import apply_defaults

    orders = spark.createDataFrame([(1, 5, "Shipped"), (2, 6, None)], "order_id long, customer_id long, status string")
    got = {r.order_id: r for r in apply_defaults(orders, "fact_sales_orders", dt.datetime(2024, 1, 1)).collect()}
    assert got[1].status == "Shipped" and got[2].status is None  # an explicit NULL stays NULL
    lines = spark.createDataFrame([(1, 1, 7, 2)], "line_item_id long, order_id long, product_id long, quantity int")
    filled = apply_defaults(lines, "fact_order_line_items", dt.datetime(2024, 1, 1)).first()
    assert filled.discount == M(0) and filled.unit_price is None
    products = spark.createDataFrame([(7, "S7")], "product_id long, sku string")
    p = apply_defaults(products, "dim_products", dt.datetime(2024, 1, 1, 8)).first()
    assert p.is_active is True and p.created_at == dt.datetime(2024, 1, 1, 8)


def test_round_robin_spreads_items_over_the_first_owners(spark):
    from ledgerline.operators.assign import round_robin_assign

    items = spark.range(0, 100).withColumnRenamed("id", "customer_id")
    owners = spark.range(1, 51).withColumnRenamed("id", "sales_rep_id")
    pairs = {r.customer_id: r.sales_rep_id for r in round_robin_assign(items, "customer_id", owners, "sales_rep_id", 45).collect()}
    assert len(pairs) == 100
    # customer_id % 45 matches (sales_rep_id - 1) % 45 among reps 1..45.
    assert all(c % 45 == (r - 1) % 45 and r <= 45 for c, r in pairs.items())
