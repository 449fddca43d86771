"""The stored reports hold what their SQL gives over clean rows, and survive a run that fails."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pytest

from ledgerline.plans import quality, refresh, views
from ledgerline.plans.reference_sql import available, sql_for
from ledgerline.sources import storage
from ledgerline.sources.schema import TABLES
from ledgerline.sources.star import read_star
from tests.comparison import assert_matches_sql


def assert_same_rows(a, b) -> None:
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.fixture(scope="module")
def folder(root) -> str:
    return os.path.join(root, "odd")


def clean_copy(spark, folder) -> str:
    """The tables with invalid fact rows taken out, one Parquet file each."""
    copy, parts = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    star = read_star(spark, folder)
    for name in TABLES:
        source = os.path.join(folder, f"{name}.parquet")
        if name in refresh.FACTS:
            quality.clean_rows(star, name).coalesce(1).write.parquet(f"{parts}/{name}")
            source = next(str(f) for f in Path(parts, name).glob("*.parquet"))
        shutil.copy(source, f"{copy}/{name}.parquet")
    return copy


def test_tables_match_their_sql_and_outlive_failed_runs(spark, folder, monkeypatch):
    star, target = read_star(spark, folder), tempfile.mkdtemp(prefix="run-")
    with pytest.raises(FileNotFoundError):
        refresh.report_table(star, target, "vw_monthly_trend")
    totals = {r.report_name: r for r in refresh.refresh_report_tables(star, target).collect()}
    assert set(totals) == set(refresh.CONTROLS)
    assert len({totals[name].control_total for name in refresh.SAME_REVENUE}) == 1
    clean = clean_copy(spark, folder)
    for name in refresh.CONTROLS:
        table = refresh.report_table(star, target, name)
        if name in available():
            assert_matches_sql(table, clean, sql_for(name))
        else:
            assert_same_rows(table, views.VIEWS[name](read_star(spark, clean)))
        assert table.count() == totals[name].row_count

    before = sorted(map(str, refresh.report_table(star, target, "vw_customer_360").collect()))
    # A run that stops half-way, and one whose totals disagree.
    with monkeypatch.context() as m:
        m.setitem(views.VIEWS, "vw_monthly_trend", lambda star: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_report_tables(star, target)
    with monkeypatch.context() as m:
        m.setitem(refresh.CONTROLS, "vw_customer_360", "order_frequency")
        with pytest.raises(refresh.TotalsDiffer):
            refresh.refresh_report_tables(star, target)
    assert sorted(map(str, refresh.report_table(star, target, "vw_customer_360").collect())) == before
    again = {r.report_name: r for r in refresh.refresh_report_tables(star, target).collect()}
    assert again == totals


def test_views_stay_readable_when_publishing_fails(spark, root, monkeypatch):
    star, target = read_star(spark, os.path.join(root, "sf0.001")), tempfile.mkdtemp(prefix="run-")
    counts = {r.view_name: r.row_count for r in views.publish_reporting_views(star, target).collect()}
    with monkeypatch.context() as m:
        m.setitem(views.VIEWS, "vw_returns_analysis", lambda star: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            views.publish_reporting_views(star, target)
    assert {name: spark.table(name).count() for name in counts} == counts
    assert storage.published(spark, target).endswith("odd")


def test_stored_reports_add_up_one_table_of_sales(spark, folder):
    """Lines and orders are joined once for all reports, and the reports are those of the raw tables."""
    star = read_star(spark, folder)
    stored = star.storing(tempfile.mkdtemp(prefix="run-"))
    for name in (
        "vw_summary_sales", "vw_summary_sales_category", "vw_summary_customer", "vw_summary_customer_returns",
        "vw_summary_product", "vw_summary_product_returns", "vw_summary_returns", "vw_summary_rep_period",
    ):
        report = views.VIEWS[name].__wrapped__(stored)
        read = {os.path.basename(f) for f in report.inputFiles()}
        assert not read & {"fact_order_line_items.parquet", "fact_sales_orders.parquet"}, name
        assert_same_rows(report, views.VIEWS[name](star))


def test_published_summaries_read_the_stored_sales(spark, folder):
    """Once the base sales view is written, sums over lines neither read nor join the raw tables again."""
    star = read_star(spark, folder)
    stored = star.storing(tempfile.mkdtemp(prefix="run-"))
    views.vw_base_sales(stored)
    category = views.vw_summary_sales_category.__wrapped__(stored)
    assert {os.path.basename(os.path.dirname(f)) for f in category.inputFiles()} == {"vw_base_sales"}
    assert star.stored("vw_base_sales") is None
    assert_same_rows(category, views.vw_summary_sales_category(star))
    assert_same_rows(views.vw_summary_product(stored), views.vw_summary_product(star))
