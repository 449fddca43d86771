"""Every report's physical plan stays in the JVM, pairs no large inputs, and hints broadcasts only for bounded sides."""

from __future__ import annotations

import inspect
import os

import pytest

from ledgerline import jobs

# Jobs that write tables or run streams are exercised elsewhere; their plans are built while writing.
WRITING = {
    "publish_reporting_views", "validate_star_schema", "quarantine_invalid_rows", "load_star_schema",
    "write_star_tables", "cap_customer_lines", "derive_full_returns", "streaming_daily_revenue",
    "streaming_returns_by_month", "customer_churn_model", "refresh_report_tables",
}
REPORTS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__wrapped__", None) is not None and name not in WRITING
)
FACTS = ("fact_order_line_items", "fact_sales_orders", "fact_returns")


def _broadcast_subtrees(plan: str) -> list[str]:
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        sub = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            sub.append(nxt)
        found.append("\n".join(sub))
    return found


def test_every_report_is_checked():
    assert len(REPORTS) > 60
    assert all(inspect.signature(getattr(jobs, n), follow_wrapped=False).parameters.keys() == {"spark", "path"} for n in REPORTS)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, root, name):
    # Automatic broadcasts off: every broadcast left comes from a hint in the reports, and each
    # hinted side must be a fixed dimension or an aggregate (one row, per quarter, per region).
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, os.path.join(root, "sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, node
    for sub in _broadcast_subtrees(plan):
        if any(t in sub for t in FACTS):
            assert "HashAggregate" in sub or "ObjectHashAggregate" in sub or "SortAggregate" in sub, sub


def test_detector_sees_broadcasts(spark, root):
    df = jobs.vw_summary_sales(spark, os.path.join(root, "sf0.01"))
    subtrees = _broadcast_subtrees(df._jdf.queryExecution().executedPlan().toString())
    assert any("dim_regions" in sub for sub in subtrees)


@pytest.mark.parametrize(
    "name, key",
    [(n, "product_id") for n in (
        "vw_summary_product", "vw_summary_product_returns", "gross_margin_pct_by_category", "product_return_rate",
        "weak_categories", "category_tree_rollup",
    )] + [(n, "customer_id") for n in (
        "order_frequency", "frequent_low_value_customers", "customer_returns_corrected",
    )],
)
def test_facts_are_summed_before_they_are_shuffled_on_a_hot_key(spark, root, name, key):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, os.path.join(root, "sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [i for i, line in enumerate(plan) if f"Exchange hashpartitioning({key}#" in line]
    assert shuffled
    for i in shuffled:
        below = [line.lstrip(" :+-") for line in plan[i + 1:]]
        node = next(line for line in below if not line.startswith(("Project", "Filter")))
        assert node.startswith("HashAggregate") or ("FileScan" in node and not any(t in node for t in FACTS)), node
