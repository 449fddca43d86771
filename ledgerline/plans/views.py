"""The three-tier reporting views: base, summary and report.

The base views define scope: a sales row is a distinct order line whose
order, customer, customer region, rep, product and category all exist; a
return row is a distinct return whose line exists.

The summary and report views keep their default definitions, including
the join fan-out (a region-month paired with
every rep's quota row, a customer's lines paired with every return of the
same order). The fan-out is computed from per-group counts rather than by
materialising the pairs: ``sum over pairs`` equals ``group sum x partner
count``. The results are identical and the plans never multiply rows.
Corrected definitions without the fan-out live in :mod:`ledgerline.plans.corrected`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import month_start, percent, ratio
from ledgerline.functions.rfm import frequency_score, monetary_score, recency_score, segment
from ledgerline.operators.ranking import rank_within
from ledgerline.plans.base import (
    categories,
    enriched_orders,
    line_sums_by,
    order_facts,
    order_keys,
    order_product_sums,
    regions,
    scoped_lines,
    with_product,
)
from ledgerline.sources import storage
from ledgerline.sources.star import Star, shared

BASE_SALES = (
    "order_id bigint, order_date date, customer_id bigint, customer_name string, tier string, "
    "country string, region_name string, sales_rep_id bigint, sales_rep_name string, "
    "product_id bigint, sku string, product_name string, category_name string, quantity int, "
    "unit_price decimal(10,2), discount decimal(5,2), total_price decimal(21,2), "
    "net_price decimal(28,4), total_cost decimal(21,2)"
)
BASE_RETURNS = (
    "return_id bigint, return_date date, line_item_id bigint, product_id bigint, order_id bigint, "
    "sold_quantity int, returned_quantity int, return_amount decimal(12,2), reason string"
)
SUMMARY_SALES = (
    "country string, region_name string, month date, total_revenue decimal(38,4), "
    "total_cost decimal(38,2), order_count bigint, units_sold bigint, gross_margin decimal(38,4)"
)
SUMMARY_SALES_CATEGORY = (
    "category_name string, country string, month date, units_sold bigint, "
    "total_revenue decimal(38,4), total_cost decimal(38,2), gross_margin decimal(38,4)"
)
SUMMARY_CUSTOMER = (
    "customer_id bigint, customer_name string, lifetime_revenue decimal(38,4), "
    "total_orders bigint, last_order_date date, avg_order_value double"
)
SUMMARY_CUSTOMER_RETURNS = (
    "customer_id bigint, total_units_sold bigint, total_units_returned bigint, return_rate_pct double"
)
SUMMARY_PRODUCT = (
    "product_id bigint, sku string, product_name string, category_name string, units_sold bigint, "
    "revenue decimal(38,4), cost decimal(38,2), margin_pct double"
)
SUMMARY_PRODUCT_RETURNS = "product_id bigint, total_units_sold bigint, total_units_returned bigint"
SUMMARY_RETURNS = (
    "category_name string, country string, reason string, month date, return_count bigint, "
    "total_units_returned bigint, total_return_value decimal(38,2)"
)
SUMMARY_REP_PERIOD = (
    "sales_rep_id bigint, sales_rep_name string, region_name string, year int, quarter int, "
    "revenue decimal(38,4), customer_count bigint"
)
SUMMARY_QUOTA_QUARTER = "sales_rep_id bigint, year int, quarter int, quota_amount decimal(38,2)"
EXECUTIVE_SUMMARY = (
    "country string, region_name string, month date, total_revenue decimal(38,4), "
    "gross_margin decimal(38,4), order_count bigint, avg_order_value double, "
    "total_quota decimal(38,2), quota_attainment_pct double"
)
CUSTOMER_360 = (
    "customer_id bigint, customer_name string, lifetime_revenue decimal(38,4), "
    "order_frequency bigint, last_order_date date, avg_order_value double, "
    "return_rate_pct double, assigned_rep string, r_score int, f_score int, m_score int, "
    "rfm_segment string"
)
PRODUCT_PERFORMANCE = (
    "product_id bigint, sku string, product_name string, category_name string, units_sold bigint, "
    "net_revenue decimal(38,4), gross_margin_pct double, return_rate_pct double, category_rank int"
)
REP_SCORECARD = (
    "sales_rep_id bigint, sales_rep_name string, region_name string, year int, quarter int, "
    "revenue decimal(38,4), customer_count bigint, revenue_ytd decimal(38,4), "
    "revenue_qtd decimal(38,4), quota_amount decimal(38,2), attainment_pct double, "
    "rank_in_region int"
)
MONTHLY_TREND = (
    "country string, month date, total_revenue decimal(38,4), order_count bigint, "
    "avg_order_value double, prev_month_revenue decimal(38,4), mom_change_pct double"
)
RETURNS_ANALYSIS = (
    "category_name string, country string, reason string, month date, return_count bigint, "
    "total_units_returned bigint, units_sold bigint, return_rate_pct double, "
    "total_return_value decimal(38,2)"
)


# ---------------------------------------------------------------- base tier


@shared
def vw_base_sales(star: Star) -> DataFrame:
    """One row per in-scope order line with its attributes and measures; no line id."""
    return conform(scoped_lines(star), BASE_SALES)


@shared
def vw_base_returns(star: Star) -> DataFrame:
    """Each distinct return whose line exists, with the line's product, order and sold quantity.

    Copies of a line are identical, so returns meet the raw lines and the
    joined rows are de-duplicated afterwards: the de-duplication then covers
    the returned lines only, not every line, and runs on the join's
    partitioning.
    """
    lines = star.raw("fact_order_line_items").select(
        "line_item_id", "order_id", "product_id", F.col("quantity").alias("sold_quantity")
    )
    rets = star.returns.withColumnRenamed("quantity", "returned_quantity")
    return conform(rets.join(star.spread(lines, "line_item_id"), "line_item_id").distinct(), BASE_RETURNS)


# ------------------------------------------------------------- summary tier


@shared
def order_products(star: Star) -> DataFrame:
    """Base-scope sales per order and product, with keys of the order and what was returned of it.

    What the summaries of a storing star add up, so that lines and orders are
    shuffled once for all of them. ``orders`` is 1 on one row of each order
    and 0 on the others; n_returns and returned count the whole order's
    returns, NULL without any. Names are left to the summaries.
    """
    in_order = Window.partitionBy("order_id").orderBy("product_id")
    sums = line_sums_by(star, "product_id", "category_id").withColumn("orders", (F.row_number().over(in_order) == 1).cast("int"))
    return sums.join(order_keys(star), "order_id").join(_returns_by(star, "order_id"), "order_id", "left")


def _order_sales(star: Star) -> DataFrame:
    """Base-scope sales to add up, with country, region and keys of their order; ``orders`` adds up to the orders."""
    if star.stores:
        return order_products(star).join(regions(star, "country", "region_name"), "region_id")
    return order_facts(star).withColumn("orders", F.lit(1))


def _order_sales_and_returns(star: Star) -> DataFrame:
    """:func:`_order_sales` with the number (n_returns) and units (returned) of their order's returns."""
    if star.stores:
        return _order_sales(star)
    return _order_sales(star).join(_returns_by(star, "order_id"), "order_id", "left")


def _month_keys(col: str = "order_date") -> F.Column:
    return month_start(col).alias("month")


@shared
def vw_summary_sales(star: Star) -> DataFrame:
    """Revenue, cost, distinct orders, units and margin per customer country, region and month.

    Lines are summed per order first, so the distinct order count is a plain
    row count and the join to orders happens at order grain.
    """
    out = (
        _order_sales(star)
        .groupBy("country", "region_name", _month_keys())
        .agg(
            F.sum("net").alias("total_revenue"),
            F.sum("cost").alias("total_cost"),
            F.sum("orders").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
        )
        .withColumn("gross_margin", F.col("total_revenue") - F.col("total_cost"))
    )
    return conform(out, SUMMARY_SALES)


def _category_sales(star: Star) -> DataFrame:
    """Stored sales with the category of their product; sums are named as in the base sales view."""
    named = _order_sales(star).join(categories(star, "category_name"), "category_id")
    return named.withColumnsRenamed({"net": "net_price", "cost": "total_cost"})


@shared
def vw_summary_sales_category(star: Star) -> DataFrame:
    """Units, revenue, cost and margin per category name, customer country and month.

    Reads the base sales view where that is stored already.
    """
    lines = star.stored("vw_base_sales")
    if lines is None:
        lines = _category_sales(star) if star.stores else scoped_lines(star)
    out = (
        lines.groupBy("category_name", "country", _month_keys())
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("net_price").alias("total_revenue"),
            F.sum("total_cost").alias("total_cost"),
        )
        .withColumn("gross_margin", F.col("total_revenue") - F.col("total_cost"))
    )
    return conform(out, SUMMARY_SALES_CATEGORY)


def _with_customer_name(per_customer: DataFrame, star: Star) -> DataFrame:
    return per_customer.join(star.customers.select("customer_id", "customer_name"), "customer_id")


@shared
def vw_summary_customer(star: Star) -> DataFrame:
    """Lifetime revenue, distinct orders, last order date and average order value per customer."""
    sums = (
        _order_sales(star)
        .groupBy("customer_id")
        .agg(
            F.sum("net").alias("lifetime_revenue"),
            F.sum("orders").alias("total_orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    out = (
        _with_customer_name(sums, star)
        .withColumn("avg_order_value", ratio(F.col("lifetime_revenue"), F.col("total_orders")))
    )
    return conform(out, SUMMARY_CUSTOMER)


def _returns_by(star: Star, *keys: str) -> DataFrame:
    """Base returns counted (n_returns) and summed (returned) per ``keys``."""
    return (
        vw_base_returns(star)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_returns"),
            F.sum("returned_quantity").alias("returned"),
        )
    )


@shared
def vw_summary_customer_returns(star: Star) -> DataFrame:
    """Units sold and returned per customer, with returns joined on the order alone.

    Every base row of an order pairs with every return of that order, so an
    order with L rows and R returns contributes its sold units R times and its
    returned units L times. Computed from per-order counts, not from the pairs.
    """
    out = customer_stats(star).withColumn(
        "return_rate_pct", percent(F.col("total_units_returned"), F.col("total_units_sold"))
    )
    return conform(out, SUMMARY_CUSTOMER_RETURNS)


def _scoped_product_sums(star: Star) -> DataFrame:
    """Line sums per order and product, of the orders in the base sales scope."""
    if star.stores:
        return order_products(star).drop("n_returns", "returned")
    return order_product_sums(star).join(enriched_orders(star).select("order_id"), "order_id", "left_semi")


def _with_margin(per_product: DataFrame, star: Star) -> DataFrame:
    """``per_product`` (units_sold, revenue) with the product's attributes, cost and margin percentage."""
    named = with_product(per_product, star, "sku", "product_name", "unit_cost", category_cols=("category_name",))
    return named.withColumn("cost", F.col("units_sold") * F.col("unit_cost")).withColumn(
        "margin_pct", percent(F.col("revenue") - F.col("cost"), F.col("revenue"))
    )


@shared
def vw_summary_product(star: Star) -> DataFrame:
    """Units, revenue, cost and margin percentage per product.

    Reads the base sales view where that is stored already.
    """
    lines = star.stored("vw_base_sales")
    lines = _scoped_product_sums(star) if lines is None else lines.withColumnRenamed("net_price", "net")
    sums = lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"), F.sum("net").alias("revenue"))
    return conform(_with_margin(sums, star), SUMMARY_PRODUCT)


def _returned_orders(star: Star) -> DataFrame:
    """Stored sales per order and product, of the orders with returns."""
    return order_products(star).filter(F.col("n_returns").isNotNull()).drop("n_returns", "returned")


@shared
def product_return_sums(star: Star) -> DataFrame:
    """Per product: units sold and revenue, and both sides of its pairs of base rows and returns.

    A base row pairs with every return of any line of the same order and
    product; computed from per-(order, product) counts.
    """
    keys = ["order_id", "product_id"]
    if star.stores:
        # Only sales of orders with returns have to meet them.
        unreturned = order_products(star).filter(F.col("n_returns").isNull())
        met = _returned_orders(star).join(_returns_by(star, *keys), keys, "left")
        pairs = met.unionByName(unreturned.select(met.columns))
    else:
        pairs = _scoped_product_sums(star).join(_returns_by(star, *keys), keys, "left")
    return pairs.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("net").alias("revenue"),
        F.sum(F.col("quantity") * F.coalesce(F.col("n_returns"), F.lit(1))).alias("total_units_sold"),
        F.sum(F.col("n_lines") * F.col("returned")).alias("total_units_returned"),
    )


@shared
def vw_summary_product_returns(star: Star) -> DataFrame:
    """Units sold and returned per product, returns joined on order and product."""
    return conform(with_product(product_return_sums(star), star), SUMMARY_PRODUCT_RETURNS)


@shared
def vw_summary_returns(star: Star) -> DataFrame:
    """Returns per category, customer country, reason and return month.

    A return pairs with every base row of its order and product; each pair
    counts, so a return weighs as many times as there are such rows.
    """
    if star.stores:
        base = _returned_orders(star).join(regions(star, "country"), "region_id")
    else:
        base = order_product_sums(star).join(enriched_orders(star).select("order_id", "country"), "order_id")
    base = base.select("order_id", "product_id", "country", "n_lines")
    rets = vw_base_returns(star).select(
        "order_id", "product_id", "return_date", "returned_quantity", "return_amount", "reason"
    )
    weight = F.col("n_lines")
    per_product = (
        rets.join(base, ["order_id", "product_id"])
        .groupBy("product_id", "country", "reason", _month_keys("return_date"))
        .agg(
            F.sum(weight).alias("return_count"),
            F.sum(weight * F.col("returned_quantity")).alias("total_units_returned"),
            F.sum(weight * F.coalesce(F.col("return_amount"), F.lit(0))).alias("total_return_value"),
        )
    )
    sums = ("return_count", "total_units_returned", "total_return_value")
    out = (
        with_product(per_product, star, category_cols=("category_name",))
        .groupBy("category_name", "country", "reason", "month")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    return conform(out, SUMMARY_RETURNS)


def _with_rep_name(per_rep: DataFrame, star: Star) -> DataFrame:
    names = star.reps.select("sales_rep_id", F.col("full_name").alias("sales_rep_name"))
    return per_rep.join(names, "sales_rep_id")


@shared
def vw_summary_rep_period(star: Star) -> DataFrame:
    """Revenue and distinct customers per rep, customer region and calendar quarter."""
    sums = (
        _order_sales(star)
        .groupBy(
            "sales_rep_id", "region_name",
            F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
        )
        .agg(
            F.sum("net").alias("revenue"),
            F.countDistinct("customer_id").alias("customer_count"),
        )
    )
    return conform(_with_rep_name(sums, star), SUMMARY_REP_PERIOD)


@shared
def vw_summary_quota_quarter(star: Star) -> DataFrame:
    """Quota per rep and calendar quarter of the period start; not prorated."""
    out = (
        star.quotas.groupBy(
            "sales_rep_id",
            F.year("period_start").alias("year"),
            F.quarter("period_start").alias("quarter"),
        )
        .agg(F.sum("quota_amount").alias("quota_amount"))
    )
    return conform(out, SUMMARY_QUOTA_QUARTER)


# -------------------------------------------------------------- report tier


def _quarter_quota(star: Star) -> DataFrame:
    """Company quota per calendar quarter: the rep-quarter rows counted and summed.

    One row per quarter present, so its size is bounded by the calendar,
    not by the data volume; safe to broadcast.
    """
    return F.broadcast(
        vw_summary_quota_quarter(star)
        .groupBy("year", "quarter")
        .agg(F.count(F.lit(1)).alias("quota_rows"), F.sum("quota_amount").alias("total_quota"))
    )


@shared
def vw_sales_executive_summary(star: Star) -> DataFrame:
    """Region-month summary against the company quota of its quarter, by the default definition.

    Each region-month pairs with every rep's quota row of its quarter, so
    revenue, margin and order count are multiplied by the number of those
    rows (taken once when none), and total_quota is the company quota.
    """
    s1 = vw_summary_sales(star).withColumns(
        {"year": F.year("month"), "quarter": F.quarter("month")}
    )
    mult = F.coalesce(F.col("quota_rows"), F.lit(1))
    out = (
        s1.join(_quarter_quota(star), ["year", "quarter"], "left")
        .withColumns(
            {
                "total_revenue": F.col("total_revenue") * mult,
                "gross_margin": F.col("gross_margin") * mult,
                "order_count": F.col("order_count") * mult,
            }
        )
        .withColumns(
            {
                "avg_order_value": ratio(F.col("total_revenue"), F.col("order_count")),
                "quota_attainment_pct": percent(F.col("total_revenue"), F.col("total_quota")),
            }
        )
    )
    return conform(out, EXECUTIVE_SUMMARY)


def latest_assigned_rep(star: Star) -> DataFrame:
    """Per customer, the full name of the rep on the latest-starting assignment (ties: larger id).

    A plain aggregate (max_by over start date, then id), so it combines
    map-side and never ranks a customer's assignments in one task.
    """
    latest = star.assignments.groupBy("customer_id").agg(
        F.max_by("sales_rep_id", F.struct("start_date", "assignment_id")).alias("sales_rep_id")
    )
    names = star.reps.select("sales_rep_id", F.col("full_name").alias("assigned_rep"))
    return latest.join(names, "sales_rep_id", "left").select("customer_id", "assigned_rep")


@shared
def customer_stats(star: Star) -> DataFrame:
    """Per buying customer, in one aggregate over order-level facts: the customer summary's
    revenue, orders and last order date, and the customer-returns view's sold and
    returned units (returns paired with every base row of their order)."""
    sums = _order_sales_and_returns(star).groupBy("customer_id").agg(
        F.sum("net").alias("lifetime_revenue"),
        F.sum("orders").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.col("quantity") * F.coalesce(F.col("n_returns"), F.lit(1))).alias("total_units_sold"),
        F.sum(F.col("n_lines") * F.col("returned")).alias("total_units_returned"),
    )
    return _with_customer_name(sums, star)


@shared
def vw_customer_360(star: Star) -> DataFrame:
    """One profile per buying customer with return rate, latest rep, RFM scores and segment.

    The customer statistics are computed once and checkpointed; recency
    counts days back from their latest last-order date, a one-row aggregate
    of the checkpoint broadcast to every row.
    """
    stats = customer_stats(star).checkpoint(eager=True)
    anchor = F.broadcast(stats.agg(F.max("last_order_date").alias("anchor_date")))
    recency = F.datediff(F.col("anchor_date"), F.col("last_order_date"))
    out = (
        stats.crossJoin(anchor)
        .join(latest_assigned_rep(star), "customer_id", "left")
        .withColumns(
            {
                "order_frequency": F.col("total_orders"),
                "avg_order_value": ratio(F.col("lifetime_revenue"), F.col("total_orders")),
                "return_rate_pct": percent(F.col("total_units_returned"), F.col("total_units_sold")),
                "r_score": recency_score(recency),
                "f_score": frequency_score(F.col("total_orders")),
                "m_score": monetary_score(F.col("lifetime_revenue"), floor_two=True),
            }
        )
        .withColumn("rfm_segment", segment(F.col("r_score"), F.col("f_score")))
    )
    return conform(out, CUSTOMER_360)


@shared
def vw_product_performance(star: Star) -> DataFrame:
    """Product revenue, margin and return rate, ranked by revenue within its category name."""
    joined = _with_margin(product_return_sums(star), star).withColumns(
        {
            "net_revenue": F.col("revenue"),
            "gross_margin_pct": F.col("margin_pct"),
            "return_rate_pct": percent(F.col("total_units_returned"), F.col("total_units_sold")),
        }
    )
    out = rank_within(joined, ["category_name"], "revenue", "category_rank")
    return conform(out, PRODUCT_PERFORMANCE)


@shared
def vw_rep_performance_scorecard(star: Star, as_of: str = "2025-12-31") -> DataFrame:
    """Rep rows per customer region and quarter with YTD, QTD, quota, attainment and regional rank.

    YTD and QTD are the rep's totals for the year and quarter of ``as_of``,
    repeated on each of the rep's rows (NULL when it sold nothing then).
    """
    from ledgerline.functions.measures import as_date

    day = as_date(as_of)
    year, quarter = day.year, (day.month - 1) // 3 + 1
    s8 = vw_summary_rep_period(star).drop("sales_rep_name")
    s9 = vw_summary_quota_quarter(star)
    in_year = F.col("year") == year
    # A rep has at most one row per customer region and quarter, so this window stays small.
    per_rep = Window.partitionBy("sales_rep_id")
    joined = (
        s8.join(s9, ["sales_rep_id", "year", "quarter"], "left")
        .withColumns(
            {
                "revenue_ytd": F.sum(F.when(in_year, F.col("revenue"))).over(per_rep),
                "revenue_qtd": F.sum(F.when(in_year & (F.col("quarter") == quarter), F.col("revenue"))).over(per_rep),
                "attainment_pct": percent(F.col("revenue"), F.col("quota_amount")),
            }
        )
    )
    out = rank_within(joined, ["region_name", "year", "quarter"], "revenue", "rank_in_region")
    return conform(_with_rep_name(out, star), REP_SCORECARD)


@shared
def vw_monthly_trend(star: Star) -> DataFrame:
    """Region-month rows per country against the previous row in (month, region_name) order."""
    prev = Window.partitionBy("country").orderBy("month", "region_name")
    out = (
        vw_summary_sales(star)
        .withColumns(
            {
                "avg_order_value": ratio(F.col("total_revenue"), F.col("order_count")),
                "prev_month_revenue": F.lag("total_revenue").over(prev),
            }
        )
        .withColumn(
            "mom_change_pct",
            percent(F.col("total_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")),
        )
    )
    return conform(out, MONTHLY_TREND)


@shared
def vw_returns_analysis(star: Star) -> DataFrame:
    """Returns per category, country, reason and month against the same month's units sold."""
    sold = vw_summary_sales_category(star).select("category_name", "country", "month", "units_sold")
    out = (
        vw_summary_returns(star)
        .join(sold, ["category_name", "country", "month"], "left")
        .withColumn("return_rate_pct", percent(F.col("total_units_returned"), F.col("units_sold")))
    )
    return conform(out, RETURNS_ANALYSIS)


VIEWS = {
    "vw_base_sales": vw_base_sales,
    "vw_base_returns": vw_base_returns,
    "vw_summary_sales": vw_summary_sales,
    "vw_summary_sales_category": vw_summary_sales_category,
    "vw_summary_customer": vw_summary_customer,
    "vw_summary_customer_returns": vw_summary_customer_returns,
    "vw_summary_product": vw_summary_product,
    "vw_summary_product_returns": vw_summary_product_returns,
    "vw_summary_returns": vw_summary_returns,
    "vw_summary_rep_period": vw_summary_rep_period,
    "vw_summary_quota_quarter": vw_summary_quota_quarter,
    "vw_sales_executive_summary": vw_sales_executive_summary,
    "vw_customer_360": vw_customer_360,
    "vw_product_performance": vw_product_performance,
    "vw_rep_performance_scorecard": vw_rep_performance_scorecard,
    "vw_monthly_trend": vw_monthly_trend,
    "vw_returns_analysis": vw_returns_analysis,
}


def publish_reporting_views(star: Star, target: str, as_of: str = "2025-12-31") -> DataFrame:
    """Write the seventeen views below ``target`` and register them by name, lower tiers first; return their row counts.

    Views and the sums they share are each computed once, and higher tiers
    read the lower ones, so all views show the tables as of one publication.
    Names are registered once all views are written; until then, and after a
    failed run, they show the publication before.
    """
    stored = star.storing(storage.next_edition(star.spark, target))
    views = {
        name: build(stored, as_of) if name == "vw_rep_performance_scorecard" else build(stored)
        for name, build in VIEWS.items()
    }
    storage.publish_edition(star.spark, target)
    counts = []
    for name, view in views.items():
        view.createOrReplaceTempView(name)
        counts.append(view.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count"))
    return conform(reduce(DataFrame.unionByName, counts), "view_name string, row_count bigint")
