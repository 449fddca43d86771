"""Hand-computed cases for the definitions that weight or pair rows unusually, in both modes."""

from __future__ import annotations

import pytest

from ledgerline.plans import analytics, corrected, kpis, questions, views
from tests.fixtures import D, M, basic_dims, make_star


def rows(df):
    return [r.asDict() for r in df.collect()]


def one(df):
    out = rows(df)
    assert len(out) == 1, out
    return out[0]


def line(lid, oid, qty, price, discount=0, product=7):
    return {"line_item_id": lid, "order_id": oid, "product_id": product, "quantity": qty,
            "unit_price": M(price), "discount": M(discount)}


def order(oid, date, customer=1, rep=100):
    return {"order_id": oid, "customer_id": customer, "sales_rep_id": rep,
            "order_date": D(date), "order_date_id": D(date)}


def test_quota_counted_per_line_or_once(spark):
    # Quota 1,000; two lines of net 300 in its period.
    star = make_star(
        spark, **basic_dims(),
        fact_sales_orders=[order(1, "2024-02-01")],
        fact_order_line_items=[line(1, 1, 1, 300), line(2, 1, 3, 100)],
        fact_quotas=[{"quota_id": 1, "sales_rep_id": 100, "period_start": D("2024-01-01"),
                      "period_end": D("2024-03-31"), "quota_amount": M(1000)}],
    )
    assert one(kpis.quota_attainment(star))["quota_attainment"] == pytest.approx(30.0)
    assert one(corrected.quota_attainment_corrected(star))["quota_attainment"] == pytest.approx(60.0)


def test_line_with_two_returns(spark):
    # One line of 10 units; returns of 1 and 2.
    star = make_star(
        spark, **basic_dims(),
        fact_sales_orders=[order(1, "2024-02-01")],
        fact_order_line_items=[line(1, 1, 10, 10)],
        fact_returns=[
            {"return_id": 1, "line_item_id": 1, "return_date": D("2024-02-05"), "return_date_id": D("2024-02-05"), "quantity": 1},
            {"return_id": 2, "line_item_id": 1, "return_date": D("2024-02-06"), "return_date_id": D("2024-02-06"), "quantity": 2},
        ],
    )
    assert one(kpis.product_return_rate(star))["return_rate"] == pytest.approx(15.0)
    assert one(corrected.product_return_rate_corrected(star))["return_rate"] == pytest.approx(30.0)


def test_pooled_quarters_in_order_frequency(spark):
    # One order in each of Q1 2023 and Q1 2024.
    star = make_star(spark, **basic_dims(), fact_sales_orders=[order(1, "2023-01-10"), order(2, "2024-02-10")])
    assert one(kpis.order_frequency(star))["order_frequency"] == pytest.approx(2.0)


def test_rfm_frequency_counts_lines_or_orders(spark):
    # One order with three lines; a second customer with no orders.
    dims = basic_dims(customers=[
        {"customer_id": 1, "customer_code": "C1", "customer_name": "One", "region_id": 1, "credit_limit": M(1)},
        {"customer_id": 2, "customer_code": "C2", "customer_name": "Two", "region_id": 1, "credit_limit": M(1)},
    ])
    star = make_star(
        spark, **dims,
        fact_sales_orders=[order(1, "2024-02-01")],
        fact_order_line_items=[line(1, 1, 1, 10), line(2, 1, 1, 10), line(3, 1, 1, 10)],
    )
    adhoc = {r["customer_id"]: r for r in rows(analytics.rfm_segments(star))}
    assert adhoc[1]["frequency"] == 3
    assert adhoc[2]["segment"] == "Lost" and adhoc[2]["recency"] is None and adhoc[2]["frequency"] == 0
    profile = {r["customer_id"]: r for r in rows(views.vw_customer_360(star))}
    assert profile[1]["order_frequency"] == 1
    assert 2 not in profile


def test_rep_rank_quota_pairing(spark):
    # Net 500 this quarter; quota 1,000 now and 2,000 earlier.
    star = make_star(
        spark, **basic_dims(),
        fact_sales_orders=[order(1, "2024-08-10")],
        fact_order_line_items=[line(1, 1, 5, 100)],
        fact_quotas=[
            {"quota_id": 1, "sales_rep_id": 100, "period_start": D("2024-07-01"), "period_end": D("2024-09-30"), "quota_amount": M(1000)},
            {"quota_id": 2, "sales_rep_id": 100, "period_start": D("2024-01-01"), "period_end": D("2024-03-31"), "quota_amount": M(2000)},
        ],
    )
    default = one(analytics.rep_rank_in_region(star, as_of="2024-08-31"))
    assert (default["revenue"], default["quota"]) == (M(1000), M(2000))
    fixed = one(analytics.rep_rank_in_region_corrected(star, as_of="2024-08-31"))
    assert (fixed["revenue"], fixed["quota"]) == (M(500), M(1000))
    assert fixed["attainment"] == pytest.approx(0.5) and fixed["rank_in_region"] == 1


def test_returns_joined_on_order_or_line(spark):
    # One order, two products of 5 units each; 1 unit returned.
    dims = basic_dims(products=[
        {"product_id": 7, "sku": "S7", "product_name": "Chair", "category_id": 10, "unit_cost": M(1), "list_price": M(2)},
        {"product_id": 8, "sku": "S8", "product_name": "Desk", "category_id": 10, "unit_cost": M(1), "list_price": M(2)},
    ])
    star = make_star(
        spark, **dims,
        fact_sales_orders=[order(1, "2024-02-01")],
        fact_order_line_items=[line(1, 1, 5, 10, product=7), line(2, 1, 5, 10, product=8)],
        fact_returns=[{"return_id": 1, "line_item_id": 1, "return_date": D("2024-02-05"),
                       "return_date_id": D("2024-02-05"), "quantity": 1}],
    )
    default = one(views.vw_summary_customer_returns(star))
    assert (default["total_units_sold"], default["total_units_returned"]) == (10, 2)
    assert default["return_rate_pct"] == pytest.approx(20.0)
    fixed = one(corrected.customer_returns_corrected(star))
    assert (fixed["total_units_sold"], fixed["total_units_returned"]) == (10, 1)
    assert fixed["return_rate_pct"] == pytest.approx(10.0)
    by_product = {r["product_id"]: r for r in rows(corrected.product_returns_corrected(star))}
    assert (by_product[7]["total_units_sold"], by_product[7]["total_units_returned"]) == (5, 1)
    assert by_product[8]["total_units_returned"] is None


def test_executive_summary_quota_fan_out(spark):
    # Region-month net 100; two reps with quota 1,000 each.
    reps = [
        {"sales_rep_id": 100, "employee_code": "R1", "full_name": "One", "region_id": 1, "hire_date": D("2020-01-01")},
        {"sales_rep_id": 101, "employee_code": "R2", "full_name": "Two", "region_id": 1, "hire_date": D("2020-01-01")},
    ]
    star = make_star(
        spark, **basic_dims(reps=reps),
        fact_sales_orders=[order(1, "2024-02-01")],
        fact_order_line_items=[line(1, 1, 1, 100)],
        fact_quotas=[
            {"quota_id": i, "sales_rep_id": rep, "period_start": D("2024-01-01"), "period_end": D("2024-03-31"), "quota_amount": M(1000)}
            for i, rep in [(1, 100), (2, 101)]
        ],
    )
    default = one(views.vw_sales_executive_summary(star))
    assert default["total_revenue"] == M(200) and default["quota_attainment_pct"] == pytest.approx(10.0)
    fixed = one(corrected.sales_executive_summary_corrected(star))
    assert fixed["total_revenue"] == M(100) and fixed["quota_attainment_pct"] == pytest.approx(5.0)


def test_monthly_trend_lags_rows_or_countries(spark):
    # One country; regions A = 10 and B = 20 in January.
    customers = [
        {"customer_id": 1, "customer_code": "C1", "customer_name": "A", "region_id": 1, "credit_limit": M(1)},
        {"customer_id": 2, "customer_code": "C2", "customer_name": "B", "region_id": 2, "credit_limit": M(1)},
    ]
    star = make_star(
        spark, **basic_dims(customers=customers),
        fact_sales_orders=[order(1, "2024-01-05", customer=1), order(2, "2024-01-06", customer=2)],
        fact_order_line_items=[line(1, 1, 1, 10), line(2, 2, 1, 20)],
    )
    trend = {r["total_revenue"]: r for r in rows(views.vw_monthly_trend(star))}
    assert trend[M(20)]["prev_month_revenue"] == M(10)
    fixed = one(corrected.monthly_trend_by_country(star))
    assert fixed["total_revenue"] == M(30) and fixed["prev_month_revenue"] is None


def test_rep_rows_per_customer_region(spark):
    # One rep with quota 1,000 sells 100 in each of two regions.
    customers = [
        {"customer_id": 1, "customer_code": "C1", "customer_name": "A", "region_id": 1, "credit_limit": M(1)},
        {"customer_id": 2, "customer_code": "C2", "customer_name": "B", "region_id": 2, "credit_limit": M(1)},
    ]
    star = make_star(
        spark, **basic_dims(customers=customers),
        fact_sales_orders=[order(1, "2024-02-05", customer=1), order(2, "2024-02-06", customer=2)],
        fact_order_line_items=[line(1, 1, 1, 100), line(2, 2, 1, 100)],
        fact_quotas=[{"quota_id": 1, "sales_rep_id": 100, "period_start": D("2024-01-01"),
                      "period_end": D("2024-03-31"), "quota_amount": M(1000)}],
    )
    card = rows(views.vw_rep_performance_scorecard(star, as_of="2024-03-31"))
    assert len(card) == 2
    assert all(r["attainment_pct"] == pytest.approx(10.0) for r in card)
    assert all(r["revenue_ytd"] == M(200) and r["revenue_qtd"] == M(200) for r in card)


def test_lag_skips_missing_months(spark):
    # Net 100 in January, no February, 150 in March.
    star = make_star(
        spark, **basic_dims(),
        fact_sales_orders=[order(1, "2024-01-05"), order(2, "2024-03-05")],
        fact_order_line_items=[line(1, 1, 1, 100), line(2, 2, 1, 150)],
    )
    march = [r for r in rows(analytics.mom_revenue(star)) if r["month"] == 3][0]
    assert march["prev_revenue"] == M(100) and march["pct_change"] == pytest.approx(0.5)


def test_rank_ties_share_and_skip(spark):
    # Two products tie on revenue in one category; a third sells less.
    products = [
        {"product_id": p, "sku": f"S{p}", "product_name": f"P{p}", "category_id": 10, "unit_cost": M(1), "list_price": M(2)}
        for p in (7, 8, 9)
    ]
    star = make_star(
        spark, **basic_dims(products=products),
        fact_sales_orders=[order(1, "2024-01-05")],
        fact_order_line_items=[line(1, 1, 1, 50, product=7), line(2, 1, 1, 50, product=8), line(3, 1, 1, 10, product=9)],
    )
    ranks = {r["product_id"]: r["category_rank"] for r in rows(views.vw_product_performance(star))}
    assert ranks == {7: 1, 8: 1, 9: 3}


def test_keyword_match_ignores_case(spark):
    products = [
        {"product_id": i, "sku": f"S{i}", "product_name": name, "category_id": 10, "unit_cost": M(1), "list_price": M(2)}
        for i, name in [(1, "Product 16"), (2, "laptop pro"), (3, "Desk")]
    ]
    star = make_star(spark, **basic_dims(products=products))
    assert sorted(r["product_id"] for r in rows(questions.products_by_keyword(star))) == [1, 2]


def test_cutoff_clamps_to_month_end(spark):
    # as_of 2024-08-31 gives the cutoff 2024-02-29; a last order on that day is inactive.
    star = make_star(spark, **basic_dims(), fact_sales_orders=[order(1, "2024-02-29")])
    assert one(questions.inactive_customers(star, as_of="2024-08-31"))["customer_id"] == 1


def test_unassigned_reps_ignore_start_dates(spark):
    reps = [
        {"sales_rep_id": r, "employee_code": f"R{r}", "full_name": f"Rep {r}", "region_id": 1, "hire_date": D("2020-01-01")}
        for r in (1, 2, 3, 4)
    ]
    assigns = [
        # Open, but starting in the future: still assigned.
        {"assignment_id": 1, "sales_rep_id": 1, "customer_id": 1, "start_date": D("2030-01-01")},
        # Ended within the six months before 2025-12-31: assigned.
        {"assignment_id": 2, "sales_rep_id": 2, "customer_id": 1, "start_date": D("2020-01-01"), "end_date": D("2025-07-01")},
        # Ended on the cutoff itself: not assigned.
        {"assignment_id": 3, "sales_rep_id": 3, "customer_id": 1, "start_date": D("2020-01-01"), "end_date": D("2025-06-30")},
    ]
    star = make_star(spark, **basic_dims(reps=reps), rep_customer_assignments=assigns)
    assert sorted(r["sales_rep_id"] for r in rows(questions.unassigned_reps(star))) == [3, 4]


def test_top_customers_of_a_country(spark):
    # Customer 1 sells 500 in 2023 and 100 in 2024; customers 2 and 3 sell 200 each in 2024.
    customers = [
        {"customer_id": i, "customer_code": f"C{i}", "customer_name": f"Cust {i}", "region_id": 1, "credit_limit": M(1)}
        for i in (1, 2, 3)
    ]
    orders = [order(1, "2023-05-01"), order(2, "2024-05-01"), order(3, "2024-06-01", 2), order(4, "2024-07-01", 3)]
    lines = [line(1, 1, 5, 100), line(2, 2, 1, 100), line(3, 3, 2, 100), line(4, 4, 2, 100)]
    star = make_star(
        spark, **basic_dims(customers=customers), fact_sales_orders=orders, fact_order_line_items=lines
    )
    best = one(analytics.top_customer_per_country(star))
    assert (best["customer_id"], best["revenue"], best["rn"]) == (2, 200, 1)
    assert [r["customer_id"] for r in rows(analytics.top_n_customers_per_country(star).orderBy("rn"))] == [1, 2, 3]
