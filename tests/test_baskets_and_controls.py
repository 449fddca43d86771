"""Baskets, recommendations and controls on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerline.operators.pairs import count_pairs
from ledgerline.plans import controls
from tests.fixtures import D, M, make_star


@pytest.mark.parametrize("slice_size", [1000, 7])
def test_pairs_equal_brute_force_with_one_huge_group(spark, slice_size):
    random.seed(3)
    groups = {g: set(random.sample(range(40), random.randint(1, 6))) for g in range(60)} | {99: set(range(150))}
    expected = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    held = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, item long")
    found = {(r.a, r.b): r.together for r in count_pairs(held, "g", "item", slice_size).collect()}
    assert found == expected


def sales(customer_products: dict[int, list[int]]) -> dict:
    """One order per customer and product."""
    pairs = [(c, p) for c, products in customer_products.items() for p in products]
    return {
        "fact_sales_orders": [{"order_id": i, "customer_id": c, "order_date": D("2025-01-01")} for i, (c, _) in enumerate(pairs)],
        "fact_order_line_items": [{"line_item_id": i, "order_id": i, "product_id": p} for i, (_, p) in enumerate(pairs)],
    }


def test_names_match_but_for_case_and_white_space(spark):
    names = ["Ørsted  Møbler ", "ørsted\tmøbler", "ØRSTED MØBLER", "Orsted Mobler", "Evel AG", "Ével AG", "Evel", " ", "\n", "STRASSE", "Straße"]
    customers = [{"customer_id": i, "customer_name": n, "credit_limit": M(i - 1)} for i, n in enumerate(names)]
    found = controls.duplicate_customer_accounts(make_star(spark, dim_customers=customers)).collect()
    assert sorted((r.customer_id, r.main_customer_id, r.account_count, r.combined_credit_limit) for r in found) == [
        (0, 0, 3, 0), (1, 0, 3, 0), (2, 0, 3, 0), (9, 9, 2, 17), (10, 9, 2, 17)
    ]
    assert {r.customer_name for r in found} <= set(names)


def test_backlog_counts_the_days_between_order_and_shipment(spark):
    def order(i, start, shipped=None, status=None):
        return {"order_id": i, "customer_id": 1, "order_date": D(start), "shipping_date": shipped and D(shipped), "status": status}

    star = make_star(
        spark,
        dim_regions=[{"region_id": 1, "country": "Austria"}, {"region_id": 2, "country": "Norway"}],
        dim_customers=[{"customer_id": 1, "region_id": 1}],
        fact_sales_orders=[
            order(1, "2025-03-01", "2025-03-03"), order(2, "2025-03-02", status="Pending"), order(3, "2025-03-02"),
            order(4, "2025-03-04", "2025-03-04"), order(5, "2025-03-04", "2025-03-09"),
        ],
        fact_order_line_items=[{"line_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "unit_price": M(5)}] * 2,
    )
    rows = controls.daily_order_backlog(star).collect()
    assert sorted((r.day.day, r.waiting_orders, r.waiting_value) for r in rows if r.country == "Austria") == [
        (1, 1, 10), (2, 2, 10), (3, 1, 0), (4, 2, 0)
    ]
    assert [r.waiting_orders for r in rows if r.country == "Norway"] == [0] * 4


def test_several_returns_of_a_line_count_together(spark):
    line = {"order_id": 1, "product_id": 1, "quantity": 5, "unit_price": M(10), "discount": M("0.5")}
    lines = [line | {"line_item_id": 1}, line | {"line_item_id": 2}, line | {"line_item_id": 3, "discount": None}]
    returns = [(1, 1, 3, None), (2, 1, 3, None), (3, 2, 1, "25.01"), (4, 3, 5, "99"), (5, 9, 99, "1")]
    rows = [{"return_id": i, "line_item_id": n, "quantity": q, "return_amount": a and M(a)} for i, n, q, a in returns]
    star = make_star(spark, fact_order_line_items=lines + lines[:1], fact_returns=rows + rows[:1])
    found = controls.audit_returns(star).collect()
    assert sorted((r.line_item_id, r.returned_quantity, r.line_net, r.refunded_amount) for r in found) == [
        (1, 6, 25, None), (2, 1, 25, M("25.01"))
    ]
