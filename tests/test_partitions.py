"""Tasks that de-duplicate or join lines hold a bounded number of them, however many there are."""

from __future__ import annotations

import re

from ledgerline.plans.base import sold_and_returned
from ledgerline.plans.corrected import product_returns_corrected
from ledgerline.sources import star as stars

from tests.fixtures import M, basic_dims, make_star


def test_partitions_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(stars, "TASK_ROWS", 10)
    lines = [
        {"line_item_id": i, "order_id": i, "product_id": 7, "quantity": 1, "unit_price": M(2), "discount": M(0)}
        for i in range(1, 201)
    ]
    star = make_star(spark, **basic_dims(), fact_order_line_items=lines + lines[:50])
    for facts, key in ((star.lines, "order_id"), (star.line_keys, "line_item_id"), (star.returns, "line_item_id")):
        plan = facts._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"hashpartitioning\({key}#\d+L?, 25\)", plan), plan
    assert star.lines.count() == 200
    assert [(r.sold, r.returned) for r in sold_and_returned(star, "product_id").collect()] == [(200, 0)]


def test_returns_meet_their_lines_in_a_hash_join_at_any_size(spark):
    # A broadcast over small tables and a sort over large ones would make a task's memory grow with the tables.
    star = make_star(spark, **basic_dims())
    plan = sold_and_returned(star, "product_id")._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Join\b", plan) == ["ShuffledHashJoin"], plan
    assert "Sort " not in plan, plan
    plan = product_returns_corrected(star)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[line_item_id#\d+L?\], \[line_item_id#\d+L?\], LeftOuter, BuildRight", plan), plan
