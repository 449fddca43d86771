import pytest

from ledgerline.plans.bridge import revenue_bridge
from ledgerline.plans.cube import sales_cube
from tests.fixtures import D, M, basic_dims, make_star


def order(order_id, customer_id, day):
    return {"order_id": order_id, "customer_id": customer_id, "sales_rep_id": 100, "order_date": D(day), "order_date_id": D(day)}


def line(line_item_id, order_id, product_id, quantity, price, discount=0):
    return {"line_item_id": line_item_id, "order_id": order_id, "product_id": product_id, "quantity": quantity,
            "unit_price": M(price), "discount": None if discount is None else M(discount)}


def product(product_id, category_id):
    return {"product_id": product_id, "sku": f"S{product_id}", "product_name": "P", "category_id": category_id,
            "unit_cost": M(1), "list_price": M(9)}


def customer(customer_id, tier):
    return {"customer_id": customer_id, "customer_code": f"C{customer_id}", "customer_name": "N", "region_id": 1,
            "credit_limit": M(1), "tier": tier}


@pytest.fixture(scope="module")
def star(spark):
    dims = basic_dims(
        categories=[{"category_id": 10, "category_name": "Chairs"}, {"category_id": 11, "category_name": "Desks"}],
        products=[product(1, 10), product(2, 11), product(3, 11), product(4, 10)],
        customers=[customer(1, "Gold"), customer(2, None)],
    )
    lines = [
        line(1, 1, 1, 10, "5.00"), line(2, 1, 2, 1, "7.00"), line(3, 2, 1, 12, "4.00"), line(4, 3, 3, 2, "3.00"),
        line(5, 3, 1, 1, "2.00", None), line(6, 3, 1, -1, "2.00"),
    ]
    orders = [order(1, 1, "2024-03-01"), order(2, 1, "2025-03-01"), order(3, 2, "2025-04-01")]
    return make_star(spark, fact_sales_orders=orders, fact_order_line_items=[*lines, lines[0]], **dims)


def test_bridge_splits_the_change(star):
    rows = {r.category_id: r for r in revenue_bridge(star).collect()}
    chairs, desks = rows[10], rows[11]
    assert (chairs.revenue_from, chairs.revenue_to) == (50, 48)
    assert (chairs.volume_effect, chairs.price_effect, chairs.new_products, chairs.lost_products) == (10, -12, 0, 0)
    assert (desks.volume_effect, desks.price_effect, desks.new_products, desks.lost_products) == (0, 0, 6, -7)


def test_bridge_effects_add_up(spark, root):
    from ledgerline.sources.star import read_star

    for r in revenue_bridge(read_star(spark, f"{root}/sf0.01")).collect():
        effects = r.volume_effect + r.price_effect + float(r.new_products + r.lost_products)
        assert effects == pytest.approx(float(r.revenue_to - r.revenue_from), abs=2e-4)


def test_cube_counts_orders_and_customers_once(star):
    rows = {(r.level, r.year, r.category_name, r.tier): r for r in sales_cube(star).collect()}
    total = rows["", None, None, None]
    assert (total.order_count, total.customer_count, total.units_sold) == (3, 2, 25)
    # The first order holds chairs and desks; customer 1 orders in both years.
    assert rows["year", 2024, None, None].order_count == 1
    assert rows["category_name", None, "Chairs", None].order_count == 3
    assert rows["category_name", None, "Desks", None].order_count == 2
    assert rows["year,tier", 2025, None, None].customer_count == 1
    assert rows["tier", None, None, "Gold"].customer_count == 1
    assert len({r.level for r in rows.values()}) == 16


def test_cube_expands_sums_per_customer_not_lines(star):
    plan = [node.lstrip(" :+-") for node in sales_cube(star)._jdf.queryExecution().executedPlan().toString().split("\n")]
    lowest = max(i for i, node in enumerate(plan) if node.startswith("Expand"))
    source = next(node for node in plan[lowest + 1:] if not node.startswith("Project"))
    assert source.startswith("HashAggregate(keys=[customer_id")
