"""Sales cube: every subtotal of revenue, cost, units, orders and customers in one table.

Distinct counts do not add up over arbitrary groups, and counting them anew on
each of the sixteen levels would copy every line sixteen times. They do add up
once rows are cut so that nothing can be counted twice:

* an order has one year, country and tier, so only its categories can repeat
  it; one row per order is marked and counted where the level has no category;
* a customer has one country and tier, so sums per customer and each choice of
  year and category hold it once, and are simply counted from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.plans.base import enriched_orders, line_sums_by
from ledgerline.sources.star import Star

DIMENSIONS = ("year", "country", "category_name", "tier")
SALES_CUBE = (
    "level string, year int, country string, category_name string, tier string, total_revenue decimal(38,4), "
    "total_cost decimal(38,2), units_sold bigint, order_count bigint, customer_count bigint"
)
_SUMS = ("net", "cost", "quantity", "orders", "order_categories")


def _present(column: str) -> Column:
    return (F.grouping(column) == 0).alias(f"by_{column}")


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in _SUMS]


def sales_cube(star: Star) -> DataFrame:
    """Base sales summed for every subset of year, country, category and tier.

    ``level`` names the dimensions of a row; the others are NULL there. A NULL
    tier is a value of its own. Orders and customers are counted exactly.
    """
    # The lines' order_id partitioning serves the sums and this mark alike.
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("category_name"))
    sales = (
        line_sums_by(star, "category_name")
        .withColumns({"orders": (place == 1).cast("long"), "order_categories": F.lit(1)})
        .join(enriched_orders(star), "order_id")
        .withColumn("year", F.year("order_date"))
    )
    customer = ["customer_id", "country", "tier"]
    per_customer = sales.groupBy(*customer, "year", "category_name").agg(*_sums())
    subsets = [[*customer, *more] for more in (["year", "category_name"], ["year"], ["category_name"], [])]
    by_customer = per_customer.groupingSets(subsets, *customer, "year", "category_name").agg(
        *_sums(), _present("year"), _present("category_name")
    )
    fixed = ["by_year", "by_category_name", "year", "category_name"]
    subsets = [[*fixed, *more] for more in (["country", "tier"], ["country"], ["tier"], [])]
    cube = by_customer.groupingSets(subsets, *fixed, "country", "tier").agg(
        *_sums(), F.count(F.lit(1)).alias("customer_count"), _present("country"), _present("tier")
    )
    names = [F.when(F.col(f"by_{d}"), F.lit(d)) for d in DIMENSIONS]
    return conform(
        cube.withColumns({
            "level": F.concat_ws(",", *names),
            "order_count": F.when(F.col("by_category_name"), F.col("order_categories")).otherwise(F.col("orders")),
        }).withColumnsRenamed({"net": "total_revenue", "cost": "total_cost", "quantity": "units_sold"}),
        SALES_CUBE,
    )
