"""Revenue bridge: what moved net revenue from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import net
from ledgerline.plans.base import with_customer
from ledgerline.sources.star import Star

REVENUE_BRIDGE = (
    "country string, category_id bigint, revenue_from decimal(38,4), revenue_to decimal(38,4), volume_effect double, "
    "price_effect double, new_products decimal(38,4), lost_products decimal(38,4)"
)


def _in_year(year: int) -> Column:
    """Order dates of a year, as a range that the scan can use."""
    return F.col("order_date").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))


def _total(amount: Column, when: Column) -> Column:
    return F.coalesce(F.sum(F.when(when, amount)), F.lit(0))


def _effect(amount: Column, when: Column) -> Column:
    """Sum of doubles by way of decimals, so that it does not depend on the order of rows."""
    return F.round(_total(amount.cast("decimal(38,10)"), when).cast("double"), 4)


def revenue_bridge(star: Star, from_year: int = 2024, to_year: int = 2025) -> DataFrame:
    """Per country and category, the change of net revenue split into its causes.

    For products sold in both years, the change in units at the earlier net
    price is the volume effect and the rest the price effect; products sold in
    one of the years only are new or lost. The parts add up to the change.
    Lines without a discount value or with no positive quantity are left out.
    """
    before, after = _in_year(from_year), _in_year(to_year)
    orders = star.orders.filter(before | after).select("order_id", "customer_id", "order_date")
    sold = (
        star.lines.filter("quantity > 0 and discount is not null")
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(net()).alias("net"))
        .join(with_customer(orders, star, "country"), "order_id")
        .groupBy("country", "product_id")
        .agg(
            F.sum(F.when(before, F.col("units"))).alias("units_from"),
            F.sum(F.when(after, F.col("units"))).alias("units_to"),
            _total(F.col("net"), before).alias("net_from"),
            _total(F.col("net"), after).alias("net_to"),
        )
        .join(star.products.select("product_id", "category_id"), "product_id")
    )
    net_from, net_to = F.col("net_from"), F.col("net_to")
    was_sold, is_sold = F.col("units_from").isNotNull(), F.col("units_to").isNotNull()
    at_old_price = net_from.cast("double") * F.col("units_to") / F.col("units_from")
    every = F.lit(True)
    return conform(
        sold.groupBy("country", "category_id").agg(
            _total(net_from, every).alias("revenue_from"),
            _total(net_to, every).alias("revenue_to"),
            _effect(at_old_price - net_from.cast("double"), was_sold & is_sold).alias("volume_effect"),
            _effect(net_to.cast("double") - at_old_price, was_sold & is_sold).alias("price_effect"),
            _total(net_to, ~was_sold).alias("new_products"),
            _total(-net_from, ~is_sold).alias("lost_products"),
        ),
        REVENUE_BRIDGE,
    )
