"""Controls: credit exposure, order backlog, excessive returns and duplicate accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import gross, net
from ledgerline.plans.base import regions, with_customer
from ledgerline.sources.star import Star

OPEN_STATUSES = ("Pending", "Partially Delivered")


def _with_value(orders: DataFrame, star: Star) -> DataFrame:
    """``orders`` with ``value``: the gross of their distinct lines, 0 without lines."""
    values = star.lines.groupBy("order_id").agg(F.sum(gross()).alias("value"))
    return orders.join(values, "order_id", "left").withColumn("value", F.coalesce("value", F.lit(0)))


def credit_exposure(star: Star, statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Each customer's open orders and their gross value against its credit limit."""
    opened = star.orders.filter(F.col("status").isin(*statuses)).select("order_id", "customer_id")
    per_customer = (
        _with_value(opened, star)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.sum("value").alias("open_value"))
    )
    out = (
        star.customers.select("customer_id", "credit_limit")
        .join(per_customer, "customer_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("open_orders", "open_value")})
        .withColumns({
            "available_credit": F.col("credit_limit") - F.col("open_value"),
            "over_limit": F.col("open_value") > F.col("credit_limit"),
        })
    )
    return conform(
        out,
        "customer_id bigint, credit_limit decimal(12,2), open_orders bigint, open_value decimal(38,2), "
        "available_credit decimal(38,2), over_limit boolean",
    )


def daily_order_backlog(star: Star, statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Orders waiting for shipment, and their gross value, per day and customer country.

    An order waits from its date to the day before it ships; one without a
    shipping date waits on if its status is open. Orders are reduced to what
    they add on one day and take away on another, so an order that waits for
    years costs no more than one that waits for a day.
    """
    waits = F.col("shipping_date") > F.col("order_date")
    waits_on = F.col("shipping_date").isNull() & F.col("status").isin(*statuses)
    orders = star.orders.filter(waits | waits_on).select("order_id", "customer_id", "order_date", "shipping_date")
    placed = with_customer(_with_value(orders, star), star, "country")
    change = F.explode(F.array(
        F.struct(F.col("order_date").alias("day"), F.lit(1).alias("orders"), F.col("value").alias("amount")),
        F.struct(F.col("shipping_date").alias("day"), F.lit(-1).alias("orders"), (-F.col("value")).alias("amount")),
    ))
    changes = (
        placed.select("country", change.alias("c"))
        .filter("c.day is not null")
        .groupBy("country", "c.day")
        .agg(F.sum("c.orders").alias("orders"), F.sum("c.amount").alias("amount"))
    )
    days = star.orders.agg(F.sequence(F.min("order_date"), F.max("order_date")).alias("days")).select(F.explode("days").alias("day"))
    grid = days.crossJoin(F.broadcast(regions(star, "country").select("country").distinct()))
    so_far = Window.partitionBy("country").orderBy("day")
    out = grid.join(changes, ["country", "day"], "left").select(
        "day",
        "country",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("waiting_orders"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).alias("waiting_value"),
    )
    return conform(out, "day date, country string, waiting_orders bigint, waiting_value decimal(38,2)")


def audit_returns(star: Star) -> DataFrame:
    """Lines of which more units were returned than sold, or more money was refunded than they earned."""
    returned = star.returns.groupBy("line_item_id").agg(
        F.sum("quantity").alias("returned_quantity"), F.sum("return_amount").alias("refunded_amount")
    )
    # Copies of a line are identical, so only the returned lines are de-duplicated.
    lines = star.raw("fact_order_line_items").join(returned, "line_item_id").distinct()
    out = lines.withColumns({"sold_quantity": F.col("quantity"), "line_net": F.round(net(), 2)}).filter(
        (F.col("returned_quantity") > F.col("sold_quantity")) | (F.col("refunded_amount") > F.col("line_net"))
    )
    return conform(
        out,
        "line_item_id bigint, order_id bigint, product_id bigint, sold_quantity int, returned_quantity bigint, "
        "line_net decimal(38,2), refunded_amount decimal(38,2)",
    )


def duplicate_customer_accounts(star: Star) -> DataFrame:
    """Accounts that share a trading name, ignoring case and surplus white space, with their combined credit."""
    spaced = F.trim(F.regexp_replace("customer_name", r"[ \t\r\n]+", " "))
    # Upper case unites more than lower case does: ß and SS, both forms of a sigma.
    accounts = star.customers.withColumn("name", F.upper(spaced)).filter("name != ''")
    groups = accounts.groupBy("name").agg(
        F.min("customer_id").alias("main_customer_id"),
        F.count(F.lit(1)).alias("account_count"),
        F.sum("credit_limit").alias("combined_credit_limit"),
    )
    return conform(
        accounts.join(groups.filter("account_count > 1"), "name"),
        "customer_id bigint, customer_name string, main_customer_id bigint, account_count bigint, "
        "combined_credit_limit decimal(38,2)",
    )
