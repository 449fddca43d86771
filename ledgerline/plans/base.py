"""Building blocks shared by the reports: enriched orders, line scope, order facts.

Design rules used throughout:

* Lines are the largest table. They are shuffled once, on ``order_id``; the
  de-duplication and any per-order aggregate reuse that partitioning.
* Lines are aggregated to order grain before they meet anything keyed by
  customer, rep or region, so hot customers or reps are met by partial
  (map-side) aggregation rather than by one overloaded join task.
* Per-product sums are taken before products are joined, for the same reason:
  one best-seller may hold a large share of all lines.
* Only the fixed dimensions (regions, categories) and one-row frames carry
  broadcast hints, and they are joined after the growing dimensions. Growing
  dimensions are left to Spark's size-checked automatic broadcast, with
  sort-merge and adaptive skew handling beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.measures import gross, line_cost, net
from ledgerline.sources.star import Star


def regions(star: Star, *cols: str) -> DataFrame:
    """The fixed region dimension (40 rows), marked for broadcast."""
    return F.broadcast(star.regions.select("region_id", *cols))


def categories(star: Star, *cols: str) -> DataFrame:
    """The fixed category dimension (36 rows), marked for broadcast."""
    return F.broadcast(star.categories.select("category_id", *cols))


def customer_geo(star: Star, *region_cols: str, customer_cols: tuple = ()) -> DataFrame:
    """Customers joined to their existing region (a customer-grain frame)."""
    cust = star.customers.select("customer_id", "region_id", *customer_cols)
    return cust.join(regions(star, *region_cols), "region_id")


def with_customer(df: DataFrame, star: Star, *region_cols: str, customer_cols: tuple = ()) -> DataFrame:
    """``df`` joined to its existing customer and that customer's existing region.

    The growing customer table is joined first and the fixed, broadcast
    region table last. (Joined the other way round, the customer-region
    product would look large to the planner, which would then choose to
    broadcast ``df`` instead.)
    """
    cust = star.customers.select("customer_id", "region_id", *customer_cols)
    return df.join(cust, "customer_id").join(regions(star, *region_cols), "region_id")


def with_product(df: DataFrame, star: Star, *product_cols: str, category_cols: tuple = ()) -> DataFrame:
    """``df`` joined to its existing product and that product's existing category.

    Products are joined first, the fixed, broadcast category table last.
    """
    prods = star.products.select("product_id", "category_id", *product_cols)
    return df.join(prods, "product_id").join(categories(star, *category_cols), "category_id")


def order_keys(star: Star) -> DataFrame:
    """The orders of :func:`enriched_orders`, with their date and keys but no names."""
    orders = star.orders.select("order_id", "order_date", "customer_id", "sales_rep_id")
    return with_customer(orders.join(star.reps.select("sales_rep_id"), "sales_rep_id"), star)


def enriched_orders(star: Star) -> DataFrame:
    """Orders whose customer, the customer's region and the order's rep exist.

    This is the order scope of the base sales view: a NULL or unknown rep,
    customer or region drops the order.
    """
    reps = star.reps.select("sales_rep_id", F.col("full_name").alias("sales_rep_name"))
    orders = star.orders.select("order_id", "order_date", "customer_id", "sales_rep_id").join(reps, "sales_rep_id")
    return with_customer(orders, star, "country", "region_name", customer_cols=("customer_name", "tier"))


def scoped_lines(star: Star) -> DataFrame:
    """Distinct lines in the base sales scope, with order, customer, rep and product attributes.

    Keeps ``line_item_id`` and adds total_price, net_price and total_cost.
    """
    lines = with_product(star.lines, star, "sku", "product_name", "unit_cost", category_cols=("category_name",))
    return lines.join(enriched_orders(star), "order_id").withColumns(
        {"total_price": gross(), "net_price": net(), "total_cost": line_cost()}
    )


def line_sums_by(star: Star, *keys: str) -> DataFrame:
    """Distinct lines whose product and category exist, summed per ``order_id`` and ``keys``.

    Gives n_lines, quantity, net (NULLs ignored) and cost per group. Lines are
    partitioned by ``order_id`` once; the sum runs on that partitioning.
    """
    return (
        with_product(star.lines, star, "unit_cost", category_cols=("category_name",))
        .groupBy("order_id", *keys)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum(net()).alias("net"),
            F.sum(line_cost()).alias("cost"),
        )
    )


def order_product_sums(star: Star) -> DataFrame:
    """Distinct lines summed per order and product: n_lines, quantity and net (NULLs ignored).

    Runs on the lines' order_id partitioning and reads no product, so the
    lines of a best-selling product stay spread over their orders.
    """
    return star.lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"), F.sum(net()).alias("net")
    )


def order_facts(star: Star) -> DataFrame:
    """Base-scope line sums per order, joined to the enriched order."""
    return line_sums_by(star).join(enriched_orders(star), "order_id")


def order_totals(star: Star) -> DataFrame:
    """Per order_id of the distinct lines: n_lines, quantity, gross and net (NULL nets ignored).

    Runs on the lines' order_id partitioning, so it adds no shuffle; later
    joins to orders happen at order grain.
    """
    return star.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(gross()).alias("gross"),
        F.sum(net()).alias("net"),
    )


def order_sales(star: Star, *order_cols: str) -> DataFrame:
    """Order totals joined to their existing order, with the order columns asked for."""
    orders = star.orders.select("order_id", *order_cols)
    return order_totals(star).join(orders, "order_id")


def rep_day_sales(star: Star) -> DataFrame:
    """Net and line count per (existing rep, order day).

    The grain at which lines meet quota periods: a rep has at most one row
    per calendar day, however many orders it takes, so a busy rep cannot
    overload the range join that follows.
    """
    reps = star.reps.select("sales_rep_id")
    return (
        order_sales(star, "sales_rep_id", "order_date")
        .join(reps, "sales_rep_id", "left_semi")
        .groupBy("sales_rep_id", "order_date")
        .agg(F.sum("net").alias("net"), F.sum("n_lines").alias("n_lines"))
    )


def returned_per_line(star: Star) -> DataFrame:
    """Per line_item_id with returns: n_returns and returned units of its distinct returns.

    To be joined to lines that are partitioned by line_item_id as well. The
    hint makes that a hash join at any size: each task looks up its own few
    returns, and neither side is sorted or broadcast.
    """
    per_line = star.returns.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("n_returns"), F.sum("quantity").alias("returned")
    )
    return per_line.hint("shuffle_hash")


def sold_and_returned(star: Star, *keys: str) -> DataFrame:
    """Distinct lines per ``keys`` (columns of the line): lines, units sold and units returned.

    ``n_pairs`` and ``paired_sold`` weigh each line by the rows it gives when
    left-joined to its returns: its return count, or 1 without returns.
    Copies of a line share every column, so only the needed ones are shuffled.
    """
    lines = star.raw("fact_order_line_items").select("line_item_id", "quantity", *keys)
    pairs = F.coalesce(F.col("n_returns"), F.lit(1))
    return (
        star.spread(lines, "line_item_id")
        .distinct()
        .join(returned_per_line(star), "line_item_id", "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("sold"),
            F.coalesce(F.sum("returned"), F.lit(0)).alias("returned"),
            F.sum(pairs).alias("n_pairs"),
            F.sum(F.col("quantity") * pairs).alias("paired_sold"),
        )
    )
