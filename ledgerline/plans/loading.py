"""Load, write and correct the star tables: the set-based steps of loading a sales warehouse.

All writes go to folders the caller names. Replacing a table overwrites it
whole, so a rerun, or a rerun after an interrupted run, ends in the same
state as one clean run. Corrections never write over their input: they
write a new version beside it (:mod:`ledgerline.sources.storage`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import with_line_amounts
from ledgerline.operators.dense_keys import assign_keys, dense_number
from ledgerline.sources import storage
from ledgerline.sources.calendar import calendar_from_bounds
from ledgerline.sources.defaults import DEFAULTS, apply_defaults
from ledgerline.sources.ranged import WIDTH, RangedTables
from ledgerline.sources.schema import REPEATED_ROW_TABLES, SCHEMAS, TABLES
from ledgerline.sources.star import Star

LINE_AMOUNTS = (
    "line_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2), discount decimal(5,2), total_price decimal(21,2), "
    "discount_amount decimal(27,4), net_price decimal(28,4)"
)


def line_amounts(star: Star) -> DataFrame:
    """Distinct lines with gross (total_price), discount_amount and net_price, exact and unrounded."""
    return conform(with_line_amounts(star.lines), LINE_AMOUNTS)


def distinct_tables(star: Star) -> dict[str, DataFrame]:
    """The eleven tables with repeated identical rows kept once."""
    return {t: star.distinct(t) if t in REPEATED_ROW_TABLES else star.raw(t) for t in TABLES}


def calendar_for(star: Star) -> DataFrame:
    """dim_date from 1 January of the earliest to 31 December of the latest order, ship or return date."""
    o = star.orders.agg(
        F.least(F.min("order_date"), F.min("shipping_date")).alias("lo_o"),
        F.greatest(F.max("order_date"), F.max("shipping_date")).alias("hi_o"),
    )
    r = star.raw("fact_returns").agg(F.min("return_date").alias("lo_r"), F.max("return_date").alias("hi_r"))
    bounds = o.crossJoin(r).select(
        F.make_date(F.year(F.least("lo_o", "lo_r")), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year(F.greatest("hi_o", "hi_r")), F.lit(12), F.lit(31)).alias("end"),
    )
    return calendar_from_bounds(bounds)


def _count_of(star: Star, path: str, label: dict[str, str], schema=None) -> DataFrame:
    """One row: the given label columns and the row count of the table written at ``path``."""
    reader = star.spark.read if schema is None else star.spark.read.schema(schema)
    counted = reader.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(*[F.lit(v).alias(k) for k, v in label.items()], "row_count")


def load_star_schema(star: Star, target: str) -> DataFrame:
    """Write the curated star schema to ``target`` and return the rows written per table.

    Curated tables: the eleven inputs with repeated identical rows kept once,
    lines extended with their amounts, and dim_date spanning whole years of
    the data. Orders are partitioned by order year. Each table replaces its
    previous output whole.
    """
    tables = distinct_tables(star)
    tables["fact_order_line_items"] = with_line_amounts(tables["fact_order_line_items"])
    tables["dim_date"] = calendar_for(star)
    parts = []
    for name, df in tables.items():
        path = f"{target}/{name}"
        if name == "fact_sales_orders":
            storage.replacing(df.withColumn("order_year", F.year("order_date"))).partitionBy("order_year").parquet(path)
        else:
            storage.replacing(df).parquet(path)
        parts.append(_count_of(star, path, {"table_name": name}, df.schema))
    return conform(reduce(DataFrame.unionByName, parts), "table_name string, row_count bigint")


def write_star_tables(star: Star, target: str, mode: str = "replace") -> DataFrame:
    """Write the eleven de-duplicated tables to ``target``, replacing them or loading only empty targets.

    ``mode='replace'`` overwrites each table whole (action 'replaced').
    ``mode='if_empty'`` writes a table whose target is absent or holds no
    rows (action 'loaded') and leaves a table with rows untouched (action
    'skipped', with its existing row count).
    """
    if mode not in ("replace", "if_empty"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = star.spark
    parts = []
    for name, df in distinct_tables(star).items():
        path = f"{target}/{name}"
        action = "replaced"
        if mode == "if_empty":
            has_rows = storage.exists(spark, path) and not (
                spark.read.schema(SCHEMAS[name]).parquet(path).isEmpty()
            )
            action = "skipped" if has_rows else "loaded"
        if action != "skipped":
            storage.replacing(df).parquet(path)
        parts.append(_count_of(star, path, {"table_name": name, "action": action}, SCHEMAS[name]))
    return conform(
        reduce(DataFrame.unionByName, parts), "table_name string, action string, row_count bigint"
    )


def complete_extracts(extracts: Mapping[str, DataFrame], load_time: dt.datetime, target: str) -> DataFrame:
    """Write extracts that may lack columns as complete tables below ``target``; report each declared default.

    One row per column with a default: the rows of its completed table, how
    many got the default (all if the column was missing, else 0), and how
    many are NULL there. Rows are neither dropped nor merged.
    """
    parts = []
    for table, df in extracts.items():
        path = f"{target}/{table}"
        storage.replacing(apply_defaults(df, table, load_time)).parquet(path)
        written = df.sparkSession.read.schema(SCHEMAS[table]).parquet(path)
        for column in [c for t, c in DEFAULTS if t == table]:
            rows = F.count(F.lit(1))
            parts.append(
                written.agg(
                    rows.alias("row_count"),
                    (F.lit(0) if column in df.columns else rows).alias("defaulted_rows"),
                    F.count_if(F.col(column).isNull()).alias("null_rows"),
                ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
            )
    return conform(
        reduce(DataFrame.unionByName, parts),
        "table_name string, column_name string, row_count bigint, defaulted_rows bigint, null_rows bigint",
    )


def assign_surrogate_keys(star: Star) -> DataFrame:
    """Number products 1..N in ascending sku byte order, with codes 'SKU' + six-digit number.

    Numbers wider than six digits are written in full. The numbering runs in
    parallel (:func:`ledgerline.operators.dense_keys.dense_number`).
    """
    out = assign_keys(star.products.select("product_id", "sku"), "sku", "SKU", id_col="new_id")
    return conform(out, "product_id bigint, new_id bigint, code string")


def round_robin_assign(star: Star, start_date: str = "2022-01-01") -> DataFrame:
    """Assign customers to reps in turn: customer number k goes to rep number (k mod reps) + 1.

    Both are numbered 1, 2, 3 ... by ascending id, so reps get equally many
    customers whatever the ids are. Without reps there are no rows.
    """
    reps = dense_number(star.reps.select("sales_rep_id"), "sales_rep_id", "_turn")
    customers = dense_number(star.customers.select("customer_id"), "customer_id", "_number")
    turn = F.col("_number") % max(1, star.reps.count()) + 1
    out = customers.withColumn("_turn", turn).join(reps, "_turn").withColumns(
        {"start_date": F.lit(start_date).cast("date"), "end_date": F.lit(None).cast("date")}
    )
    return conform(out, "customer_id bigint, sales_rep_id bigint, start_date date, end_date date")


def quota_grid(star: Star, year: int = 2026, amount: float | Decimal = Decimal("100000.00")) -> DataFrame:
    """One quota row per rep and calendar quarter of ``year``, each of ``amount``."""
    quarters = F.broadcast(star.spark.range(1, 5).select(F.col("id").cast("int").alias("q")))
    start = F.make_date(F.lit(year), (F.col("q") - 1) * 3 + 1, F.lit(1))
    out = (
        star.reps.select("sales_rep_id")
        .crossJoin(quarters)
        .withColumn("period_start", start)
        .withColumn("period_end", F.last_day(F.add_months(F.col("period_start"), 2)))
        .withColumn("quota_amount", F.lit(Decimal(str(amount))))
    )
    return conform(
        out, "sales_rep_id bigint, period_start date, period_end date, quota_amount decimal(12,2)"
    )


def capped_lines(
    star: Star, max_customer_id: int = 40, quantity: int = 1, max_price: float | Decimal = Decimal("200.00")
) -> DataFrame:
    """Distinct lines where those of customers with id <= ``max_customer_id`` get a fixed quantity and capped price."""
    orders = star.orders.select("order_id", "customer_id")
    chosen = F.col("customer_id").isNotNull() & (F.col("customer_id") <= max_customer_id)
    out = (
        star.lines.join(orders, "order_id", "left")
        .withColumns(
            {
                "quantity": F.when(chosen, F.lit(quantity)).otherwise(F.col("quantity")),
                "unit_price": F.when(
                    chosen, F.least(F.col("unit_price"), F.lit(Decimal(str(max_price))))
                ).otherwise(F.col("unit_price")),
            }
        )
    )
    return conform(with_line_amounts(out), LINE_AMOUNTS)


def cap_customer_lines(star: Star, target: str, **params) -> DataFrame:
    """Write the capped lines as a new version of the lines table under ``target``; return it."""
    path = storage.write_new_version(capped_lines(star, **params), target)
    return conform(star.spark.read.parquet(path), LINE_AMOUNTS)


def full_returns(star: Star, lag_days: int = 7, reason: str = "Recall") -> DataFrame:
    """A full-quantity return for every sold line of an inactive product, credited at the line's net.

    Lines need quantity > 0, an existing order and an existing product whose
    is_active is false (NULL is not false). The return is dated ``lag_days``
    after the order; the amount is the net rounded half up to cents.
    """
    inactive = star.products.filter(~F.col("is_active")).select("product_id")
    orders = star.orders.select("order_id", "order_date")
    net = F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))
    out = (
        star.lines.filter(F.col("quantity") > 0)
        .join(orders, "order_id")
        .join(inactive, "product_id", "left_semi")
        .select(
            "line_item_id",
            F.date_add(F.col("order_date"), lag_days).alias("return_date"),
            "quantity",
            F.round(net, 2).alias("return_amount"),
            F.lit(reason).alias("reason"),
        )
    )
    return conform(
        out,
        "line_item_id bigint, return_date date, quantity int, return_amount decimal(12,2), reason string",
    )


def derive_full_returns(star: Star, target: str, **params) -> DataFrame:
    """Append recall returns to the returns table as a new version under ``target/fact_returns``.

    The derived rows are written first (``target/derived``); the new returns
    version is the existing distinct returns plus those rows, numbered after
    the largest existing return id. Returns the derived rows as written.
    """
    spark = star.spark
    derived_path = f"{target}/derived"
    full_returns(star, **params).write.mode("overwrite").parquet(derived_path)
    derived = spark.read.parquet(derived_path)
    first_id = F.broadcast(
        star.returns.agg(F.coalesce(F.max("return_id"), F.lit(0)).alias("_max_id")).crossJoin(
            derived.agg(F.min("line_item_id").alias("_min_line"))
        )
    )
    appended = derived.crossJoin(first_id).select(
        (F.col("_max_id") + 1 + F.col("line_item_id") - F.col("_min_line")).alias("return_id"),
        "line_item_id",
        "return_date",
        F.col("return_date").alias("return_date_id"),
        "quantity",
        "return_amount",
        "reason",
    )
    storage.write_new_version(star.returns.unionByName(appended), f"{target}/fact_returns")
    return conform(
        derived,
        "line_item_id bigint, return_date date, quantity int, return_amount decimal(12,2), reason string",
    )


def merge_order_lines(target: str, batch: DataFrame, width: int = WIDTH) -> DataFrame:
    """Merge a batch of raw order lines into the curated lines at ``target`` by line id; return the merged table.

    The batch is de-duplicated and given its amounts; batch lines replace
    curated lines with the same id and add new ones. Only the ranges of
    ``width`` line ids that the batch touches are rewritten, and readers see
    the merge once it is complete. Applying the same batch again leaves the
    contents unchanged.
    """
    tables = RangedTables(batch.sparkSession, target)
    incoming = conform(with_line_amounts(batch), LINE_AMOUNTS)
    tables.merge("fact_order_line_items", incoming, "line_item_id", width)
    tables.commit()
    return tables.read("fact_order_line_items", incoming.schema)


def sample_returns_per_category(
    star: Star, seed: int = 0, lag_days: int = 7, reason: str = "Category Sample"
) -> DataFrame:
    """One sample return per product category: a line picked by a seeded hash, unless already returned.

    Per category, the distinct line (of an existing order and product) with
    the smallest md5 of ``seed:line_item_id`` is picked; a picked line that
    already has a return is skipped, so a category may get none. Each sample
    returns one unit, dated ``lag_days`` after the order, credited at one
    unit's net rounded half up to cents. The pick is a plain aggregate
    (``min_by``), so a large category never gathers in one task.
    """
    rank_key = F.struct(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("line_item_id").cast("string"))), F.col("line_item_id")
    )
    picked = (
        star.lines.join(star.orders.select("order_id", "order_date"), "order_id")
        .join(star.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.min_by(F.struct("line_item_id", "order_date", "unit_price", "discount"), rank_key).alias("p"))
        .select("p.*")
    )
    out = picked.join(star.returns.select("line_item_id"), "line_item_id", "left_anti").select(
        "line_item_id",
        F.date_add(F.col("order_date"), lag_days).alias("return_date"),
        F.lit(1).alias("quantity"),
        F.round(F.col("unit_price") * (F.lit(1) - F.col("discount")), 2).alias("return_amount"),
        F.lit(reason).alias("reason"),
    )
    return conform(
        out, "line_item_id bigint, return_date date, quantity int, return_amount decimal(12,2), reason string"
    )
