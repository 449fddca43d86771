"""Declared schemas of the eleven raw sales extracts.

Every table is read with these types; nothing is inferred from the files.
Keys are 64-bit, money is exact decimal, business dates are DATE and
``created_at`` is a timestamp without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_regions": _struct(
        ("region_id", _L), ("country", _S), ("region_name", _S), ("territory", _S)
    ),
    "dim_categories": _struct(
        ("category_id", _L), ("category_name", _S), ("parent_category_id", _L)
    ),
    "dim_sales_reps": _struct(
        ("sales_rep_id", _L), ("employee_code", _S), ("full_name", _S),
        ("region_id", _L), ("hire_date", _D), ("created_at", _TS),
    ),
    "dim_customers": _struct(
        ("customer_id", _L), ("customer_code", _S), ("customer_name", _S),
        ("region_id", _L), ("credit_limit", T.DecimalType(12, 2)), ("tier", _S),
        ("created_at", _TS),
    ),
    "dim_products": _struct(
        ("product_id", _L), ("sku", _S), ("product_name", _S), ("category_id", _L),
        ("unit_cost", T.DecimalType(10, 2)), ("list_price", T.DecimalType(10, 2)),
        ("is_active", _B), ("created_at", _TS),
    ),
    "fact_sales_orders": _struct(
        ("order_id", _L), ("customer_id", _L), ("sales_rep_id", _L),
        ("order_date", _D), ("order_date_id", _D), ("shipping_date", _D),
        ("status", _S), ("order_total", T.DecimalType(14, 2)),
    ),
    "fact_order_line_items": _struct(
        ("line_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", T.DecimalType(10, 2)), ("discount", T.DecimalType(5, 2)),
    ),
    "fact_returns": _struct(
        ("return_id", _L), ("line_item_id", _L), ("return_date", _D),
        ("return_date_id", _D), ("quantity", _I),
        ("return_amount", T.DecimalType(12, 2)), ("reason", _S),
    ),
    "fact_quotas": _struct(
        ("quota_id", _L), ("sales_rep_id", _L), ("period_start", _D),
        ("period_end", _D), ("period_start_id", _D), ("period_end_id", _D),
        ("quota_amount", T.DecimalType(12, 2)),
    ),
    "rep_customer_assignments": _struct(
        ("assignment_id", _L), ("sales_rep_id", _L), ("customer_id", _L),
        ("start_date", _D), ("end_date", _D),
    ),
    "product_promotions": _struct(
        ("promotion_id", _L), ("product_id", _L), ("promotion_name", _S),
        ("discount_rate", T.DecimalType(5, 2)), ("start_date", _D), ("end_date", _D),
        ("start_date_id", _D), ("end_date_id", _D),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables whose rows may arrive more than once as identical copies; every
# job reads them de-duplicated.
REPEATED_ROW_TABLES: frozenset[str] = frozenset({"fact_order_line_items", "fact_returns"})

# Dimensions that stay the same size however large the facts grow.
FIXED_TABLES: frozenset[str] = frozenset({"dim_regions", "dim_categories"})

PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
