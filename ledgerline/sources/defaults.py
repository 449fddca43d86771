"""Column defaults for incoming extracts that leave columns out.

When a source sends a table without some of its columns, the missing ones
take the schema's defaults: status 'Pending' for orders, discount 0 for
lines, is_active true for products, and the load time for created_at. A
column that is present keeps its values, explicit NULLs included; a missing
column without a default is NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.schema import SCHEMAS

LOAD_TIME = object()

# Defaults of the schema: (table, column) -> value; LOAD_TIME means the load timestamp.
DEFAULTS = {
    ("dim_sales_reps", "created_at"): LOAD_TIME,
    ("dim_customers", "created_at"): LOAD_TIME,
    ("dim_products", "created_at"): LOAD_TIME,
    ("dim_products", "is_active"): True,
    ("fact_sales_orders", "status"): "Pending",
    ("fact_order_line_items", "discount"): Decimal("0.00"),
}


def apply_defaults(df: DataFrame, table: str, load_ts: dt.datetime) -> DataFrame:
    """``df`` with every column of ``table``'s schema, missing ones filled with their defaults."""
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            col = F.col(field.name)
        else:
            value = DEFAULTS.get((table, field.name))
            col = F.lit(load_ts if value is LOAD_TIME else value)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(cols)
