"""Build small stars from Python rows; columns left out are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerline.sources.schema import SCHEMAS
from ledgerline.sources.star import Star


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(x) -> Decimal:
    return Decimal(str(x))


def make_star(spark: SparkSession, **tables: list[dict]) -> Star:
    """A Star from lists of row dicts per table; missing tables are empty, missing columns NULL."""
    frames = {}
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return Star.from_frames(spark, frames)


def basic_dims(regions=None, reps=None, customers=None, products=None, categories=None) -> dict:
    """A minimal consistent set of dimensions, overridable per table."""
    return {
        "dim_regions": regions or [
            {"region_id": 1, "country": "Austria", "region_name": "A", "territory": "North"},
            {"region_id": 2, "country": "Austria", "region_name": "B", "territory": "South"},
        ],
        "dim_categories": categories or [{"category_id": 10, "category_name": "Chairs"}],
        "dim_sales_reps": reps or [
            {"sales_rep_id": 100, "employee_code": "REP1", "full_name": "Rep One", "region_id": 1,
             "hire_date": D("2020-01-01")},
        ],
        "dim_customers": customers or [
            {"customer_id": 1, "customer_code": "C1", "customer_name": "Cust One", "region_id": 1,
             "credit_limit": M(1000), "tier": "Gold"},
        ],
        "dim_products": products or [
            {"product_id": 7, "sku": "SKU7", "product_name": "Chair", "category_id": 10,
             "unit_cost": M(5), "list_price": M(20), "is_active": True},
        ],
    }
