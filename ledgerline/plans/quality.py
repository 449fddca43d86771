"""Data-quality audits of the raw star tables, and quarantine of the rows that break them.

Parquet enforces no keys or constraints, so the schema's rules run as audit
jobs. Every check returns ``table_name, rule, violations`` with one row per
rule, zero counts included. Each rule is a one-row aggregate; the report is
their union, so one Spark job computes the whole report.

Rule names: ``unique:<cols>``, ``fk:<column>``, ``not_null:<column>``,
``domain:<column>`` and ``length:<column>``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.sources import storage
from ledgerline.sources.schema import SCHEMAS, TABLES
from ledgerline.sources.star import Star

REPORT = "table_name string, rule string, violations bigint"

# Calendar span that date references are checked against.
CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

# Keys: the first column of every table, plus the natural keys.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    *[(t, (SCHEMAS[t].fields[0].name,)) for t in TABLES],
    ("dim_regions", ("country", "region_name", "territory")),
    ("dim_sales_reps", ("employee_code",)),
    ("dim_customers", ("customer_code",)),
    ("dim_products", ("sku",)),
]

# References: (child table, child column, parent table, parent column);
# a parent of None means the calendar.
FOREIGN_KEYS: list[tuple[str, str, str | None, str | None]] = [
    ("dim_sales_reps", "region_id", "dim_regions", "region_id"),
    ("dim_customers", "region_id", "dim_regions", "region_id"),
    ("dim_categories", "parent_category_id", "dim_categories", "category_id"),
    ("dim_products", "category_id", "dim_categories", "category_id"),
    ("fact_sales_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_sales_orders", "sales_rep_id", "dim_sales_reps", "sales_rep_id"),
    ("fact_sales_orders", "order_date_id", None, None),
    ("fact_order_line_items", "order_id", "fact_sales_orders", "order_id"),
    ("fact_order_line_items", "product_id", "dim_products", "product_id"),
    ("fact_returns", "line_item_id", "fact_order_line_items", "line_item_id"),
    ("fact_returns", "return_date_id", None, None),
    ("fact_quotas", "sales_rep_id", "dim_sales_reps", "sales_rep_id"),
    ("fact_quotas", "period_start_id", None, None),
    ("fact_quotas", "period_end_id", None, None),
    ("rep_customer_assignments", "sales_rep_id", "dim_sales_reps", "sales_rep_id"),
    ("rep_customer_assignments", "customer_id", "dim_customers", "customer_id"),
    ("product_promotions", "product_id", "dim_products", "product_id"),
    ("product_promotions", "start_date_id", None, None),
    ("product_promotions", "end_date_id", None, None),
]

# Columns that may be NULL; every other column is required.
OPTIONAL_EVERYWHERE = frozenset({
    "created_at", "parent_category_id", "is_active", "shipping_date", "status", "order_total",
    "discount", "return_amount", "reason", "period_start_id", "period_end_id",
    "start_date_id", "end_date_id",
})
OPTIONAL_IN_TABLE = {("rep_customer_assignments", "end_date")}


def required_columns(table: str) -> list[str]:
    return [
        f.name for f in SCHEMAS[table].fields
        if f.name not in OPTIONAL_EVERYWHERE and (table, f.name) not in OPTIONAL_IN_TABLE
    ]


@dataclass(frozen=True)
class Rule:
    """A row-level rule: ``ok`` is TRUE or NULL for rows that pass."""

    table: str
    name: str
    ok: Column


def _between(col: str, lo, hi) -> Column:
    return (F.col(col) >= lo) & (F.col(col) <= hi)


def _length(col: str, limit: int) -> Column:
    return F.char_length(F.col(col)) <= limit


def domain_rules() -> list[Rule]:
    """Value rules and text length limits; NULL passes every rule."""
    values = [
        Rule("dim_customers", "domain:credit_limit", F.col("credit_limit") >= 0),
        Rule("dim_customers", "domain:tier", F.col("tier").isin("Gold", "Silver", "Bronze")),
        Rule("dim_products", "domain:unit_cost", F.col("unit_cost") > 0),
        Rule("dim_products", "domain:list_price", F.col("list_price") > 0),
        Rule("fact_order_line_items", "domain:quantity", F.col("quantity") > 0),
        Rule("fact_order_line_items", "domain:unit_price", F.col("unit_price") > 0),
        Rule("fact_order_line_items", "domain:discount", _between("discount", 0, 1)),
        Rule("fact_returns", "domain:quantity", F.col("quantity") > 0),
        Rule("product_promotions", "domain:discount_rate", _between("discount_rate", 0, 1)),
    ]
    # Text length limits in characters (code points), blanks counted.
    limits = [
        ("dim_regions", "country", 50), ("dim_regions", "region_name", 50),
        ("dim_regions", "territory", 50),
        ("dim_sales_reps", "employee_code", 20), ("dim_sales_reps", "full_name", 100),
        ("dim_customers", "customer_code", 20), ("dim_customers", "customer_name", 100),
        ("dim_customers", "tier", 10),
        ("dim_categories", "category_name", 100),
        ("dim_products", "product_name", 100), ("dim_products", "sku", 50),
        ("product_promotions", "promotion_name", 100),
        ("fact_returns", "reason", 100),
        ("fact_sales_orders", "status", 50),
    ]
    return values + [Rule(t, f"length:{c}", _length(c, n)) for t, c, n in limits]


def _distinct(star: Star, table: str) -> DataFrame:
    """A table's distinct rows (only lines and returns can repeat)."""
    if table == "fact_order_line_items":
        return star.lines
    if table == "fact_returns":
        return star.returns
    return star.raw(table)


def _report_row(table: str, rule: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(count.alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return conform(reduce(DataFrame.unionByName, parts), REPORT)


def check_unique(star: Star) -> DataFrame:
    """Per key: the number of distinct key values on more than one row (NULL keys ignored)."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        keyed = (
            star.raw(table)
            .filter(reduce(Column.__and__, [F.col(c).isNotNull() for c in cols]))
            .groupBy(*cols)
            .count()
        )
        parts.append(_report_row(table, "unique:" + ",".join(cols), F.count_if(F.col("count") > 1), keyed))
    return _union(parts)


def _calendar_ok(col: str, start: dt.date, end: dt.date) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def check_foreign_keys(
    star: Star, calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END
) -> DataFrame:
    """Per reference: distinct child rows whose non-NULL value matches no parent key.

    Parent keys are de-duplicated before the anti join; calendar references
    are a range test against the calendar span.
    """
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        rows = _distinct(star, child).filter(F.col(col).isNotNull())
        if parent is None:
            orphans = rows.filter(~_calendar_ok(col, calendar_start, calendar_end))
        else:
            keys = star.raw(parent).select(F.col(pcol).alias("_parent_key")).distinct()
            orphans = rows.join(keys, rows[col] == keys["_parent_key"], "left_anti")
        parts.append(_report_row(child, f"fk:{col}", F.count(F.lit(1)), orphans))
    return _union(parts)


def check_not_null(star: Star) -> DataFrame:
    """Per required column: distinct rows holding NULL there. One pass per table."""
    parts = []
    for table in TABLES:
        cols = required_columns(table)
        counts = _distinct(star, table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.unpivot([], cols, "column", "violations").select(
                F.lit(table).alias("table_name"),
                F.concat(F.lit("not_null:"), F.col("column")).alias("rule"),
                "violations",
            )
        )
    return _union(parts)


def check_domains(star: Star) -> DataFrame:
    """Per value rule and length limit: distinct rows breaking it. One pass per table."""
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for rule in domain_rules():
        by_table.setdefault(rule.table, []).append(rule)
    for table, rules in by_table.items():
        names = [f"r{i}" for i in range(len(rules))]
        counts = _distinct(star, table).agg(
            *[F.count_if(~r.ok).alias(n) for r, n in zip(rules, names)]
        )
        labels = F.create_map(*[x for r, n in zip(rules, names) for x in (F.lit(n), F.lit(r.name))])
        parts.append(
            counts.unpivot([], names, "slot", "violations").select(
                F.lit(table).alias("table_name"), labels[F.col("slot")].alias("rule"), "violations"
            )
        )
    return _union(parts)


def _row_rule_counts(star: Star) -> DataFrame:
    """Required-column and value-rule counts with one aggregate pass per table."""
    by_table: dict[str, list[Rule]] = {}
    for rule in domain_rules():
        by_table.setdefault(rule.table, []).append(rule)
    parts = []
    for table in TABLES:
        rules = [Rule(table, f"not_null:{c}", F.col(c).isNotNull()) for c in required_columns(table)]
        rules += by_table.get(table, [])
        names = [f"r{i}" for i in range(len(rules))]
        counts = _distinct(star, table).agg(*[F.count_if(~r.ok).alias(n) for r, n in zip(rules, names)])
        labels = F.create_map(*[x for r, n in zip(rules, names) for x in (F.lit(n), F.lit(r.name))])
        parts.append(
            counts.unpivot([], names, "slot", "violations").select(
                F.lit(table).alias("table_name"), labels[F.col("slot")].alias("rule"), "violations"
            )
        )
    return _union(parts)


def validation_report(star: Star) -> DataFrame:
    """All four checks as one report; required-column and value rules share one pass per table."""
    return _union([check_unique(star), check_foreign_keys(star), _row_rule_counts(star)])


class ValidationFailed(RuntimeError):
    """Raised in strict mode when the written report holds violations."""


def validate_star_schema(star: Star, target: str, strict: bool = False) -> DataFrame:
    """Run all checks in one job, write the report to ``target`` and return it as written.

    In strict mode the job fails after writing when any count is above zero.
    """
    validation_report(star).coalesce(1).write.mode("overwrite").parquet(target)
    report = star.spark.read.parquet(target)
    if strict:
        failing = report.filter(F.col("violations") > 0).limit(1).count()
        if failing:
            raise ValidationFailed(f"violations found; report written to {target}")
    return conform(report, REPORT)


# ------------------------------------------------------------------ quarantine

QUARANTINE_TABLES = (
    "fact_sales_orders", "fact_order_line_items", "fact_returns", "fact_quotas",
    "rep_customer_assignments", "product_promotions",
)


def _row_rules(star: Star, table: str) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """A table's distinct rows with parent-found flags, and its (rule, broken) expressions."""
    df = _distinct(star, table)
    broken: list[tuple[str, Column]] = [
        (f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)
    ]
    broken += [(r.name, F.coalesce(~r.ok, F.lit(False))) for r in domain_rules() if r.table == table]
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table:
            continue
        if parent is None:
            ok = _calendar_ok(col, CALENDAR_START, CALENDAR_END)
        else:
            flag = f"_has_{col}"
            keys = (
                star.raw(parent).select(F.col(pcol).alias(f"_key_{col}")).distinct()
                .withColumn(flag, F.lit(True))
            )
            df = df.join(keys, df[col] == keys[f"_key_{col}"], "left").drop(f"_key_{col}")
            ok = F.col(flag).isNotNull()
        broken.append((f"fk:{col}", F.col(col).isNotNull() & ~ok))
    if table == "product_promotions":
        broken.append(("interval:end_date", F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False))))
    return df, broken


def flag_rows(star: Star, table: str) -> DataFrame:
    """A table's distinct rows with ``broken_rules``: the names of the rules each row breaks."""
    df, broken = _row_rules(star, table)
    rules = F.filter(F.array(*[F.when(b, F.lit(name)) for name, b in broken]), lambda x: x.isNotNull())
    cols = [f.name for f in SCHEMAS[table].fields]
    return df.select(*cols, rules.alias("broken_rules"))


def clean_rows(star: Star, table: str) -> DataFrame:
    """A table's distinct rows that break no rule."""
    return flag_rows(star, table).filter(F.size("broken_rules") == 0).drop("broken_rules")


def quarantine_invalid_rows(star: Star, target: str) -> DataFrame:
    """Split each fact and bridge table's distinct rows into clean and quarantined rows.

    Clean rows go to ``target/clean/<table>`` with the table's own columns,
    the others to ``target/quarantined/<table>`` with ``broken_rules``; each
    distinct row lands in exactly one of the two. Returns one row per
    quarantined row and broken rule, read back from what was written.
    """
    spark = star.spark
    parts = []
    for table in QUARANTINE_TABLES:
        path = f"{target}/quarantined/{table}"
        flagged = flag_rows(star, table).persist(StorageLevel.DISK_ONLY)
        is_clean = F.size("broken_rules") == 0
        storage.replacing(flagged.filter(is_clean).drop("broken_rules")).parquet(f"{target}/clean/{table}")
        storage.replacing(flagged.filter(~is_clean)).parquet(path)
        flagged.unpersist()
        first = SCHEMAS[table].fields[0].name
        parts.append(
            spark.read.schema(flagged.schema)
            .parquet(path)
            .select(
                F.lit(table).alias("table_name"),
                F.col(first).alias("row_id"),
                F.explode("broken_rules").alias("rule"),
            )
        )
    return conform(reduce(DataFrame.unionByName, parts), "table_name string, row_id bigint, rule string")
