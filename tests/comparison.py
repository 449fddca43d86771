"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re
from decimal import Decimal

import duckdb

_DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_type(t: str) -> str:
    t = str(t).upper()
    m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    return _DUCK_TYPES.get(t, t.lower())


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, Decimal)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def run_sql(folder: str, sql: str):
    con = duck_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [duck_type(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """Assert that Spark DataFrame ``df`` equals the SQL result as a multiset of rows."""
    names, types, expected = run_sql(folder, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, f"types differ: {spark_types} vs {types}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), f"row differs: {g} vs {e}"
