"""Fix a result to its declared output columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """Split ``"a bigint, b decimal(38,4)"`` into ``[("a", "bigint"), ("b", "decimal(38,4)")]``."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur.append(ch)
    parts.append("".join(cur))
    out = []
    for part in parts:
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select exactly the declared columns, in order, cast to the declared types."""
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in parse_columns(ddl)])
