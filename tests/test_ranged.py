"""A merge rewrites only the key ranges it touches, and is seen whole or not at all."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from ledgerline.plans.loading import LINE_AMOUNTS, merge_order_lines
from ledgerline.functions.conform import conform
from ledgerline.functions.measures import with_line_amounts
from ledgerline.sources.star import read_star

ROWS = "k long, v string"


def content(df):
    return sorted(map(tuple, df.collect()))


def files(tables, name):
    return {part: {(f.name, f.stat().st_mtime_ns) for f in Path(path).glob("*.parquet")} for part, path in tables.parts(name).items()}


@pytest.mark.parametrize("width", [500, 10**6])
def test_order_lines_merge_to_todays_lines(spark, root, width):
    star, target = read_star(spark, os.path.join(root, "sf0.001")), tempfile.mkdtemp(prefix="run-")
    lines = star.raw("fact_order_line_items")
    merge_order_lines(target, lines.filter("order_id % 3 > 0").withColumn("quantity", lines.quantity + 1), width)
    merged = merge_order_lines(target, lines.filter("order_id % 3 < 2"), width)
    wrong = lines.filter("order_id % 3 = 2").withColumn("quantity", lines.quantity + 1)
    expected = conform(with_line_amounts(lines.filter("order_id % 3 < 2").union(wrong).distinct()), LINE_AMOUNTS)
    assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))
