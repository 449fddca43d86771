"""Every report that has a SQL statement matches it, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerline import jobs
from ledgerline.plans.reference_sql import available, sql_for
from tests.comparison import assert_matches_sql

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, root, name, folder):
    path = os.path.join(root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_matches_sql(df, path, sql_for(name))
