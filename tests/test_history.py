import datetime as dt

import pytest

from ledgerline.operators.interval_join import join_on_interval
from ledgerline.plans.history import load_extract
from tests.fixtures import D

VALUES = "customer_id long, customer_name string, tier string"
TRACKED = ("customer_name", "tier")


@pytest.fixture
def load(spark, tmp_path):
    def run(day, *rows, root="history"):
        extract = spark.createDataFrame(list(rows), VALUES)
        history = load_extract(str(tmp_path / root), extract, day, tracked=TRACKED)
        return sorted(map(tuple, history.collect()), key=str)

    return run


def test_periods_follow_changes_gaps_and_returns(load):
    load("2024-01-01", (1, "A", "Gold"), (2, "B", None), (3, "C", "Gold"))
    load("2024-02-01", (1, "A", "Silver"), (2, "B", None))
    rows = load("2024-03-01", (1, "A", "Gold"), (2, "B", None), (3, "C", "Gold"), (4, "D", None))
    assert rows == [
        (1, "A", "Gold", D("2024-01-01"), D("2024-01-31")),
        (1, "A", "Gold", D("2024-03-01"), None),
        (1, "A", "Silver", D("2024-02-01"), D("2024-02-29")),
        (2, "B", None, D("2024-01-01"), None),
        (3, "C", "Gold", D("2024-01-01"), D("2024-01-31")),
        (3, "C", "Gold", D("2024-03-01"), None),
        (4, "D", None, D("2024-03-01"), None),
    ]


def test_latest_day_can_be_loaded_again_and_corrected(load):
    first, wrong, right = [(1, "A", "Gold"), (2, "B", "Gold")], [(1, "A", "Bronze"), (3, "X", None)], [(1, "A", "Gold")]
    for root in ("corrected", "clean"):
        load("2024-01-01", *first, root=root)
    once = load("2024-02-01", *wrong, root="corrected")
    assert load("2024-02-01", *wrong, root="corrected") == once
    assert load("2024-02-01", *right, root="corrected") == load("2024-02-01", *right, root="clean")
    with pytest.raises(ValueError, match="2024-02-01"):
        load("2024-01-15", *first, root="clean")


def test_odd_rows_and_empty_extracts(load):
    assert load("2024-01-01") == []
    # Made-up faults: a row without a key, a repeated row, and one key with two values.
    rows = [(None, "N", None), (1, "A", None), (1, "A", None), (2, "B", "Gold"), (2, "B", "Silver")]
    kept = [(1, "A", None, D("2024-02-01"), None), (2, "B", "Silver", D("2024-02-01"), None)]
    assert load("2024-02-01", *rows) == kept
    ended = [(*row[:4], D("2024-02-29")) for row in kept]
    assert load("2024-03-01") == ended


def test_history_equals_a_replay_of_random_extracts(spark, load):
    import random

    random.seed(5)
    days = [D("2024-01-31") + dt.timedelta(days=10 * n) for n in range(5)]
    extracts = [{k: random.choice(["Gold", "Silver", None]) for k in range(30) if random.random() < 0.8} for _ in days]
    for day, extract in zip(days, extracts):
        rows = load(day, *[(k, "N", tier) for k, tier in extract.items()])
    held = spark.createDataFrame(rows, f"{VALUES}, valid_from date, valid_to date")
    points = spark.createDataFrame([(k, day) for day in days for k in range(30)], "customer_id long, day date")
    found = join_on_interval(points, held, "customer_id", "day", "valid_from", "valid_to", open_end=True)
    got = sorted(((r.day, r.customer_id, r.tier) for r in found.collect()), key=str)
    assert got == sorted(((day, k, tier) for day, e in zip(days, extracts) for k, tier in e.items()), key=str)
