from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import sharding
from ledgerline.llm.texts import uniform


@pytest.fixture(scope="module")
def placed(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(keys, [1.0] * 8)
    placed = sharding.assign_shards(placed, [1.0] * 9, out="grown")
    return sharding.assign_shards(placed, [2.0, 1.0, 1.0], out="weighted")


def test_a_new_shard_only_takes_rows_into_itself(placed):
    moved = placed.filter("shard != grown")
    assert moved.filter("grown != 8").isEmpty()
    assert moved.count() == pytest.approx(20_000 / 9, rel=0.1)


def test_rows_follow_the_weights(placed):
    counts = Counter(r.weighted for r in placed.collect())
    assert counts[0] == pytest.approx(10_000, rel=0.05)
    assert counts[1] == pytest.approx(5_000, rel=0.08)


def test_slots_are_gapless_per_shard(placed):
    keys = placed.select("doc_id", "shard").union(placed.limit(50).select(F.lit(None).cast("long"), "shard"))
    rows = sharding.number_slots(keys).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_are_written_to_their_folders(spark, tmp_path, placed):
    docs = placed.select("doc_id").limit(100)
    sharding.write_shards(docs, str(tmp_path / "out"), [1.0, 1.0])
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 100
    assert sharding.assign_shards(back, [1.0, 1.0], out="again").filter("shard != again").isEmpty()
    assert sharding.number_slots(sharding.assign_shards(docs.limit(0), [1.0, 1.0])).count() == 0


def test_every_hash_gives_a_number_between_0_and_1(spark):
    ends = [0, 1, (1 << 53) - 1, (1 << 63) - 1, -1, -(1 << 63)]
    rows = spark.createDataFrame([(n,) for n in ends], "n long").select(uniform(F.col("n")).alias("u")).collect()
    assert all(0 < r.u < 1 for r in rows)
