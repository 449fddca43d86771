"""Shard records by weighted rendezvous hashing of their stable keys.

Each shard scores each key from a hash of both; the key goes to the shard
with the best score, in proportion to the shards' weights. A new shard only
takes the keys it now wins, so all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import uniform
from ledgerline.operators.dense_keys import dense_number


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """Index of the shard that wins ``key``; a null key is a key of its own."""
    scores = []
    for shard, weight in enumerate(weights):
        u = uniform(F.xxhash64(key, F.lit(shard)))
        scores.append(F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"] if len(scores) > 1 else F.lit(0)


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add ``out``: the shard of each row. No rows move; equal keys share a shard."""
    return docs.withColumn(out, rendezvous(F.col(key), weights))


def number_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id", out: str = "slot") -> DataFrame:
    """Add ``out``: 0, 1, 2 ... within each shard in key order (repeated keys in any order).

    Rows are range-partitioned by shard and key and numbered in parallel, so a
    shard may be larger than any task.
    """
    numbered = dense_number(rows.withColumn("_order", F.struct(shard, key)), "_order", "_number")
    first = numbered.groupBy(F.col(shard).alias("_shard")).agg(F.min("_number").alias("_first"))
    return (
        numbered.join(F.broadcast(first), F.col(shard) == F.col("_shard"))
        .withColumn(out, F.col("_number") - F.col("_first"))
        .drop("_order", "_number", "_shard", "_first")
    )


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard."""
    assign_shards(docs, weights, key).write.partitionBy("shard").parquet(path)
