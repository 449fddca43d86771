"""Continuously maintained revenue and returns aggregates over the fact streams.

The line and return tables are read as file streams: any new Parquet file
that lands in the table's folder is picked up in the next micro-batch, in
whatever order and batch size it arrives.

* Re-sent rows are dropped by key (``line_item_id``, ``return_id``) with a
  streaming de-duplication whose state lives in the checkpoint, so a copy
  arriving any number of batches later is still recognised. No watermark
  bounds that state, because copies may arrive arbitrarily late; on a cluster
  use the RocksDB state store so the state spills to local disk and is
  snapshotted to the checkpoint folder.
* Each micro-batch writes the sums of its new rows to a folder of its own, so
  a batch costs what it brings, a replayed batch replaces the same folder, and
  a restart resumes from the checkpoint without loss or double counting.
* After each run the result table is written anew from those sums. Lines are summed per order and meet the
  orders only then, so a line that arrives before its order counts as soon as
  the order is there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerline.functions.conform import conform
from ledgerline.functions.measures import month_start, net
from ledgerline.sources import storage
from ledgerline.sources.schema import SCHEMAS
from ledgerline.sources.star import Star, table_path

DAILY_REVENUE = "order_date date, country string, net_revenue decimal(38,4), line_count bigint"
RETURNS_BY_MONTH = (
    "month date, reason string, return_count bigint, units_returned bigint, return_value decimal(38,2)"
)


def table_stream(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``table`` below ``root`` as a stream with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as
    a single file is streamed from its parent folder filtered to that file.
    """
    path = table_path(root, table)
    reader: DataStreamReader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def order_sums(lines: DataFrame) -> DataFrame:
    """Net and number of lines per order."""
    return lines.groupBy("order_id").agg(F.sum(net()).alias("net_revenue"), F.count(F.lit(1)).alias("line_count"))


def daily_revenue(sums: DataFrame, star: Star) -> DataFrame:
    """Net and line count per order day and customer country, from sums per order.

    An order counts when it, its customer and the region exist.
    """
    return (
        sums.groupBy("order_id")
        .agg(F.sum("net_revenue").alias("net_revenue"), F.sum("line_count").alias("line_count"))
        .join(star.orders.select("order_id", "order_date", "customer_id"), "order_id")
        .join(star.customers.select("customer_id", "region_id"), "customer_id")
        .join(F.broadcast(star.regions.select("region_id", "country")), "region_id")
        .groupBy("order_date", "country")
        .agg(F.sum("net_revenue").alias("net_revenue"), F.sum("line_count").alias("line_count"))
    )


def month_sums(returns: DataFrame) -> DataFrame:
    """Returns, units and value (NULL amount as 0) per return month and reason."""
    return returns.groupBy(month_start("return_date").alias("month"), "reason").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("quantity").alias("units_returned"),
        F.sum(F.coalesce(F.col("return_amount"), F.lit(0))).alias("return_value"),
    )


def stream_sums(rows: DataFrame, key: str, sums: Callable[[DataFrame], DataFrame], target: str) -> DataFrame:
    """Stream everything available now; return the sums of all batches so far, one row per group and batch.

    The first arrival of each ``key`` counts, however late a copy comes.
    """

    def write(batch: DataFrame, number: int) -> None:
        storage.replacing(sums(batch)).parquet(f"{target}/sums/batch={number}")

    query = (
        rows.dropDuplicates([key])
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{target}/progress")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = rows.sparkSession
    schema = sums(spark.createDataFrame([], rows.schema)).schema
    if not storage.exists(spark, f"{target}/sums"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/sums")


def written_result(result: DataFrame, target: str) -> DataFrame:
    """``result`` as the new result table of the stream at ``target``; readers see the old one until it is complete."""
    spark, root = result.sparkSession, f"{target}/result"
    folder = storage.next_edition(spark, root)
    storage.replacing(result).parquet(folder)
    storage.publish_edition(spark, root)
    return stream_result(spark, target)


def stream_result(spark: SparkSession, target: str) -> DataFrame:
    """The result table of the stream at ``target``, as of its last run."""
    folder = storage.published(spark, f"{target}/result")
    if folder is None:
        raise FileNotFoundError(f"no stream has finished a run at {target}")
    return spark.read.parquet(folder)


def streaming_daily_revenue(
    star: Star, root: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lines table below ``root`` into a table of net revenue per order day and country."""
    lines = table_stream(star.spark, root, "fact_order_line_items", max_files_per_trigger)
    result = daily_revenue(stream_sums(lines, "line_item_id", order_sums, target), star)
    return written_result(conform(result, DAILY_REVENUE), target)


def streaming_returns_by_month(
    star: Star, root: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the returns table below ``root`` into a table of returns per month and reason."""
    returns = table_stream(star.spark, root, "fact_returns", max_files_per_trigger)
    sums = stream_sums(returns, "return_id", month_sums, target)
    totals = [F.sum(c).alias(c) for c in ("return_count", "units_returned", "return_value")]
    return written_result(conform(sums.groupBy("month", "reason").agg(*totals), RETURNS_BY_MONTH), target)
