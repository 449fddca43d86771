"""The daily calendar dimension (dim_date), built in Spark from a date span.

Columns: date_id, year, quarter, month, month_name, week_number,
day_of_week, day_name, is_business_day.

* day_of_week counts from Sunday = 1 to Saturday = 7.
* week_number counts weeks that start on Sunday, with 1 January always in
  week 1: ``(day_of_year + weekday of 1 January - 2) div 7 + 1``.
* is_business_day is Monday to Friday; holidays are not modelled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform

CALENDAR = (
    "date_id date, year int, quarter int, month int, month_name string, week_number int, "
    "day_of_week int, day_name string, is_business_day boolean"
)


def calendar_columns(day: Column) -> list[Column]:
    jan1 = F.trunc(day, "year")
    return [
        day.alias("date_id"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        (F.floor((F.dayofyear(day) + F.dayofweek(jan1) - 2) / 7) + 1).alias("week_number"),
        F.dayofweek(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.dayofweek(day).between(2, 6).alias("is_business_day"),
    ]


def calendar_from_bounds(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """One row per day from ``start`` to ``end`` of each bounds row (normally one row).

    The bounds may come from an aggregate over the data, so the span is
    found and expanded without a round trip to the Spark driver.
    """
    days = bounds.select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("day"))
    return conform(days.select(*calendar_columns(F.col("day"))), CALENDAR)


def build_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    bounds = spark.range(1).select(
        F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end")
    )
    return calendar_from_bounds(bounds)
