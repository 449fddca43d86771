"""Dated history of a table that arrives as full extracts.

Each row of the history is a period: a key, its tracked values, and the days
from which and until which they held. Periods are stored in two tables:
``open``, those that still hold, and ``closed``, with one part per load that
holds the periods this load ended. A load reads the extract and the open
periods only, so its cost does not grow with the length of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.measures import as_date
from ledgerline.sources.ranged import WHOLE, RangedTables

#: Columns of a customer whose changes are kept.
CUSTOMER_VALUES = ("customer_name", "region_id", "credit_limit", "tier")


def _period_schema(extract: DataFrame, columns: Sequence[str]) -> StructType:
    return extract.select(*columns).schema.add("valid_from", "date").add("valid_to", "date")


def load_extract(
    root: str,
    extract: DataFrame,
    day: str | dt.date,
    key: str = "customer_id",
    tracked: Sequence[str] = CUSTOMER_VALUES,
) -> DataFrame:
    """Bring the history at ``root`` up to the full extract of ``day``; return the whole history.

    A period ends the day before the first extract in which its key is missing
    or has other values; values are compared as stored, and NULL equals NULL.
    Extracts are loaded in the order of their days. Loading the latest day
    again replaces what its first load did, so the same extract changes
    nothing and a corrected one leaves no trace of the first. Rows without a
    key are left out; of several rows with one key, the one with the greatest
    values counts.
    """
    spark, day = extract.sparkSession, as_date(day)
    tables = RangedTables(spark, root)
    loaded = tables.parts("closed")
    if loaded and day.toordinal() < max(loaded):
        raise ValueError(f"{root} already holds the extract of {dt.date.fromordinal(max(loaded))}")
    schema = _period_schema(extract, [key, *tracked])

    # What was open before this day: without what an earlier load of the same day began, with what it ended.
    before = tables.read("open", schema).filter(F.col("valid_from") < F.lit(day))
    ended = tables.read("closed", schema, day.toordinal()).withColumn("valid_to", F.lit(None).cast("date"))
    before = before.unionByName(ended).select(key, F.struct(*tracked).alias("old"), F.col("valid_from").alias("since"))
    now = extract.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*tracked)).alias("new"))

    same = F.col("old").eqNullSafe(F.col("new"))
    last_day = F.lit(day - dt.timedelta(days=1))
    ends = F.struct(F.lit("closed").alias("table"), F.col("old").alias("values"), F.col("since").alias("valid_from"), last_day.alias("valid_to"))
    holds = F.struct(
        F.lit("open").alias("table"),
        F.col("new").alias("values"),
        F.when(same, F.col("since")).otherwise(F.lit(day)).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    periods = F.array(F.when(F.col("old").isNotNull() & ~same, ends), F.when(F.col("new").isNotNull(), holds))
    rows = (
        before.join(now, key, "full_outer")
        .select(key, F.explode(F.array_compact(periods)).alias("period"))
        .select(F.col("period.table").alias("_table"), key, "period.values.*", "period.valid_from", "period.valid_to")
    )
    tables.put(rows, {"open": WHOLE, "closed": day.toordinal()})
    tables.commit()
    return read_history(spark, root, schema)


def read_history(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All periods at ``root``; those that still hold have no ``valid_to``."""
    tables = RangedTables(spark, root)
    return tables.read("closed", schema).unionByName(tables.read("open", schema))
