"""Shared pieces of the text operators: word pattern, value binding, digests, checkpoints."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerline
from ledgerline.sources.storage import work_root

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Rows per Arrow batch. Texts may hold tens of thousands of words, so a batch of Spark's
#: default 10,000 rows could outgrow a Python worker.
TEXT_BATCH_ROWS = 1000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers run this package on whole texts.

    Sends the package's code to the executors, once per application, and keeps
    Arrow batches small enough for a worker's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_BATCH_ROWS:
        spark.conf.set(key, str(TEXT_BATCH_ROWS))
    package = Path(ledgerline.__file__).parent
    archive = f"{package.name}.zip"
    if any(f.endswith(archive) for f in spark.sparkContext.listFiles):
        return
    path = Path(tempfile.mkdtemp(prefix="run-")) / archive
    with zipfile.ZipFile(path, "w") as z:
        for source in package.rglob("*.py"):
            z.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(path))


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, so lost executors do not lose its rows."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Unlike a checkpoint, a written table has a known size, by which Spark
    decides whether a join may broadcast it.
    """
    path = f"{work_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside a lambda, Spark evaluates an outer expression again for every
    array element; a bound variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def uniform(number: Column) -> Column:
    """A hash as a number between 0 and 1, never one of them."""
    # The largest value would round up to 1.
    return F.least((F.pmod(number, F.lit(1 << 53)) + 0.5) / float(1 << 53), F.lit(1 - 2.0**-53))


def total(values: Column) -> Column:
    """Sum of an array of longs (0 when empty)."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
