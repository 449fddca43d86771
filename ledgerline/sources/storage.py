"""Where jobs write, and how written tables are replaced and versioned.

Jobs write below the folder the session names in ``spark.checkpoint.dir``,
the shared location a cluster provides for intermediate data; a job never
writes to a machine-local temporary folder.

Tables are Parquet folders. Replacing a table overwrites the folder whole.
A *versioned* table is a folder of ``v<N>`` sub-folders: a new version is
written beside the old ones and becomes current only once its write has
committed (Spark's ``_SUCCESS`` marker), so readers never see a half-written
version and the input of a job is never overwritten by its own output.

An *edition* is a set of tables that readers see change together. Two
folders take turns: a run writes the one that nobody reads and then publishes
it with an empty marker file, so a run that fails leaves the last edition as
it was. Readers have until the run after next to finish. One writer at a time.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the tables at ``source``.

    Reruns over the same source reuse the folder, so they replace their
    previous output.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/ledgerline/{job}/{tag}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def file_state(spark: SparkSession, path: str) -> str:
    """Changes when a single file is replaced; empty for a folder, which gains files instead."""
    fs, hpath = _hadoop_fs(spark, path)
    status = fs.getFileStatus(hpath)
    return "" if status.isDirectory() else f"@{status.getModificationTime()}-{status.getLen()}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` finished (it carries Spark's success marker)."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def replacing(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces its target whole, even where the session overwrites single partitions."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    found = []
    for name in list_dir(spark, root):
        m = re.fullmatch(r"v(\d+)", name)
        if m and committed(spark, f"{root}/{name}"):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return f"{root}/v{vs[-1]}" if vs else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current (latest committed) version of a versioned table."""
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def write_new_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path.

    Version numbers continue after the highest one present, committed or
    not, so an interrupted write is never reused or overwritten.
    """
    spark = df.sparkSession
    taken = [int(m.group(1)) for n in list_dir(spark, root) if (m := re.fullmatch(r"v(\d+)", n))]
    path = f"{root}/v{(max(taken) if taken else 0) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _last_edition(spark: SparkSession, root: str) -> int:
    numbers = [int(m.group(1)) for n in list_dir(spark, root) if (m := re.fullmatch(r"published-(\d+)", n))]
    return max(numbers, default=0)


def _edition_path(root: str, number: int) -> str:
    return f"{root}/{'odd' if number % 2 else 'even'}"


def next_edition(spark: SparkSession, root: str) -> str:
    """The folder in which to write the next edition of the tables at ``root``."""
    return _edition_path(root, _last_edition(spark, root) + 1)


def publish_edition(spark: SparkSession, root: str) -> None:
    """Make what was written to :func:`next_edition` the edition that readers get."""
    fs, marker = _hadoop_fs(spark, f"{root}/published-{_last_edition(spark, root) + 1}")
    fs.create(marker).close()


def published(spark: SparkSession, root: str) -> str | None:
    """The folder of the last published edition, if there is one."""
    number = _last_edition(spark, root)
    return _edition_path(root, number) if number else None
