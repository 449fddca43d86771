"""Exact de-duplication by 128-bit content hash, with the bytes compared inside groups.

Texts are equal when they are identical after lower-casing the letters A-Z.
Documents are grouped by the MD5 hash of the normalised text and by the text
itself, so two texts with one hash still form two groups. Copies collapse
before the shuffle: each task sends a text once, however often it holds it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import cut


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    body = F.coalesce(text, F.lit(""))
    # Plain ASCII texts take Spark's byte-wise path, which is much faster than translating.
    ascii_only = F.octet_length(body) == F.char_length(body)
    return F.when(ascii_only, F.lower(body)).otherwise(F.translate(body, ascii_uppercase, ascii_lowercase))


def _sha256(text: Column) -> Column:
    # Never null, which Spark cannot tell of sha2 and would check by computing it twice.
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` names which key of a group stays, "smallest" or "largest". Null
    texts count as empty. Rows that repeat both key and text are one document
    sent more than once: each counts in ``group_size`` and all get the same
    answer. A null key stays only if its whole group has none. Other columns
    are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    texts = docs.select(F.col(key).alias("id"), ascii_lower(F.col(text)).alias("text")).select(
        "id", "text", F.md5("text").alias("hash")
    )
    stays = F.min("id") if keep == "smallest" else F.max("id")
    groups = texts.groupBy("hash", "text").agg(stays.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = cut(groups.select("hash", _sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size"))
    members = texts.select("id", "hash", _sha256(F.col("text")).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    marks = cut(mark_duplicates(docs, key, text, keep).select(F.col(key).alias("_id"), "text_sha256", "kept"))
    dropped = marks.filter(~F.col("kept")).withColumnRenamed("text_sha256", "_sha").distinct()
    hashed = docs.withColumn("_text_sha", _sha256(ascii_lower(F.col(text))))
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_text_sha") == F.col("_sha"))
    left = hashed.join(dropped, same, "left_anti")
    resent = marks.filter("kept").groupBy("_id", "text_sha256").count().filter("count > 1")
    if not resent.isEmpty():
        left = left.dropDuplicates([key, "_text_sha"])
    return left.drop("_text_sha")
