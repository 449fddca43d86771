"""The corpus operators as jobs over a folder of tables: ``job(spark, folder)``.

Each job applies one operator to the whole documents table and reduces its
output to ids, counts and digests, which are easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    pii,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    spelling,
    whitening,
)
from ledgerline.llm.texts import cut, documents, total

TOKENIZER = "word_bpe_49k.json"
SHARDS = 16


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text"), tokenizer_file())
    decoded = bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer_file())
    return decoded.select(
        "doc_id",
        bpe.n_tokens(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_digests(found: DataFrame, spans: str, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts of the base ``kinds``, a digest of their spans, and all spans as text."""

    def written(chosen: Column) -> Column:
        texts = F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(texts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    counts = [count(k) for k in kinds]
    digest = F.sha2(written(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, written(F.col(spans)).alias("spans"), *more)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of assignments, access keys and hex runs, and all spans."""
    found = secret_scan.scan(documents(spark, folder).select("doc_id", "text"))
    return _span_digests(found, "secrets", secret_scan.BASE_KINDS)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources weigh 3, 1, 2 in turn and share 150% of all words.

    Of documents that are not all taken alike, prose is drawn more often.
    """
    mix = mixing.Mix(weights=(3, 1, 2), share=1.5, most=2.0, preference=mixing.prose(F.col("text")))
    sizes = mix.sizes(documents(spark, folder))
    return mix.copies(sizes, mix.plan(sizes)).select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("size")).alias("taken"),
        "source",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document's three-word shingles and its component of texts within 3 bits."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=3, max_distance=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families under which each document states to be licensed, with the spans of these statements."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = licenses.scan(docs, licenses.train(docs))
    spans = F.transform("licenses", lambda s: F.concat_ws(":", s["family"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        F.array_join(F.array_distinct(F.col("licenses.family")), ",").alias("families"),
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_min("licenses.score").alias("least_score"),
        F.array_join(spans, ",").alias("spans"),
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether it passes the base limits and the learned rules."""
    stats = cut(quality_rules.text_statistics(documents(spark, folder)))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("low"))
    reason = quality_rules.rejected_by(quality_rules.learn_rules(stats.join(labels, "doc_id")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & reason.isNull()).alias("kept"),
        reason.alias("rejected_by"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the largest id of a group stays."""
    return exact_dedup.mark_duplicates(documents(spark, folder), keep="largest")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.train(docs.filter(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among 16 equal shards, and its shard if there were 17."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, [1.0] * SHARDS)
    placed = sharding.assign_shards(placed, [1.0] * (SHARDS + 1), out="grown_shard")
    return sharding.number_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of e-mail and IP addresses, cards and phones, all spans, their scores.

    Numbers that may be personal data but lack a label nearby are among the
    spans, at a lower score.
    """
    found = pii.scan(documents(spark, folder).select("doc_id", "text"), unsure=True)
    scores = F.transform("pii.score", lambda s: F.format_number(s, 1))
    return _span_digests(found, "pii", pii.BASE_KINDS, F.array_join(scores, ",").alias("scores"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of a benchmark item, and which items these are."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.passages(documents(spark, folder), benchmark, span=10)
    names = F.sort_array(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word of five letters or more that occurs at least three times in ``words``."""
    return spelling.spelling_variants(spelling.vocabulary(words, least_length=5, least_count=3))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the 32 strongest components, in 64ths, with its exact distance from the mean."""
    rows = whitening.usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    rows = rows.select("vec_id", steps.alias("vector"))
    model = whitening.fit(rows, count=32)
    n, sums = F.lit(model.n).cast("long"), F.array(*map(F.lit, model.sums)).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    explained = F.array(*map(F.lit, (model.variances / (model.total_variance or 1.0)).tolist())).cast("array<double>")
    spread = whitening.whiten(rows.withColumn("deviation", total(apart)), model)
    return spread.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
