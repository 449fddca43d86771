"""From raw documents to token ids: language, exact and near copies, source mix, tokens.

Each stage takes ``(spark, docs, folder)`` and works on all documents that its
predecessor kept. ``run`` writes each stage's result to the shared checkpoint
folder before the next stage reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, exact_dedup, language_id, simhash
from ledgerline.llm.jobs import tokenizer_file
from ledgerline.llm.mixing import Mix, prose
from ledgerline.llm.texts import cut, documents
from ledgerline.sources.storage import work_root


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without letters go.

    If no document has a label, all texts with letters are kept.
    """
    model = language_id.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Documents travel in one column, so that none of theirs can clash with the prediction's.
    found = language_id.identify(docs.select(F.struct("*").alias("document")), model, text="document.text")
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each component of near-equal texts."""
    found = simhash.near_duplicates(docs, shingle=3, max_distance=3)
    dropped = cut(found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 3, 1, 2 in turn; prose is drawn more often."""
    return Mix(weights=(3, 1, 2), share=1.5, most=2.0, preference=prose(F.col("text"))).apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed, and their number."""
    encoded = bpe.encode(docs, tokenizer_file())
    return encoded.select("doc_id", "lang", "source", "token_ids", bpe.n_tokens(F.col("token_ids")).alias("n_tokens"))


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    target = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
