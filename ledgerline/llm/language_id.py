"""Language identification with string kernels.

Two texts are similar when they have the same character n-grams: for each
length n, the kernel counts the n-grams present in both, divided by the
geometric mean of their numbers, and the lengths are blended by their mean.
A few landmark texts stand for all others (Nystroem's method): a text is
described by its kernel values with the landmarks. One ridge regression per
language on that description, one language versus the rest, gives the scores.

Presence vectors are hashed to a fixed width, so a batch of texts is scored as
presence x landmarks x weights. The two right-hand matrices do not depend on
the texts and are multiplied once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import prepare_workers

#: n-gram lengths in bytes of lower-cased UTF-8 text, and hashed n-grams per length (a power of two).
LENGTHS = (2, 3, 4)
WIDTH = 1 << 13
LANDMARKS = 256
RIDGE = 0.01
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def ngram_presence(text: str | None) -> np.ndarray:
    """For each hashed n-gram, 1 / sqrt(number present of that length) if the text has it, else 0."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
    out = np.zeros((len(LENGTHS), WIDTH), np.float32)
    for row, n in zip(out, LENGTHS):
        code = np.zeros(max(0, len(data) - n + 1), np.uint32)
        for i in range(n):
            code = code * np.uint32(0x9E3779B1) + data[i : i + len(code)] + np.uint32(1)
        row[(code ^ (code >> np.uint32(15))) & np.uint32(WIDTH - 1)] = 1
        row /= np.sqrt(max(1.0, row.sum()))
    return out.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each hashed n-gram, and a constant, for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    constants: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for texts without a letter."""
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for at in range(0, len(known), 256):
            batch = known[at : at + 256]
            values = np.stack([ngram_presence(texts[i]) for i in batch]) @ self.weights + self.constants
            for i, best, value in zip(batch, values.argmax(axis=1), values.max(axis=1)):
                names[i], scores[i] = self.languages[best], float(np.clip(value, 0.0, 1.0))
        return names, scores


def _unpacked(bits: np.ndarray) -> np.ndarray:
    """Presence vectors from packed bits, scaled as in :func:`ngram_presence`."""
    blocks = np.unpackbits(bits, axis=1).reshape(len(bits), len(LENGTHS), WIDTH).astype(np.float32)
    blocks /= np.sqrt(np.maximum(1.0, blocks.sum(axis=2, keepdims=True)))
    return blocks.reshape(len(bits), -1)


def fit(bits: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression on packed presence vectors; the first rows of each language become landmarks."""
    names = sorted(set(languages))
    wanted = -(-landmarks // len(names))
    chosen = [i for n in names for i in [j for j, x in enumerate(languages) if x == n][:wanted]]
    marks = _unpacked(bits[chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T / len(LENGTHS)).astype(np.float64))
    good = values > values.max() * 1e-6
    to_landmarks = (marks.T @ (vectors[:, good] / np.sqrt(values[good]) / len(LENGTHS))).astype(np.float32)
    described = np.vstack([_unpacked(bits[i : i + 256]) @ to_landmarks for i in range(0, len(bits), 256)])
    described = np.hstack([described, np.ones((len(described), 1))]).astype(np.float64)
    truth = np.array([[x == n for n in names] for x in languages], np.float64)
    # Languages count alike, whatever their share of the sample.
    weight = (len(truth) / len(names) / truth.sum(axis=0))[truth.argmax(axis=1)][:, None]
    gram = described.T @ (weight * described) + ridge * len(described) * np.eye(described.shape[1])
    solved = np.linalg.solve(gram, described.T @ (weight * truth))
    weights = to_landmarks @ solved[:-1].astype(np.float32)
    return LanguageModel(tuple(names), weights, solved[-1].astype(np.float32))


def train(
    docs: DataFrame, per_language: int = 1000, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> LanguageModel | None:
    """Learn from about ``per_language`` labelled texts of each language; None without labelled texts.

    The sample is drawn by a hash of the key, so reruns agree. Texts are
    turned into presence vectors on the executors. Rows with a null text or
    language, or without letters, are left out.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.filter(F.col(lang).isNotNull()).select(
        F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for n, c in counts.items() for x in (n, min(1.0, per_language / c))])
    drawn = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")]

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[bool(t and _LETTER.search(t)) for t in batch["text"]]]
            bits = [np.packbits(ngram_presence(t) > 0).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang": batch["lang"], "bits": bits})

    sample = labelled.filter(drawn).mapInPandas(vectors, "id long, lang string, bits binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["id", "bits"], kind="stable")
    bits = np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1)
    return fit(bits, sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` from each whole text alone; without a model all are ``und``.

    Null texts and texts without a letter are ``und`` with score 0. Repeated
    rows, null keys and other columns pass through.
    """
    prepare_workers(docs.sparkSession)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.withColumn("_language", predicted(F.col(text)))
    return found.withColumns({name: F.col("_language")[name] for name in ("lang_pred", "score")}).drop("_language")


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: every ``folds``-th by CRC-32 of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))
