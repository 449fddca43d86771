"""Whiten vectors with components found by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, each step multiplies X by a direction v and
the result u by the transpose of X, both where the rows are. This reduces X to
a small bidiagonal matrix whose singular value decomposition gives the
principal components. All v and all u are kept orthogonal to their
predecessors. A u is as long as the table, but always X times some short
vector w, so only the w are kept and earlier u are multiplied out again inside
the tasks.

Per step the driver gets one number for each dimension and each earlier step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import cut, prepare_workers

#: Numbers in one packed block of rows (8 MB).
BLOCK_VALUES = 1_000_000
#: A direction in which the rows are this much shorter than in the longest one counts as empty.
EMPTY = 1e-11


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with per-dimension ``sums``.

    ``components`` holds unit vectors as columns, ``variances`` their falling
    variances; ``total_variance`` is that of all dimensions, and
    ``identity_error`` how far the whitened vectors' covariance is from the
    identity matrix at most.
    """

    n: int
    sums: list[int | float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


#: What an empty table teaches.
NOTHING = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector is present, holds only finite numbers and has the table's usual length.

    The usual length is the most frequent one, the greater of equally frequent ones.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c) < float("inf")))
    complete = vectors.filter((F.size(v) > 0) & finite)
    lengths = complete.groupBy(F.size(v).alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return complete.filter(F.size(v) == F.lit(usual))


def _rows(vectors: pd.Series, mean: np.ndarray) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64) - mean


def _centred_blocks(vectors: DataFrame, vector: str, mean: np.ndarray) -> DataFrame:
    """The centred vectors as packed blocks of rows, so that each step reads them fast."""
    rows = max(1, BLOCK_VALUES // len(mean))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                yield pd.DataFrame({"block": [_rows(batch[vector][at : at + rows], mean).tobytes()]})

    return cut(vectors.select(vector).mapInPandas(pack, "block binary"))


def _summed(blocks: DataFrame, dims: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of the numbers that ``measure`` gives for each."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = measure(np.frombuffer(block).reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = blocks.mapInPandas(of_task, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect(), key=lambda r: r["at"])])


def _direction(v: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, float]:
    """``v`` made orthogonal to the columns of ``earlier`` and of unit length, and the length it had left."""
    for _ in range(2):
        v = v - earlier @ (earlier.T @ v)
    size = float(np.linalg.norm(v))
    return (v / size if size else v), size


def bidiagonalise(blocks: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions (columns) and singular values of the rows in ``blocks``, largest first.

    Takes one pass over the rows per dimension. Where a step leads nowhere new,
    as with equal variances, the next one starts from a random direction that
    is orthogonal to all before.
    """
    random = np.random.default_rng(0)
    v, _ = _direction(random.standard_normal(dims), np.zeros((dims, 0)))
    right = np.zeros((dims, 0))  # the v
    left = np.zeros((dims, 0))  # the w; u is X w
    back = np.zeros((dims, 0))  # the transpose of X times u
    alphas: list[float] = []
    betas: list[float] = [0.0]
    largest = 0.0
    while right.shape[1] < dims:
        w = v - betas[-1] * left[:, -1] if alphas else v

        def products(x: np.ndarray, w: np.ndarray = w, left: np.ndarray = left) -> np.ndarray:
            u = x @ w
            return np.concatenate([x.T @ u, (x @ left).T @ u, [u @ u]])

        sums = _summed(blocks, dims, products)
        overlap = sums[dims:-1]
        alpha = float(np.sqrt(max(0.0, sums[-1] - overlap @ overlap)))
        largest = max(largest, alpha)
        right = np.column_stack([right, v])
        if alpha <= EMPTY * largest:
            alphas.append(0.0)
            left, back = (np.column_stack([m, np.zeros(dims)]) for m in (left, back))
            if betas[-1] == 0:
                break  # a random new direction is empty, so all that are left are
            beta = 0.0
        else:
            alphas.append(alpha)
            w, turned = (w - left @ overlap) / alpha, (sums[:dims] - back @ overlap) / alpha
            left, back = np.column_stack([left, w]), np.column_stack([back, turned])
            v, beta = _direction(turned - alpha * v, right)
            largest = max(largest, beta)
        if beta <= EMPTY * largest:
            v, beta = _direction(random.standard_normal(dims), right)[0], 0.0
        betas.append(beta)
    small = np.diag(alphas) + np.diag(betas[1 : len(alphas)], 1)
    _, values, turns = np.linalg.svd(small)
    return right @ turns.T, values


def fit(vectors: DataFrame, count: int = 32, vector: str = "vector") -> Whitening:
    """Mean and up to ``count`` components of a table of :func:`usable` vectors.

    Repeated vectors count as often as they occur. Directions without variance
    are no components, so equal vectors have none. Sums are exact when the
    vectors hold integers. Other columns are not read.
    """
    prepare_workers(vectors.sparkSession)
    per_dimension = vectors.select(F.posexplode(vector).alias("at", "value")).groupBy("at")
    totals = sorted(per_dimension.agg(F.sum("value").alias("s"), F.count("value").alias("n")).collect(), key=lambda r: r["at"])
    if not totals:
        return NOTHING
    if len({r.n for r in totals}) > 1:
        raise ValueError("vectors differ in length")
    n, sums, dims = totals[0].n, [r.s for r in totals], len(totals)
    mean = np.array([s / n for s in sums])
    blocks = _centred_blocks(vectors, vector, mean)
    directions, values = bidiagonalise(blocks, dims)
    kept = int((values[:count] > EMPTY * values[0]).sum()) if values[0] > 0 else 0
    components, variances = directions[:, :kept], values[:kept] ** 2 / n
    error = 0.0
    if kept:
        scaled = components / np.sqrt(variances)

        def moments(x: np.ndarray) -> np.ndarray:
            z = x @ scaled
            return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

        found = _summed(blocks, dims, moments) / n
        covariance = found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept])
        error = float(np.abs(covariance - np.eye(kept)).max())
    return Whitening(n, sums, components, variances, float((values**2).sum() / n), error)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector", out: str = "whitened") -> DataFrame:
    """Add ``out``: each centred vector's coordinates along the components, scaled to variance 1."""
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        return pd.Series(list(_rows(rows, mean) @ scaled)) if len(rows) else pd.Series([], dtype=object)

    return vectors.withColumn(out, project(F.col(vector)))
