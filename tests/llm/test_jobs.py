"""The columns that jobs derive from their operators, on small tables made up for the tests."""

import hashlib

import numpy as np

from ledgerline.llm import jobs
from tests.llm.corpora import documents


def test_benchmark_passages(spark, tmp_path):
    passage = "One two three, four five six seven eight nine ten"
    items = [(9, passage), (10, passage + " eleven"), (2, "of no document"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, [f"so {passage.upper()} eleven!", "clean", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.find_benchmark_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    both, none = (hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b""))
    assert [tuple(r) for r in rows] == [(0, 12, 11, 2, both, True), (1, 1, 0, 0, none, False), (2, 0, 0, 0, none, False)]


def test_whitened_embeddings(spark, tmp_path):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((40, 5)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(90, None, 0), (91, [1.0, None, 1.0, 1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    apart = ((40 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in found] == [
        (i, c, 40, apart[i]) for i in range(40) for c in range(1, 6)
    ]
    variances = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    assert np.allclose([r.explained for r in found[:5]], variances / variances.sum())
    whitened = np.array([r.whitened for r in found]).reshape(40, 5)
    assert np.allclose(whitened.T @ whitened / 40, np.eye(5), atol=1e-9) and found[0].identity_error < 1e-9
