import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents


def test_stages_keep_one_of_each_copy_and_encode_the_rest(spark, tmp_path):
    random.seed(3)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(random.choices(words, k=200)) for _ in range(40)]
    near = texts[0].split()
    near[50] = "other"
    texts += [texts[1].upper(), " ".join(near), None, "123 !"]
    docs = documents(spark, texts, sources=[f"s{i % 3}" for i in range(len(texts))])
    docs = docs.withColumns({"score": F.col("doc_id") / 7, "lang_pred": F.lit("own"), "size": F.lit("own")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == columns
        assert kept.filter("score != doc_id / 7 or lang_pred != 'own' or size != 'own'").isEmpty()
    assert {r.doc_id for r in kept.collect()} in (set(range(40)), set(range(40)) | {41})
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} <= set(range(42))
    assert result.filter("n_tokens < 200").isEmpty()


def test_documents_without_language_labels_are_kept(spark, tmp_path):
    texts = ["one two", None, "", "123 !", "\n日本語", "é"]
    docs = documents(spark, texts, langs=[None] * len(texts))
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 4, 5}
