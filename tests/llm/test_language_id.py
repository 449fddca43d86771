import random

from pyspark.sql import functions as F

from ledgerline.llm import language_id
from tests.llm.corpora import documents

#: Syllables of three made-up languages.
LANGUAGES = {"aa": ["the", "ing", "ers", "on"], "bb": ["sch", "ung", "ein", "on"], "cc": ["eau", "ère", "ion", "on"]}


def corpus(spark, n):
    random.seed(7)
    langs = random.choices(list(LANGUAGES), weights=[8, 1, 1], k=n)
    texts = [" ".join("".join(random.choices(LANGUAGES[x], k=random.randint(1, 3))) for _ in range(30)) for x in langs]
    return documents(spark, texts, langs=langs).withColumn("held_out", language_id.held_out(F.col("doc_id")))


def test_held_out_texts_are_recognised(spark):
    docs = corpus(spark, 600)
    model = language_id.train(docs.filter("not held_out"), per_language=100)
    rows = language_id.identify(docs.filter("held_out"), model).collect()
    assert len(rows) > 60
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_unknown(spark):
    docs = documents(spark, [None, "", "12 ½ !?", "Ⅷ", "the"])
    model = language_id.train(corpus(spark, 100))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4
    assert found[4][0] in LANGUAGES


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["text"], langs=[None])
    assert language_id.train(docs) is None
    assert language_id.identify(docs, None).first().lang_pred == "und"
    assert language_id.train(docs.limit(0)) is None
