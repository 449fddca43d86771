import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import Mix, share_out
from ledgerline.llm.texts import uniform
from tests.llm.corpora import ODD_TEXTS, documents


def mixed(docs, **options):
    mix = Mix(weights=(3, 1, 2), share=1.5, **options)
    sizes = mix.sizes(docs)
    return mix.copies(sizes, mix.plan(sizes)).collect()


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(2)
    sources = random.choices(["a", "b", "c", None], weights=[5, 3, 1, 1], k=1500)
    return documents(spark, ["w " * int(random.paretovariate(1.2) * 5) for _ in sources], sources=sources)


@pytest.mark.parametrize(
    "sizes, weights, share, targets",
    [
        ([100, 100], [1, 3], 1.0, [50, 150]),
        ([100, 10, 100], [1, 8, 1], 1.0, [95, 20, 95]),
        ([0, 10], [1, 1], 1.5, [0, 15]),
        ([10, 20], [1, 1], 3.0, [20, 40]),
        ([10, 20], [0, 1], 1.0, [0, 30]),
    ],
)
def test_shares_respect_weights_and_limits(spark, sizes, weights, share, targets):
    parts = spark.createDataFrame([(s, float(w)) for s, w in zip(sizes, weights)], "total long, weight double")
    assert sorted(r.target for r in share_out(parts, share, 2.0).collect()) == sorted(targets)


def test_each_source_comes_near_its_target(docs):
    rows = mixed(docs)
    for source in ("a", "b", "c", None):
        mine = [r for r in rows if r.source == source]
        taken = sum(r.size * r.mix_copies for r in mine)
        assert taken == pytest.approx(mine[0].mix_target, rel=0.01)
        assert sum(r.size for r in mine) == mine[0].mix_source_size
    assert max(r.mix_copies for r in rows) <= 2


def test_reruns_agree_and_seeds_differ(docs):
    copies = [{r.doc_id: r.mix_copies for r in mixed(docs.repartition(n), seed=s)} for n, s in ((3, 0), (7, 0), (3, 1))]
    assert copies[0] == copies[1] != copies[2]


def test_preferred_documents_are_drawn_more_often(docs):
    liked = docs.withColumn("liked", (docs["doc_id"] % 2) * 1.5 + 0.25)
    mix = Mix(weights=(1,), share=0.3, preference="liked")
    sizes = mix.sizes(liked)
    rows = mix.copies(sizes, mix.plan(sizes)).filter("mix_copies > 0").collect()
    assert sum(r.doc_id % 2 for r in rows) > 0.6 * len(rows)


def test_documents_are_repeated_with_their_columns(spark, docs):
    counts = {r.doc_id: r.mix_copies for r in mixed(docs)}
    rows = Mix(weights=(3, 1, 2), share=1.5).apply(docs)
    assert rows.columns == docs.columns
    assert {r.doc_id: r["count"] for r in rows.groupBy("doc_id").count().collect()} == {k: v for k, v in counts.items() if v}


def test_odd_texts_null_ids_and_empty_tables(spark):
    odd = documents(spark, ODD_TEXTS, ids=[None] * len(ODD_TEXTS))
    assert len(mixed(odd)) == len(ODD_TEXTS)
    assert mixed(odd.limit(0)) == []


def test_draws_are_the_lowest_pareto_ranks(spark, docs):
    mix = Mix(weights=(3, 1, 2), share=0.8, preference=F.col("doc_id") % 5 + 1)
    sizes = mix.sizes(docs)
    numbers = sizes.select("doc_id", uniform(F.xxhash64("doc_id", F.lit(0))).alias("u"))
    rows = mix.copies(sizes, mix.plan(sizes)).join(numbers, "doc_id").collect()
    for source in ("a", "b", "c", None):
        mine = [r for r in rows if r.source == source]
        words = sum(r.size for r in mine)
        copies = mine[0].mix_target / words
        mean = sum(r.size * (r.doc_id % 5 + 1) for r in mine) / words

        def rank(r):
            p = min(0.999, (copies - int(copies)) * (r.doc_id % 5 + 1) / mean)
            return (r.u / (1 - r.u)) / (p / (1 - p)) if p else 0

        left, expected = mine[0].mix_target - int(copies) * words, set()
        for r in sorted(mine, key=rank):
            left -= r.size
            if left < 0:
                break
            expected.add(r.doc_id)
        drawn = {r.doc_id for r in mine if r.mix_copies > int(copies)}
        swapped = {r.doc_id for r in mine if r.mix_rank in r.mix_flipped}
        assert drawn ^ expected == swapped and len(swapped) < 20


def test_many_sources_and_weights_by_name(spark):
    many = spark.range(20_000).selectExpr("id doc_id", "repeat('w ', int(id % 7) + 1) text", "string(id div 2) source")
    mix = Mix(weights=(3, 1, 2), share=1.5)
    sizes = mix.sizes(many)
    plan = mix.plan(sizes)
    assert plan.count() == 10_000
    assert plan.agg(F.sum("mix_target")).first()[0] == pytest.approx(1.5 * sizes.agg(F.sum("size")).first()[0])
    named = Mix(weights={"0": 1, None: 1}, share=0.0001).apply(many)
    assert {r.source for r in named.collect()} <= {"0"}


def test_columns_with_names_of_the_plan_pass_through(spark, docs):
    names = ["size", "liked", "mix_cut", "mix_source", "mix_copies", "document"]
    more = docs.limit(20).withColumns({name: F.lit(name) for name in names})
    rows = Mix(weights=(1,), share=2.0).apply(more)
    assert rows.columns == more.columns and rows.count() == 40
    assert rows.select(*names).distinct().collect() == [tuple(names)]
