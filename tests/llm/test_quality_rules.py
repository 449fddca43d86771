import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm import quality_rules
from tests.llm.corpora import ODD_TEXTS, documents


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(covered),
        "n_distinct_words": len(set(words)),
        "n_short_words": sum(len(w) <= 3 for w in words),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
    }


def test_statistics_equal_plain_counts(spark):
    random.seed(6)
    tokens = ["a", "b", "c", "dé", "#", "X|", "\n", "\t", "\x0b", "\U0001f600"]
    texts = [*ODD_TEXTS, *(" ".join(random.choices(tokens, k=random.randint(0, 60))) for _ in range(120))]
    rows = quality_rules.text_statistics(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert {k: v for k, v in row.asDict().items() if k != "doc_id"} == plain_statistics(texts[row.doc_id])


def test_learned_rules_tell_held_out_rows_apart(spark):
    """Low quality here means many symbols, or long words with many capitals."""
    random.seed(8)
    texts, low = [], []
    for i in range(1200):
        kind = i % 4
        words = [random.choice(["the", "and", "house", "river", "of"]) for _ in range(random.randint(60, 90))]
        if kind == 0:
            words = [w + random.choice(["", "#", "$$"]) for w in words]
        elif kind == 1:
            words = [(w * 2).upper() for w in words]
        texts.append(" ".join(words))
        low.append(kind < 2)
    stats = quality_rules.text_statistics(documents(spark, texts)).withColumn(
        "low", F.array(*map(F.lit, low))[F.col("doc_id").cast("int")]
    ).checkpoint()
    rules = quality_rules.learn_rules(stats.filter("doc_id < 900"))
    assert 1 <= len(rules) <= 4
    tested = stats.filter("doc_id >= 900").withColumn("reason", quality_rules.rejected_by(rules)).collect()
    assert sum((r.reason is not None) == r.low for r in tested) > 0.97 * len(tested)


def test_no_low_quality_labels_means_no_rules(spark):
    stats = quality_rules.text_statistics(documents(spark, ["a b", None]))
    for low in (False, None):
        assert quality_rules.learn_rules(stats.withColumn("low", F.lit(low).cast("boolean"))) == []
    assert stats.select(quality_rules.rejected_by([]).alias("r")).filter("r is not null").isEmpty()


def test_rules_apply_to_texts_without_words(spark):
    rule = tuple(quality_rules.Condition(f, above, 0.0) for f in quality_rules.FEATURES for above in (True, False))
    stats = quality_rules.text_statistics(documents(spark, ODD_TEXTS))
    rows = stats.select("n_words", quality_rules.rejected_by([(c,) for c in rule]).alias("r")).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all((r.r is None) == (r.n_words == 0) for r in rows)


def test_every_precise_rule_is_learned(spark):
    """Ten separate bands of word length are of low quality, and each needs a rule of its own."""
    rows = [
        (100 * band + i, 100, 400 + 100 * band + i % 5, 0, 0, 50, 10, 0, band % 2 == 1)
        for band in range(20)
        for i in range(100)
    ]
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_distinct_words long, "
    stats = spark.createDataFrame(rows, columns + "n_short_words long, n_capitals long, low boolean")
    stats = stats.withColumn("n_repeat_words", F.lit(0).cast("long")).checkpoint()
    rules = quality_rules.learn_rules(stats)
    assert len(rules) > 8
    missed = stats.filter(F.col("low") != quality_rules.rejected_by(rules).isNotNull()).count()
    assert missed < 0.1 * len(rows)
