"""Find benchmark passages in training texts by winnowing.

Words are compared with A-Z lower-cased. A passage is any ``span`` consecutive
words of a benchmark item, or all words of a shorter item. Both sides hash
their word k-grams (k is half a span) and keep the smallest hash of each
span-wide window as its fingerprint. Equal windows have equal fingerprints, so
joining on fingerprints misses no shared passage. A join hit is then extended
to the whole windows it stands for, and those that occur in the benchmark mark
their words.

Neighbouring windows mostly share their smallest hash. A text therefore yields
one row per run of such windows, about 0.3 rows a word, and only runs whose
fingerprint occurs in the benchmark are kept. Texts themselves are never
shuffled, and everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import ascii_lower
from ledgerline.llm.texts import cut, let, stored

#: Words are runs of letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10


def word_hashes(text: Column) -> Column:
    """64-bit hash of each word of a text, A-Z lower-cased; a null text has none."""
    words = F.filter(F.split(ascii_lower(text), BETWEEN_WORDS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(values: Column, apart: int, times: int, join) -> Column:
    """``join`` of each element with the ``times - 1`` ones that follow at distance ``apart``."""
    return F.transform(values, lambda v, i: join(v, *[F.get(values, i + apart * t) for t in range(1, times)]))


def fingerprint_runs(hashes: Column, span: int) -> Column:
    """Runs of windows of ``span`` words with one fingerprint.

    An array of ``span, fingerprint, start, windows``: the word at which the
    first window begins and the hash of each whole window in turn.
    """
    k = (span + 1) // 2
    shift = span - k  # the first and last k-gram of a window cover all its words

    def runs(grams: Column, count: Column) -> Column:
        least = _joined(grams, 1, shift + 1, F.least) if shift else grams
        whole = _joined(grams, shift, 2, F.xxhash64) if shift else grams

        def cut_up(least: Column, whole: Column) -> Column:
            first = F.transform(least, lambda v, i: F.when((i == 0) | (v != F.get(least, i - 1)), i))

            def run(starts: Column) -> Column:
                def one(start: Column, i: Column) -> Column:
                    end = F.coalesce(F.get(starts, i + 1), count)
                    return F.struct(
                        F.lit(span).alias("span"),
                        F.get(least, start).alias("fingerprint"),
                        start.alias("start"),
                        F.slice(whole, start + 1, end - start).alias("windows"),
                    )

                return F.transform(starts, one)

            return let(F.filter(first, lambda i: i.isNotNull()), run)

        return let(F.slice(least, 1, count), lambda a: let(whole, lambda b: cut_up(a, b)))

    count = F.greatest(F.size(hashes) - (span - 1), F.lit(0))
    grams = _joined(hashes, 1, k, F.xxhash64)
    return let(grams, lambda g: runs(g, count))


def benchmark_windows(benchmark: DataFrame, span: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """``span, fingerprint, window, item`` of every passage; shorter items are one passage of their own length."""
    words = cut(benchmark.select(F.col(item).alias("item"), word_hashes(F.col(text)).alias("words")))
    size = F.size("words")
    lengths = words.select(F.least(size, F.lit(span)).alias("n")).filter("n > 0").distinct().collect()
    parts = []
    for n in sorted({row.n for row in lengths} | {span}):
        of_length = words.filter(size >= n if n == span else size == n)
        runs = of_length.select("item", F.inline(fingerprint_runs(F.col("words"), n)))
        parts.append(runs.select("span", "fingerprint", F.explode("windows").alias("window"), "item"))
    return reduce(DataFrame.union, parts).distinct()


def passages(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = SPAN,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``ranges`` and ``items``.

    ``ranges`` are the word ranges (``start``, ``end`` exclusive) that the
    benchmark covers, merged where they touch, ``n_hit`` the words in them, and
    ``items`` the ids of the benchmark items with a passage in the text.
    Null texts have no words, on both sides. Rows repeated with one key and
    text each get the same result, null keys included. Benchmark rows that
    share an id are one item; one without id marks words but is not listed.
    Other columns are not read.
    """
    known = stored(benchmark_windows(benchmark, span, item))
    spans = sorted({span, *(r.span for r in known.filter(F.col("span") < span).select("span").distinct().collect())})
    fingerprints = stored(known.select("span", "fingerprint").distinct())
    windows = stored(known.select("span", "fingerprint", "window").distinct())

    body = F.col(text)
    row = [F.col(key).alias("id"), F.xxhash64(body).alias("digest")]
    runs = let(word_hashes(body), lambda h: F.concat(*[fingerprint_runs(h, n) for n in spans]))
    shared = docs.select(*row, F.inline(runs)).join(fingerprints, ["span", "fingerprint"], "left_semi")
    extended = shared.select("id", "digest", "span", "fingerprint", "start", F.posexplode("windows").alias("i", "window"))
    hits = cut(
        extended.join(windows, ["span", "fingerprint", "window"]).select(
            "id", "digest", (F.col("start") + F.col("i")).alias("start"), "span", "window"
        )
    )

    same_text = Window.partitionBy("id", "digest").orderBy("start")
    reached = F.max(F.col("start") + F.col("span")).over(same_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    merged = (
        hits.withColumn("reached", reached)
        .withColumn("range", F.sum(begins).over(same_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "digest", "range")
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("span")).alias("end"))
        .groupBy("id", "digest")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"),
        )
    )
    listed = (
        hits.select("id", "digest", "span", "window")
        .distinct()
        .join(known.select("span", "window", "item"), ["span", "window"])
        .groupBy("id", "digest")
        .agg(F.collect_set("item").alias("items"))
    )
    found = merged.join(listed.withColumnsRenamed({"id": "_id", "digest": "_digest"}),
                        F.col("id").eqNullSafe(F.col("_id")) & F.col("digest").eqNullSafe(F.col("_digest")))
    found = found.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "n_hit", "ranges", "items")
    counted = docs.select(*row, F.regexp_count(F.coalesce(body, F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(
        found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"
    ).select(
        F.col("id").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("ranges", F.array().cast("array<struct<start:int,end:int>>")).alias("ranges"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"),
    )
