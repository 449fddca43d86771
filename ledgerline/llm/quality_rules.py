"""Quality filter rules learned from labelled documents as a decision list.

Sequential covering learns one rule at a time: a conjunction of thresholds on
text statistics is grown while it gains purity on one part of the labelled
rows, then cut back on the other part. The rows a rule covers are set aside
and the next rule is learned from the rest. The result is an ordered list of
readable conditions, applied as one Spark CASE expression.

Each step counts labels per statistic and quantile range in one aggregation,
so the labelled rows stay on the cluster whatever their number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import SPACE, cut, let, total

#: Statistics that rules may test, as expressions over the columns of :func:`text_statistics`.
#: A text without words has none of them, so no rule rejects it.
FEATURES = {
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
    "short_word_share": "try_divide(n_short_words, n_words)",
    "capitals_share": "try_divide(n_capitals, word_chars)",
}
RANGES = 20
#: Share of rejected documents that must be of low quality for a rule to be kept.
LEAST_PRECISION = 0.9


def _repeated_words(words: Column) -> Column:
    """Number of words lying in three-word windows that occur twice or more."""
    window = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    hashes = F.slice(window, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.coalesce(F.least(F.get(starts, i + 1) - s, F.lit(3)), F.lit(3)))
        return total(F.transform(gaps, lambda g: g.cast("long")))

    def starts(ordered: Column) -> Column:
        def again(e: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["h"])
            return F.when(e["h"].eqNullSafe(before) | e["h"].eqNullSafe(F.get(ordered, i + 1)["h"]), e["at"])

        return F.sort_array(F.filter(F.transform(ordered, again), lambda at: at.isNotNull()))

    def count(h: Column) -> Column:
        located = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(let(located, starts), covered)
        )

    return let(hashes, count)


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the text statistics of each document; null texts have no words.

    Windows are compared by 64-bit hash. Repeated rows and null keys get their
    own rows; other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            F.size(F.filter(w, lambda x: F.length(x) <= 3)).cast("long").alias("n_short_words"),
        )

    return docs.select(
        F.col(key).alias("doc_id"),
        let(words, of_words).alias("of"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(body, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    ).select("doc_id", "of.*", "n_symbols", "n_dup_lines", "n_capitals")


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic, e.g. ``symbols_per_word > 0.4``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def learn_rules(labelled: DataFrame, low: str = "low", key: str = "doc_id") -> list[Rule]:
    """Ordered rejection rules from text statistics with a boolean column ``low`` (low quality).

    Learning ends when no further rule reaches ``LEAST_PRECISION`` on the rows
    held back to test it. Rows with a null label or without words are left
    out. Without rows of low quality the list is empty.
    """
    ranges = [i / RANGES for i in range(1, RANGES)]
    rows = labelled.filter(F.col(low).isNotNull() & (F.col("n_words") > 0)).withColumn(
        "grows", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(3)) > 0
    )
    # Quantiles of low-quality rows, and of all, give finer thresholds where the classes differ.
    bounds = rows.agg(
        *[F.percentile_approx(F.expr(e), ranges).alias(f) for f, e in FEATURES.items()],
        *[F.percentile_approx(F.when(F.col(low), F.expr(e)), ranges).alias(f"low_{f}") for f, e in FEATURES.items()],
    ).first()
    cuts = {f: sorted({*(bounds[f] or []), *(bounds[f"low_{f}"] or [])}) for f in FEATURES}
    if not all(bounds[f"low_{f}"] for f in FEATURES):
        return []

    def range_of(feature: str) -> Column:
        """How many thresholds of ``feature`` lie below the row's value."""
        return F.size(F.filter(F.array(*map(F.lit, cuts[feature])), lambda t: F.expr(FEATURES[feature]) > t))

    rows = cut(rows.withColumn("ranges", F.array(*[range_of(f) for f in FEATURES])))
    rules: list[Rule] = []
    while rule := _prune(rows, _grow(rows, cuts, low), low):
        rules.append(rule)
        rows = rows.filter(~_holds(rule))
    return rules


def _grow(rows: DataFrame, cuts: dict[str, list[float]], low: str) -> Rule:
    """Add the condition with the highest information gain until the rule covers only low quality."""
    rule: Rule = ()
    while True:
        counts = (
            rows.filter(F.col("grows") & _holds(rule))
            .select(low, F.posexplode("ranges").alias("feature", "range"))
            .groupBy("feature", "range")
            .agg(F.count_if(low).alias("hits"), F.count_if(~F.col(low)).alias("misses"))
            .collect()
        )
        first = [r for r in counts if r.feature == 0]
        hits, misses = sum(r.hits for r in first), sum(r.misses for r in first)
        if not hits or not misses:
            break
        best, gain = None, 0.0
        for number, feature in enumerate(FEATURES):
            mine = [r for r in counts if r.feature == number]
            for i, threshold in enumerate(cuts[feature]):
                for above in (True, False):
                    inside = [r for r in mine if (r.range > i) == above]
                    h, m = sum(r.hits for r in inside), sum(r.misses for r in inside)
                    new = h * (math.log2(h / (h + m)) - math.log2(hits / (hits + misses))) if h else 0.0
                    if new > gain:
                        best, gain = Condition(feature, above, threshold), new
        if best is None:
            break
        before = rule
        # A tighter threshold replaces the one it implies.
        rule = (*(c for c in rule if (c.feature, c.above) != (best.feature, best.above)), best)
        if rule == before:
            break
    return rule


def _prune(rows: DataFrame, rule: Rule, low: str) -> Rule:
    """The beginning of ``rule`` that does best on the rows it was not grown from; empty if none is good."""
    if not rule:
        return ()
    starts = [rule[: i + 1] for i in range(len(rule))]
    tests = [F.count_if(_holds(r) & c) for r in starts for c in (F.col(low), ~F.col(low))]
    counts = rows.filter(~F.col("grows")).agg(*tests).first()
    scored = []
    for i, start in enumerate(starts):
        hits, misses = counts[2 * i], counts[2 * i + 1]
        if hits and hits / (hits + misses) >= LEAST_PRECISION:
            scored.append(((hits - misses) / (hits + misses), hits, start))
    return max(scored, key=lambda s: s[:2])[2] if scored else ()


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that rejects a document, as text; null if it is kept."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(_holds(rule), F.lit(" and ".join(map(str, rule)))).otherwise(reason)
    return reason
