"""Find secrets in texts with a trigram index in front of the regular expressions.

Each rule's expression yields a Boolean trigram query. An inverted index holds,
for every trigram of these queries, the documents that contain it. Intersecting
its postings gives each rule's candidates, and only those are verified with
the expression itself. A rule without mandatory trigrams scans all documents.

Everything runs as Spark expressions; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import let, stored
from ledgerline.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which spans that start together are listed. Runs of at least n characters
#: are the greedy runs that reach that length.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,rule:int,end:int>>"


def trigram_index(docs: DataFrame, trigrams: Sequence[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``trigram, doc_id`` of the given lower-case trigrams."""
    grams = F.array(*map(F.lit, trigrams))
    held = let(F.lower(F.col(text)), lambda t: F.filter(grams, lambda g: F.contains(t, g)))
    return docs.select(F.explode(held).alias("trigram"), F.col(key).alias("doc_id"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document of the index satisfies.

    A document is in the intersection of an alternative's postings when it
    occurs in all of them, so postings are regrouped by document; a group holds
    at most the trigrams of the queries.
    """
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: list[frozenset[str]]) -> Column:
        alternatives = [F.size(F.array_except(F.array(*map(F.lit, sorted(a))), "held")) == 0 for a in query]
        return F.greatest(*alternatives) if len(alternatives) > 1 else alternatives[0]

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _running_totals(values: Column) -> Column:
    """Sum of each element and all before it, in as many passes as the number of elements has binary digits."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))

    def add(sums: Column, k: Column) -> Column:
        apart = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(sums, lambda v, i: v + F.when(i >= apart, F.get(sums, i - apart)).otherwise(0))

    return F.aggregate(passes, values, add)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's leftmost non-overlapping matches, in code points.

    Spark returns matches without positions; they follow from the lengths of
    the matches and of the pieces between them.
    """
    pattern = F.lit(rule.pattern)
    none = F.array().cast(_SPANS)

    def located(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        steps = F.transform(matches, lambda m, i: F.length(m))
        ends = let(gaps, lambda g: _running_totals(F.transform(steps, lambda n, i: n + F.length(F.get(g, i)))))
        sizes = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.least else matches
        parts = F.arrays_zip(ends.alias("end"), steps.alias("length"), sizes.alias("group"))
        passing = F.filter(parts, lambda p: F.length(p["group"]) >= max(1, rule.least))
        return F.transform(
            passing,
            lambda p: F.struct((p["end"] - p["length"]).alias("start"), F.lit(order).alias("rule"), p["end"].alias("end")),
        )

    return let(
        F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, located(m)).otherwise(none)
    )


def scan(
    docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text", out: str = "secrets"
) -> DataFrame:
    """Add ``out``: the secrets of each whole text as an array of ``kind, start, end``, by start, then rule.

    Null and empty texts have none. Rows that share a key, or have none, share
    their candidate rules, which verification makes harmless. Extra columns
    and empty tables pass through.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for a in q for g in a})
    # Written first: while candidates are few, Spark sends them to the texts instead of moving all texts.
    found = stored(candidates(trigram_index(docs, trigrams, key, text), queries)).select(
        F.col("doc_id").alias("_key"), F.col("kinds").alias("_kinds")
    )
    body = F.coalesce(F.col(text), F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        own = rule_spans(body, rule, order)
        if rule.kind in queries:
            candidate = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
            own = F.when(candidate, own).otherwise(F.array().cast(_SPANS))
        spans.append(own)
    names = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(
        F.sort_array(F.concat(*spans)), lambda s: F.struct(names[s["rule"]].alias("kind"), s["start"], s["end"])
    )
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(out, named).drop("_key", "_kinds")
