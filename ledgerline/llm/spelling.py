"""Group the spelling variants of a vocabulary with PartEnum signatures.

Two words are near when they differ by exactly one inserted, deleted or
replaced letter. Seen as multisets of letters, hence as binary vectors, near
words have a Hamming distance of at most two. The letters are dealt into
``PARTS`` parts, and for every way to leave out two parts a word is signed with
its letters in the others: near words agree on at least one signature.

An edit also leaves either the first or the second half of a word as it is.
That half is part of each signature, which keeps the words that share one few.
Words are joined on equal signatures and verified by edit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import cut

PARTS = 4


def vocabulary(words: DataFrame, least_length: int = 5, least_count: int = 3, word: str = "word") -> DataFrame:
    """``word, n``: distinct words with at least so many letters and occurrences; nulls are left out."""
    counts = words.select(F.col(word).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count))


def signatures(word: Column) -> Column:
    """Array of 64-bit signatures of a word, of which near words share at least one."""
    letters = F.array_sort(F.filter(F.split(word, ""), lambda c: c != ""))
    size = F.char_length(word)

    def without(parts: tuple[int, ...]) -> Column:
        return F.array_join(F.filter(letters, lambda c: ~F.pmod(F.ascii(c), F.lit(PARTS)).isin(*parts)), "")

    signed = []
    for left_out in combinations(range(PARTS), 2):
        spelled = without(left_out)
        # A word meets words of its own length, one letter longer and one shorter;
        # the shorter length of the two says where both are halved.
        for shorter in (size, size - 1):
            half = F.floor(shorter / 2).cast("int")
            rest = shorter - half
            which = F.lit(str(left_out))
            signed.append(F.xxhash64(which, spelled, shorter, F.lit("start"), F.substring(word, F.lit(1), half)))
            signed.append(F.xxhash64(which, spelled, shorter, F.lit("end"), F.substring(word, size - rest + 1, rest)))
    return F.array_distinct(F.array(*signed))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct near words, each in both directions: ``word, near, near_n``."""
    signed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    other = signed.withColumnsRenamed({"word": "near", "n": "near_n"})
    pairs = signed.join(other, "signature").filter(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    )
    pairs = cut(pairs.select("word", "n", "near", "near_n").distinct())
    back = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").union(back)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the end of its chain of forms.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so chains are short and have no loops.
    """
    reached = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = cut(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if reached.filter("next is not null").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("next")


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word of a vocabulary (``word, n``).

    Gives ``word, form, root, n, n_near, form_n``. ``form`` is the most frequent
    near word (ties: the first in code-point order) if it is at least twice as
    frequent as the word, else null. ``root`` is where following forms ends:
    the word itself if it has no form. ``n_near`` counts near words. Words are
    expected once each; other columns are not read.
    """
    words = cut(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= 2 * F.col("n")
    found = cut(
        words.join(nearest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
