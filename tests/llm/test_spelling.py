"""All words are made up for the tests."""

import random

from ledgerline.llm import spelling

WORDS = "word string, n long"


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts):
    """Compare all pairs, then follow forms one by one."""
    rows, forms = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = (form, n, len(others), counts.get(form))
        forms[word] = form
    result = {}
    for word, (form, *rest) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (form, root, *rest)
    return result


def check(spark, counts):
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain(counts)


def test_equals_comparing_all_pairs(spark):
    random.seed(12)
    counts = {}
    for _ in range(60):
        word = "".join(random.choices("abcetéÿàz", k=random.randint(5, 11)))
        counts[word] = random.randint(3, 500)
        for _ in range(8):
            at, c = random.randrange(len(word) + 1), random.choice("abcé")
            other = random.choice([word[:at] + c + word[at:], word[:at] + c + word[at + 1 :], word[:at] + word[at + 1 :]])
            counts.setdefault(other, random.choice([3, 3, 7, 40]))
            word = random.choice([word, other])
    counts |= {"aaaaa": 5, "aaaaaa": 10, "aaaaaaa": 20, "aaaaaaaa": 40, "aaaaaaaaa": 80, "baaaa": 10}
    check(spark, counts)


def test_long_chains_of_forms_end_at_their_root(spark):
    check(spark, {"x" * i: 2**i for i in range(5, 30)})


def test_vocabulary_counts_occurrences_and_leaves_out_short_and_rare_words(spark):
    words = ["house"] * 3 + ["hous"] * 9 + ["rivér"] * 4 + ["stone"] * 2 + [None] * 5
    counts = spelling.vocabulary(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert {r.word: r.n for r in counts.collect()} == {"house": 3, "rivér": 4}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], WORDS)).isEmpty()
