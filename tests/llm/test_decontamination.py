"""All texts are made up for the tests."""

import random
import re

import pytest

from ledgerline.llm import decontamination
from tests.llm.corpora import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def plain(texts, items, span):
    """Every window of every item looked up at every place of every text."""
    found = []
    for text in texts:
        words, hit, named = words_of(text), set(), set()
        for item, content in items:
            own = words_of(content)
            width = min(span, len(own))
            windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if width else set()
            for i in range(len(words) - width + 1):
                if width and tuple(words[i : i + width]) in windows:
                    hit.update(range(i, i + width))
                    named.add(item)
        found.append((len(words), hit, named - {None}))
    return found


@pytest.mark.parametrize("span", [10, 7, 1])
def test_equals_brute_force(spark, span):
    random.seed(span)
    vocabulary = ["the", "of", "River", "stone", "Été", "9", "x"]
    items = [
        (i, " ".join(random.choices(vocabulary, k=n)))
        for i, n in enumerate([40, 25, 13, 12, 11, 10, 10, 9, 6, 5, 4, 25, 30, 60])
    ]
    items += [(100, None), (101, " -- "), (None, items[0][1]), (1, "a second text of one item, of ten words or more"),
              (103, items[2][1].upper() + " more"), (104, items[3][1])]
    texts = [*ODD_TEXTS, items[0][1], "x " * 2500]
    for _ in range(150):
        parts = [" ".join(random.choices(["and", "hill", *vocabulary], k=random.randint(0, 30))) for _ in range(3)]
        copied = words_of(random.choice(items)[1])
        at = random.randint(0, max(0, len(copied) - 8))
        parts.insert(random.randint(0, 3), " - ".join(copied[at : at + random.randint(5, 40)]))
        texts.append("\n".join(parts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.passages(documents(spark, texts), benchmark, span).collect()
    assert len(rows) == len(texts)
    expected = plain(texts, items, span)
    for row in rows:
        n_words, hit, named = expected[row.doc_id]
        assert (row.n_words, row.n_hit, set(row["items"])) == (n_words, len(hit), named)
        assert {w for r in row.ranges for w in range(r.start, r.end)} == hit
        assert all(a.end < b.start for a, b in zip(row.ranges, row.ranges[1:]))


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, passage, 1, "a"), (None, passage, 1, "b"), (None, "clean", 2, "c"), (5, passage + " end", 3, "d"),
            (5, "clean", 4, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long, items string")
    benchmark = spark.createDataFrame([("q", passage, 0)], "item_id string, text string, window int")
    found = decontamination.passages(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 1, 0), (0, 10, 10), (0, 10, 10), (5, 1, 0), (5, 11, 10)]


def test_empty_tables(spark):
    no_benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = decontamination.passages(documents(spark, ["a b", None]), no_benchmark).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in rows) == [(0, 0, []), (2, 0, [])]
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.passages(documents(spark, []), benchmark).isEmpty()
