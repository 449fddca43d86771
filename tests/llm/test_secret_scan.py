import random
import re
import time

from ledgerline.llm import secret_scan
from ledgerline.llm.secret_scan import RULES
from ledgerline.llm.trigrams import trigram_query
from tests.llm.corpora import ODD_TEXTS, documents


def brute_force(text):
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), order, m.end()))
    return [(RULES[order].kind, start, end) for start, order, end in sorted(found)]


def test_spans_equal_a_plain_scan(spark):
    random.seed(5)
    # Made-up credentials.
    parts = [
        "password: ", "TOKEN = '", "api_key=", "apikey:", "secret", "=", ":", "AKIA", "ABCDEFGHIJ0123456", "deadbeef01234567",
        "ghp_" + "a1B2" * 10, "xoxb-123456789012", "é", "\U0001f600", " ", "\n", "abcdefghijklmno", "-----BEGIN RSA PRIVATE KEY-----",
        "sk_live_" + "x" * 20, "AIza" + "b" * 35, "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln",
    ]
    texts = [*ODD_TEXTS, *("".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(150))]
    rows = secret_scan.scan(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.secrets] == brute_force(row.text), row.text


def test_repeated_and_null_keys_and_clashing_columns(spark):
    docs = documents(spark, ["token=abcdefghijklmnop", "nothing", "AKIA" + "A" * 16, None], ids=[1, 1, None, None])
    docs = docs.withColumnsRenamed({"lang": "kinds", "source": "trigram"})
    found = secret_scan.scan(docs).collect()
    assert sorted(len(r.secrets) for r in found) == [0, 0, 1, 1]
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_trigram_queries_are_satisfied_by_every_match():
    assert trigram_query("[0-9a-f]{16,}") is None
    assert trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert {frozenset({"abc"}), frozenset({"xyz"})} == set(trigram_query("(abc|xyz)+"))
    assert trigram_query("(abc|x)") is None
    assert trigram_query("ab?cd") == sorted([frozenset({"abc", "bcd"}), frozenset({"acd"})], key=sorted)


def test_a_long_list_of_hashes_is_scanned_in_seconds(spark):
    # Made-up hashes, a megabyte of them.
    text = "\n".join(f"{i:032x}" for i in range(30_000))
    began = time.monotonic()
    (row,) = secret_scan.scan(documents(spark, [text])).collect()
    assert time.monotonic() - began < 30
    assert [tuple(s) for s in row.secrets] == brute_force(text)
