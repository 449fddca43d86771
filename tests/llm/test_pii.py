import random
import re
import time

from ledgerline.llm import jobs, pii
from tests.llm.corpora import ODD_TEXTS, documents

# Made-up personal data; card and account numbers are public test numbers.
CASES = {
    "Write to jo.doe+x@mail.example.com now": [("email", "jo.doe+x@mail.example.com")],
    "é\U0001f600 a@b.co_x@y.zz": [("email", "a@b.co"), ("email", "_x@y.zz")],
    "host 10.0.255.1 and 10.0.256.1": [("ip", "10.0.255.1")],
    "1.2.3.4.5.6.7.8": [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
    "card 4111 1111 1111 1111.": [("card", "4111 1111 1111 1111")],
    "card 4111 1111 1111 1112": [],
    "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999")],
    "+1 22": [],
    "IBAN GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "GB83 WEST 1234 5698 7654 32": [],
    "DE89370400440532013000 BIC: COBADEFFXXX": [("iban", "DE89370400440532013000")],
    "GB82 WEST 1234 5698 7654 32 2024 EUR": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "NO12 DE89 3704 0044 0532 0130 00 DE89370400440532013000": [
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "DE89370400440532013000"),
    ],
    "ssn 123-45-6789": [("ssn", "123-45-6789")],
    "part 123-45-6789": [],
    "123-45-6789 is my social security number": [("ssn", "123-45-6789")],
}


def test_spans_of_known_cases(spark):
    for row in pii.scan(documents(spark, list(CASES))).collect():
        assert [(s.kind, row.text[s.start : s.end]) for s in row.pii] == CASES[row.text]


def test_context_raises_the_score():
    assert pii.find_spans("server 1.2.3.4")[0][3] > pii.find_spans("section 1.2.3.4")[0][3]


def test_numbers_far_from_their_label_come_at_a_lower_score(spark, tmp_path):
    # Made-up number.
    text = f"ssn of the applicant {'as entered ' * 9}123-45-6789"
    docs = documents(spark, [text])
    (span,) = pii.scan(docs, unsure=True).first().pii
    assert (span.kind, text[span.start : span.end]) == ("ssn", "123-45-6789")
    assert span.score < pii.find_spans("ssn 123-45-6789")[0][3]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.find_personal_data(spark, str(tmp_path)).first()[-2:] == (f"ssn:{span.start}:{span.end}", "0.4")


def test_redaction_and_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "mail a@b.co, 1.2.3.4!"])
    rows = pii.redact(pii.scan(docs)).orderBy("doc_id").collect()
    assert rows[-1].text == "mail <email>, <ip>!"
    assert [r.text for r in rows[:-1]] == ODD_TEXTS
    assert pii.scan(docs.limit(0)).count() == 0


def plain_spans(text):
    """The base kinds by their plain expressions, leftmost matches first, failing ones dropped."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    order = list(kinds)
    found = [(m.start(), order.index(k), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]
    return [(order[kind], start, end) for start, kind, end in sorted(found)]


def luhn(span):
    total = 0
    for i, d in enumerate(reversed(re.sub("[^0-9]", "", span))):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def test_base_spans_equal_plain_expressions():
    random.seed(10)
    parts = ["a", "b.c", "@", "@", ".", "-", "_x", "+", "1", "25", "192.168", "4111 1111 1111 1111", " ", "é", "(555)", "0", "%"]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(1, 14)))
        found = [s[:3] for s in pii.find_spans(text, unsure=True) if s[0] in pii.BASE_KINDS]
        assert found == plain_spans(text), text


def test_long_runs_take_seconds():
    size = 10**6
    began = time.monotonic()
    for text in ("x" * size + " a@b.cc", "1" * size + ".2 a@b.cc", "+1" + " " * size + "a@b.cc", "A" * size + "12 a@b.cc", "1." * size + " a@b.cc"):
        assert ("email", len(text) - 6, len(text)) in [s[:3] for s in pii.find_spans(text, unsure=True)]
    assert time.monotonic() - began < 30
