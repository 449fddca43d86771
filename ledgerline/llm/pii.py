"""Find personal data in texts.

Regular expressions propose spans, validators such as the Luhn and mod-97
checksums confirm them, and words nearby adjust each span's score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import prepare_workers

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Characters before and after a span in which context words count.
CONTEXT = 40
_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number leaves remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _iban() -> re.Pattern:
    """Account numbers as long as their country has them; of any length for other countries."""
    codes = {n: "|".join(names.split()) for n, names in IBAN_LENGTHS.items()}
    known = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![0-9])" for n, c in codes.items())
    other = rf"(?!{'|'.join(codes.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}\b"
    return re.compile(rf"\b(?:{known}|{other})")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found outwards from each ``@`` so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            end = host.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


@dataclass(frozen=True)
class Rule:
    """One kind of personal data.

    A span's score starts at ``score`` and rises by 0.3 when one of the
    ``context`` words stands near it; a span that stays below ``least`` is unsure.
    ``hint`` is a character or digit run without which no span can exist.
    With ``inner``, a span may begin within a match that is not valid.
    Searches take time in proportion to the text, whatever it holds.
    """

    kind: str
    pattern: re.Pattern | Callable[[str], Iterator[tuple[int, int]]]
    valid: object
    hint: re.Pattern
    score: float = 0.6
    least: float = 0.0
    context: tuple[str, ...] = ()
    inner: bool = False

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of the valid matches from left to right."""
        if not isinstance(self.pattern, re.Pattern):
            yield from self.pattern(text)
            return
        at = 0
        while m := self.pattern.search(text, at):
            valid = self.valid(m.group())
            if valid:
                yield m.span()
            at = m.start() + 1 if self.inner and not valid else m.end()


#: In the order in which spans that start together are listed.
RULES = (
    Rule(
        "email",
        _emails,
        lambda s: True,
        re.compile("@"),
        score=0.9,
        context=("mail", "contact"),
    ),
    Rule(
        "ip",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda s: all(int(part[-9:]) <= 255 and len(part.lstrip("0")) <= 3 for part in s.split(".")),
        re.compile(r"[0-9]\.[0-9]"),
        context=("ip", "host", "server", "address"),
    ),
    Rule(
        "card",
        re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
        lambda s: 12 <= len(_digits(s)) <= 19 and luhn(_digits(s)),
        re.compile(r"[0-9](?:[\x20-]?[0-9]){11}"),
        context=("card", "visa", "credit", "payment"),
    ),
    Rule(
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda s: 9 <= len(_digits(s)) <= 15,
        re.compile(r"\+[0-9]"),
        context=("phone", "tel", "call", "mobile", "fax"),
    ),
    Rule(
        "iban",
        _iban(),
        lambda s: mod97(s.replace(" ", "")),
        re.compile(r"[A-Z]{2}[0-9]{2}"),
        score=0.9,
        context=("iban", "account", "bank"),
        inner=True,
    ),
    Rule(
        "ssn",
        re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda s: True,
        re.compile(r"[0-9]-[0-9]{2}-[0-9]"),
        score=0.4,
        least=0.6,
        context=("ssn", "social", "security"),
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find_spans(text: str | None, unsure: bool = False) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by start, then rule order; offsets in code points, end exclusive.

    Numbers that are personal data only in some contexts, and stand in none,
    are listed only with ``unsure``.
    """
    found = []
    for order, rule in enumerate(RULES):
        if not text or not rule.hint.search(text):
            continue
        for start, end in rule.matches(text):
            around = f"{text[max(0, start - CONTEXT) : start]} {text[end : end + CONTEXT]}"
            near = set(re.findall("[a-z]+", around.lower()))
            score = min(1.0, rule.score + 0.3 * any(w in near for w in rule.context))
            if unsure or score >= rule.least:
                found.append((start, order, end, score))
    return [(RULES[order].kind, start, end, score) for start, order, end, score in sorted(found)]


def scan(docs: DataFrame, text: str = "text", out: str = "pii", unsure: bool = False) -> DataFrame:
    """Add ``out``: the personal data found in each whole text, as an array of spans.

    Null and empty texts have none. Rows are scanned one by one: repeated
    rows, null keys, other columns and empty tables pass through. With
    ``unsure``, numbers without the context their kind needs come too, at
    their lower score.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t, unsure)])

    return docs.withColumn(out, spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text", spans: str = "pii") -> DataFrame:
    """``docs`` with each span of ``spans`` in ``text`` replaced by its kind in angle brackets."""

    def parts(body: str, found: list) -> Iterator[str]:
        at = 0
        for s in found:
            if s["start"] >= at:
                yield body[at : s["start"]]
                yield f"<{s['kind']}>"
            at = max(at, s["end"])
        yield body[at:]

    @F.pandas_udf("string")
    def clean(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else "".join(parts(t, f)) for t, f in zip(texts, found)], dtype=object)

    return docs.withColumn(text, clean(F.col(text), F.col(spans)))
