"""Boolean trigram queries that every match of a regular expression satisfies.

A query is a list of alternatives, each a set of trigrams: a text can only
match if it holds all trigrams of one alternative. ``None`` means that the
expression has no mandatory trigrams. Letters are compared in lower case.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex_parser

Query = list[frozenset[str]] | None

#: Alternatives followed before a part is treated as unknown, which only widens the query.
WIDEST = 64


def trigram_query(pattern: str) -> Query:
    """The trigram query of ``pattern``."""
    exact, needed = _sequence(regex_parser.parse(pattern))
    return _simplify(_both(needed, _grams(exact)))


def _grams(strings: set[str] | None) -> Query:
    """Each string's trigrams as one alternative; None if some string has none."""
    if strings is None or any(len(s) < 3 for s in strings):
        return None
    return [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings]


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    return [x | y for x, y in product(a, b)] if len(a) * len(b) <= WIDEST else min(a, b, key=len)


def _simplify(query: Query) -> Query:
    if query is None:
        return None
    return sorted({x for x in query if not any(y < x for y in query)}, key=sorted)


def _sequence(items) -> tuple[set[str] | None, Query]:
    """All strings the items can match, if few and known, and what other parts demand."""
    run, needed, whole = {""}, None, True
    for item in items:
        exact, demanded = _item(*item)
        needed = _both(needed, demanded)
        if exact is not None and len(exact) * len(run) <= WIDEST:
            run = {a + b for a, b in product(run, exact)}
        else:
            needed, run, whole = _both(needed, _grams(run)), {""}, False
            needed = _both(needed, _grams(exact))
    if whole:
        return run, needed
    return None, _both(needed, _grams(run))


def _item(kind, value) -> tuple[set[str] | None, Query]:
    name = str(kind)
    if name == "LITERAL":
        return {chr(value).lower()}, None
    if name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}, None
    if name == "SUBPATTERN":
        return _sequence(value[3])
    if name == "BRANCH":
        parts = [_sequence(p) for p in value[1]]
        if all(exact is not None and needed is None for exact, needed in parts):
            return set().union(*(exact for exact, _ in parts)), None
        queries = [_both(needed, _grams(exact)) for exact, needed in parts]
        return None, None if None in queries else [x for q in queries for x in q]
    if name.endswith("_REPEAT"):
        least, most, part = value
        exact, needed = _sequence(part)
        if (least, most) == (0, 1) and exact is not None:
            return exact | {""}, None
        return None, _both(needed, _grams(exact)) if least else None
    if name in ("AT", "ASSERT_NOT"):
        return {""}, None
    return None, None
