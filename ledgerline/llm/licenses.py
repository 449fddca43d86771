"""Find licence statements in texts and name their licence families.

Texts are cut into paragraphs, so notices may be wrapped and stand behind
comment marks, and paragraphs into sentences. A logistic regression on word
n-grams says whether a sentence licenses something and under which families.
It is trained on ways to state a licence, filled with the names of known and of
made-up licences, against sentences of the corpus, some with a licence's name in
them. The levels from which it is believed are calibrated on examples left out
of training. Templates confirm what it says: a family by its names and notices,
and a licence of no listed family, reported as unknown, by the words around its name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import prepare_workers

#: Names by which common licence families are called.
NAMES = {
    "AGPL": ("AGPL", "GNU Affero General Public License"),
    "Apache-2.0": ("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD": ("BSD", "BSD-3-Clause"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "GPL": ("GPL", "GNU General Public License"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL", "GNU Lesser General Public License"),
    "MIT": ("MIT",),
    "MPL-2.0": ("MPL-2.0", "Mozilla Public License"),
    "Unlicense": ("Unlicense",),
}
#: Public notices that license without a name.
NOTICES = {
    "Apache-2.0": ("you may not use this file except in compliance with the License",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
#: Ways to state a licence; braces stand for its name.
STATEMENTS = (
    "Licensed under the {}",
    "Licensed under the {} License",
    "Released under the {} License",
    "This work is licensed under {}",
    "This work is licensed under a {} International License",
    "This library is licensed under the {}, version 2.1",
    "it under the terms of the {} as published by the Free Software Foundation",
    "This Source Code Form is subject to the terms of the {}",
    "Use of this source code is governed by a {}-style license",
    "distributed under a {} license that can be found in the LICENSE file",
    "The source is {} licensed",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: {}-or-later",
)
#: Statements of no listed family.
OTHER_STATEMENTS = (
    "All rights reserved",
    "No part of this work may be copied without written permission",
    "Licensed under the terms of the enclosed agreement",
    "Licensed to the customer under contract",
    "Use is subject to the terms of the license agreement",
)
#: A text without any of these licenses nothing.
CUE = re.compile(r"licen[cs]|permi[ts]|spdx|public\s+domain|all\s+rights|terms\s+of", re.IGNORECASE)
UNKNOWN = "unknown"
#: Words that license something wherever they stand next to a name.
STRONG = {"licensed", "license", "spdx", "released"}
#: Corpus sentences used in training at most.
SAMPLE = 2000
#: Share of a notice's word pairs that a sentence must hold.
CONFIRMED = 0.8
#: Words classified together; longer sentences are read in windows that overlap by half.
WINDOW = 40
#: Words that open a comment line in some languages.
COMMENT_WORDS = ("dnl", "rem")
#: Share of left-out sentences of other kinds that may reach a class's accepted probability.
FALSE_ALARMS = 0.001
_TOKEN = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_SENTENCE_END = re.compile(r"[.!?;][^\w\s]*(?=\s)(?!\s+[a-z0-9])")


def tokens(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    return {(w,) for w in words} | set(zip(words, words[1:]))


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start and end of the lines a sentence stands on, and its words, in windows; paragraphs end sentences."""
    words: list[tuple[str, int, int]] = []
    start = 0

    def windows() -> Iterator[tuple[int, int, list[str]]]:
        for at in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            part = words[at : at + WINDOW]
            yield part[0][1], part[-1][2], [w for w, _, _ in part]

    for line in text.split("\n"):
        end = start + len(line)
        pieces = _SENTENCE_END.split(line + "\n")
        found = [tokens(piece) for piece in pieces]
        if found[0] and found[0][0] in COMMENT_WORDS:
            del found[0][0]
        if words and not any(found):
            yield from windows()
            words = []
        for number, piece in enumerate(found):
            if number and words:
                yield from windows()
                words = []
            words += [(w, start, end) for w in piece]
        start = end + 1
    if words:
        yield from windows()


@dataclass
class LicenseModel:
    """Weights of word n-grams for the classes "licenses something" and each family, with accepted probabilities."""

    families: list[str]
    vocabulary: dict[tuple[str, ...], int]
    weights: np.ndarray
    accepted: np.ndarray

    def __post_init__(self):
        self.names = {f: [ngrams(tokens(n)) for n in names] for f, names in NAMES.items()}
        self.notices = {f: [ngrams(tokens(n)) for n in notices] for f, notices in NOTICES.items()}
        # What a statement says around the name, for licences of no listed name.
        around = [set().union(*(ngrams(tokens(part)) for part in s.split("{}"))) for s in STATEMENTS]
        self.names[UNKNOWN] = [ngrams(["licensed"])]
        self.notices[UNKNOWN] = [*around, *(ngrams(tokens(s)) for s in OTHER_STATEMENTS)]

    def probabilities(self, held: set[tuple[str, ...]]) -> np.ndarray:
        """Of each class, for a sentence with these n-grams."""
        return _sigmoid(self.weights[[-1, *(self.vocabulary[g] for g in held if g in self.vocabulary)]].sum(axis=0))

    def confirmed(self, family: str, held: set[tuple[str, ...]]) -> bool:
        """Whether the n-grams hold a name of the family, or most of one of its notices."""
        return any(name <= held for name in self.names[family]) or any(
            len(notice & held) >= CONFIRMED * len(notice) for notice in self.notices.get(family, ())
        )

    def classify(self, words: list[str]) -> list[tuple[str, float]]:
        """Licence families that a sentence states, with their probabilities."""
        held = ngrams(words)
        scores = self.probabilities(held)
        believed = scores >= self.accepted
        if not believed[0]:
            return []
        found = [
            (family, float(score))
            for family, score, b in zip(self.families, scores[1:], believed[1:])
            if b and self.confirmed(family, held)
        ]
        return found or ([(UNKNOWN, float(scores[0]))] if self.confirmed(UNKNOWN, held) else [])

    def find(self, text: str | None) -> list[dict]:
        """Licence statements of a whole text, with code point offsets of the lines they stand on."""
        if not text or not CUE.search(text):
            return []
        found = []
        for start, end, words in sentences(text):
            if CUE.search(" ".join(words)):
                found += [{"family": f, "start": start, "end": end, "score": p} for f, p in self.classify(words)]
        return _merged(found)


def _merged(spans: list[dict]) -> list[dict]:
    """One span for those of a family that share a line, in order of the text.

    An unknown one that shares a line with a known one is a part of it.
    """
    known = sorted((s["start"], s["end"]) for s in spans if s["family"] != UNKNOWN)
    reached = [0, *accumulate((end for _, end in known), max)]

    def apart(span: dict) -> bool:
        return reached[bisect_left(known, (span["end"],))] <= span["start"]

    spans = [s for s in spans if s["family"] != UNKNOWN or apart(s)]
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["family"], s["start"])):
        last = merged[-1] if merged else None
        if last and last["family"] == span["family"] and span["start"] <= last["end"]:
            last.update(end=max(last["end"], span["end"]), score=max(last["score"], span["score"]))
        else:
            merged.append(span)
    return sorted(merged, key=lambda s: (s["start"], s["family"]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _examples(corpus: list[str], copies: int, random: np.random.Generator) -> Iterator[tuple[list[str], tuple[str, ...]]]:
    """Words and classes of the training sentences; those that license nothing have no class."""
    plain = [words for text in corpus if not CUE.search(text) and (words := tokens(text))]
    odd = [w for words in plain for w in words] or ["some", "other", "name"]

    def varied(sentence: str) -> list[str]:
        return [w for w in tokens(sentence) if random.random() > 0.05]

    def stated(*names: str) -> list[str]:
        before, after = STATEMENTS[random.integers(len(STATEMENTS))].split("{}")
        return [*varied(before), *tokens(" or the ".join(names)), *varied(after)]

    families = list(NAMES)
    common = [w for s in STATEMENTS for w in tokens(s) if w not in STRONG]
    for text in corpus:
        yield tokens(text), ()
    for family, names in NAMES.items():
        for name in names:
            for _ in range(copies):
                yield stated(name), ("", family)
                # The name in another sentence licenses nothing, nor do common words of statements in any order.
                around = plain[random.integers(len(plain))][:20] if plain else []
                yield [*around, *tokens(name), *around[::-1]], ()
                mixed = [common[i] for i in random.integers(len(common), size=random.integers(12))]
                yield [*mixed[::2], *tokens(name), *mixed[1::2]], ()
                # Nor does a piece of a statement without its telling words.
                piece = [w for w in tokens(STATEMENTS[random.integers(len(STATEMENTS))]) if w not in STRONG]
                yield [*around[:9], *piece[random.integers(3) :][:5], *around[9:]], ()
        for _ in range(copies):
            other = families[random.integers(len(families))]
            yield stated(names[0], NAMES[other][0]), ("", family, other)
    for family, notices in NOTICES.items():
        for notice in notices:
            yield from ((varied(notice), ("", family)) for _ in range(copies))
    for _ in range(copies * len(families)):
        made_up = " ".join(odd[i] for i in random.integers(len(odd), size=random.integers(1, 4)))
        yield stated(made_up), ("",)
        yield varied(OTHER_STATEMENTS[random.integers(len(OTHER_STATEMENTS))]), ("",)


def fit(corpus: list[str], copies: int = 40, steps: int = 300, seed: int = 0) -> LicenseModel:
    """Train on statements of known and made-up licences against ``corpus`` sentences.

    Corpus sentences that themselves state a licence are left out.
    """
    random = np.random.default_rng(seed)
    stated = (*NAMES.values(), *NOTICES.values(), OTHER_STATEMENTS, ("licensed under", "license identifier"))
    templates = [ngrams(tokens(text)) for texts in stated for text in texts]
    corpus = [c for c in corpus if not (CUE.search(c) and any(len(t & ngrams(tokens(c))) >= CONFIRMED * len(t) for t in templates))]
    examples = list(_examples(corpus, copies, random))
    examples = [examples[i] for i in random.permutation(len(examples))]
    known = [s.replace("{}", "") for s in STATEMENTS] + [*OTHER_STATEMENTS]
    known += [s.replace("{}", n) for s in STATEMENTS for names in NAMES.values() for n in names]
    known += [n for notices in NOTICES.values() for n in notices]
    vocabulary = {g: i for i, g in enumerate(sorted({g for text in known for g in ngrams(tokens(text))}))}
    classes = ["", *NAMES]
    rows = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    rows[:, -1] = 1
    truth = np.zeros((len(examples), len(classes)), np.float32)
    for row, wanted, (words, stated) in zip(rows, truth, examples):
        row[[vocabulary[g] for g in ngrams(words) if g in vocabulary]] = 1
        wanted[[classes.index(c) for c in stated]] = 1
    learn = len(examples) * 4 // 5
    weights = np.zeros((rows.shape[1], len(classes)), np.float32)
    pace = np.full_like(weights, 1e-6)  # Adagrad: rare n-grams learn as fast as frequent ones
    # Families are told apart among licence statements only.
    counts = np.column_stack([np.ones(len(truth), np.float32), *[truth[:, 0]] * len(NAMES)])
    for _ in range(steps):
        error = counts[:learn] * (_sigmoid(rows[:learn] @ weights) - truth[:learn])
        slope = rows[:learn].T @ error / learn + 1e-5 * weights
        pace += slope**2
        weights -= 0.3 * slope / np.sqrt(pace)
    left_out = _sigmoid(rows[learn:] @ weights)
    others = (counts[learn:] == 1) & (truth[learn:] == 0)
    levels = [np.quantile(left_out[others[:, k], k], 1 - FALSE_ALARMS) for k in range(len(classes))]
    return LicenseModel(list(NAMES), vocabulary, weights, np.maximum(0.5, levels))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> LicenseModel:
    """Train with about ``sample`` lines of the corpus, drawn by a hash of their documents' keys.

    One line is taken from each drawn document. Null texts are left out;
    an empty table trains on the statements alone.
    """
    rows = docs.filter(F.col(text).isNotNull())
    share = min(1.0, sample / max(1, rows.count()))
    number = F.xxhash64(key, F.lit(5))
    lines = F.split(F.col(text), "\n")
    drawn = rows.filter(F.pmod(number, F.lit(1 << 30)) / float(1 << 30) < share)
    picked = drawn.select(F.substring(lines[F.pmod(F.abs(number), F.size(lines)).cast("int")], 1, 2000).alias("line"))
    return fit(sorted(r.line for r in picked.collect()))


def scan(docs: DataFrame, model: LicenseModel, text: str = "text", out: str = "licenses") -> DataFrame:
    """Add ``out``: the licence statements of each whole text as an array of ``family, start, end, score``.

    Null and empty texts have none. Repeated rows, null keys, other columns
    and empty tables pass through.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<family:string,start:int,end:int,score:double>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.find)

    return docs.withColumn(out, found(F.col(text)))
