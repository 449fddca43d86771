from itertools import product

import pytest

from ledgerline.llm import licenses
from tests.llm.corpora import ODD_TEXTS, documents

FILLER = [
    "The river runs past the old mill and on to the sea.",
    "A license to fish is sold at the shop, version 3 of it.",
    "We met under the bridge, at the source of the river, and were free to use the boat.",
] * 40


@pytest.fixture(scope="module")
def model():
    return licenses.fit(FILLER)


def families(model, text):
    return [s["family"] for s in model.find(text)]


def test_statements_are_found_and_other_lines_left_alone(spark):
    cases = {
        "Released under the MIT License.": "MIT",
        "// Licensed under the Apache License, Version 2.0 (the License);": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Licensed under CC BY 4.0.": "CC-BY",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Licensed under the Brick License.": "unknown",
        "All rights reserved.": "unknown",
        "We met under the bridge.": None,
        "The terms of the trip were long.": None,
    }
    texts = [f"é first line.\n{notice}\nLast." for notice in cases]
    docs = documents(spark, [*texts, *ODD_TEXTS, *FILLER])
    rows = licenses.scan(docs, licenses.train(docs)).orderBy("doc_id").collect()
    for row, (notice, family) in zip(rows, cases.items()):
        assert [s.family for s in row.licenses] == ([family] if family else []), notice
        assert [row.text[s.start : s.end] for s in row.licenses] == ([notice] if family else [])
    assert not any(r.licenses for r in rows[len(cases) :])


def test_common_short_statements(model):
    cases = {
        "This project is MIT licensed.": "MIT",
        "The code is available under the Apache 2.0 license.": "Apache-2.0",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "This program is licensed under the GNU Affero General Public License, version 3.": "AGPL",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert {text: families(model, text) for text in cases} == {text: [f] for text, f in cases.items()}


def test_precision_and_recall_on_wordings_left_out_of_training(model):
    wordings = [
        "All files here are licensed under {}.",
        "You can use this package under the {} license.",
        "Our software is released under the terms of the {} license, see below.",
        "Copyright the authors, {} licensed.",
    ]
    names = {name: family for family, names in licenses.NAMES.items() for name in names}
    stated = [(w.format(n), f) for w, (n, f) in product(wordings, names.items())]
    stated += [(w.format(n), "unknown") for w in wordings for n in ("Brick", "River Boat", "Mill Source")]
    right = sum(families(model, text) == [family] for text, family in stated)
    assert right >= 0.9 * len(stated)
    silent = [f"{n} was named in the terms of the trip to the old mill." for n in names]
    assert sum(families(model, text) == [] for text in silent) >= 0.9 * len(silent)


def test_the_classifier_decides(model):
    """With every sentence believed, names in other sentences would pass for licences."""
    credulous = licenses.LicenseModel(model.families, model.vocabulary, model.weights, model.accepted * 0)
    text = "The MIT is a school where the terms of study are long."
    assert families(model, text) == [] and "MIT" in families(credulous, text)


def test_wrapped_notices_are_found(model):
    """Standard headers as they stand in source files, behind comment marks."""
    wrapped = {
        "BSD": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""",
        "GPL": """ * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or""",
        "LGPL": """dnl modify it under the terms of the GNU Lesser General Public
dnl License as published by the Free Software Foundation; either
dnl version 2.1 of the License, or (at your option) any later version.""",
    }
    for family, notice in wrapped.items():
        text = f"/* é\n *\n{notice}\n *\n */\nint x;"
        found = model.find(text)
        assert [s["family"] for s in found] == [family]
        assert text[found[0]["start"] : found[0]["end"]] == notice


def test_every_family_of_a_line_is_found(model):
    text = "Licensed under the Apache License, Version 2.0 or the MIT License"
    assert families(model, text) == ["Apache-2.0", "MIT"]
    every = " ".join(f"Licensed under the {names[0]}." for names in licenses.NAMES.values())
    assert families(model, every) == sorted(licenses.NAMES)


def test_notices_in_long_texts_without_sentences(model):
    long = "river stone " * 50_000
    assert families(model, f"{long} Licensed under the MIT License {long}") == ["MIT"]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert licenses.scan(docs, licenses.train(docs)).count() == 0
