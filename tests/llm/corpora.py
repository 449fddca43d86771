"""Small document tables for the tests. All texts, names, numbers and keys are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts that trip careless code: null, empty, blank, accents, combining marks, odd white space.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Ünïcode café café ÇA İstanbul ΣΑΣ",
    "no break wide\x1cfile\x85next",
    "it's  they'LL don't 12345 ½ ² Ⅷ !?... <|endoftext|>x<|startoftext|> </w> 日本語 \U0001f600",
    "a" * 3000,
    "x y z " * 700,
]


def documents(spark: SparkSession, texts: list, langs=None, sources=None, ids=None) -> DataFrame:
    """A documents table with the given texts; ids count from 0 unless given."""
    rows = [
        (
            ids[i] if ids else i,
            text,
            langs[i] if langs else "en",
            sources[i] if sources else "s",
            len(text or ""),
        )
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
