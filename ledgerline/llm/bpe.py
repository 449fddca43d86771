"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

A merge can only join two neighbouring symbols if some vocabulary token holds
that pair. Wherever a text has a pair that no token holds, every encoding must
break, so the text can be cut there, the fragments encoded on their own and
their ids concatenated. White space is such a cut for vocabularies whose
splitter drops it; inside words, the rare pairs are. Fragments repeat far more
often than texts, so each Python worker keeps the ids of those it has seen.

Ids are stored packed, as little-endian unsigned 32-bit integers in a binary
column, the form training shards use.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ledgerline.llm.texts import prepare_workers

#: Fragments a worker remembers before it drops those unused since the last time; this bounds memory, not results.
REMEMBERED = 150_000
#: The first combining character; letters before it are normalised already.
COMBINING = "\u0300"
#: How byte-level vocabularies write each byte: visible characters as themselves, others from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
SYMBOLS = [chr(b) if b in _VISIBLE else chr(256 + _HIDDEN.index(b)) for b in range(256)]


class _Remembered(dict):
    """A dict that computes missing values and forgets those not asked for lately."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class FragmentEncoder:
    """Encodes like the tokenizer described by ``spec`` (its JSON text).

    Supports BPE vocabularies with an end-of-word suffix whose splitter drops
    white space. Added tokens found in a text become their own ids.
    """

    def __init__(self, spec: str):
        described = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        model = described["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        tokens = [(t.removesuffix(self.suffix), t.endswith(self.suffix)) for t in vocab]
        #: Neighbouring symbols held by some token, inside it and at a word's end.
        self.inside = {p for t, ends in tokens for p in zip(t, t[1:-1] if ends else t[1:])}
        self.at_end = {(t[-2], t[-1]) for t, ends in tokens if ends and len(t) > 1}
        blank = "Ġ"  # how byte-level vocabularies write a blank
        if model["type"] != "BPE" or not self.suffix or any(blank in p for p in self.inside | self.at_end):
            raise ValueError("needs a BPE vocabulary with word ends and without white space")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(vocab=vocab, merges=merges)
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        #: Whether words are lower-cased and runs of letters kept together, so that plain words need no splitter.
        self.plain = self._words("AÉz,") == ["aÃ©z", ","]
        self.chunks = _Remembered(self._encode_chunk)
        self.fragments = _Remembered(self._encode_fragment)

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def split(self, word: str) -> list[tuple[str, bool]]:
        """Cut a word at each pair no token holds; with each fragment, whether it ends the word."""
        last = len(word) - 1
        if self.inside.issuperset(zip(word, word[1:-1])) and (last < 1 or (word[-2], word[-1]) in self.at_end):
            return [(word, True)]
        held = [(word[i - 1], word[i]) in (self.at_end if i == last else self.inside) for i in range(1, len(word))]
        edges = [0, *(i for i, whole in enumerate(held, 1) if not whole), len(word)]
        return [(word[a:b], b == len(word)) for a, b in zip(edges, edges[1:])]

    def _encode_fragment(self, fragment: tuple[str, bool]) -> bytes:
        text, ends_word = fragment
        model = self.tokenizer.model if ends_word else self.inner
        return array("I", [t.id for t in model.tokenize(text)]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        fragments = self.split(word)
        if len(fragments) == 1:
            return self._encode_fragment(fragments[0])
        return b"".join(map(self.fragments.__getitem__, fragments))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Ids of a stretch of text without ASCII white space."""
        text = chunk.decode()
        if self.plain:
            lower = text.lower()
            if lower.isalpha() and (text.isascii() or max(text) < COMBINING):
                return self._encode_word("".join(map(SYMBOLS.__getitem__, lower.encode())))
            # Between a letter and a closing mark lies a certain cut.
            if text[-1] in ".,;:!?" and text[:-1].isalpha():
                return self.chunks[chunk[:-1]] + self.chunks[chunk[-1:]]
        out = []
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                out.append(array("I", [self.added[part]]).tobytes())
            elif part:
                out += map(self._encode_word, self._words(part))
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text (none for null or empty)."""
        return b"".join(map(self.chunks.__getitem__, (text or "").encode().split()))


class Decoder:
    """Decodes like the tokenizer described by ``spec``, special tokens included."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def decode(self, packed: bytes | None) -> str:
        """Text of packed ids (empty for null)."""
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def encoder(spec: str) -> FragmentEncoder:
    """The encoder of this process; workers keep it between tasks."""
    return FragmentEncoder(spec)


@lru_cache(maxsize=1)
def decoder(spec: str) -> Decoder:
    """The decoder of this process."""
    return Decoder(spec)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``: the packed token ids of each whole text.

    Null and empty texts get no ids (an empty binary). Every row is encoded on
    its own: repeated rows, null keys, extra columns and empty tables pass through.
    """
    spec = _spec(docs, tokenizer_file)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(spec.value).encode)

    # Declared nondeterministic so that Spark does not encode again for each use of the ids.
    return docs.withColumn(out, encoded.asNondeterministic()(F.col(text)))


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text that packed ids stand for (empty for null)."""
    spec = _spec(encoded, tokenizer_file)

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(decoder(spec.value).decode)

    return encoded.withColumn(out, decoded(F.col(ids)))


def n_tokens(packed: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(packed) / 4).cast("long")


def _spec(df: DataFrame, tokenizer_file: str):
    """The tokenizer's description, a file of fixed size, sent to the executors once."""
    prepare_workers(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())
