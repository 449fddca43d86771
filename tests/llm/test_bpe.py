import random

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import bpe
from ledgerline.llm.jobs import tokenizer_file
from tests.llm.corpora import ODD_TEXTS, documents


def test_ids_and_text_equal_the_tokenizers_library(spark):
    random.seed(3)
    letters = "abcdefghijklmnop éßñ.,'-0123 \n\tABC'"
    texts = [*ODD_TEXTS, *("".join(random.choices(letters, k=300)) for _ in range(60))]
    library = Tokenizer.from_file(tokenizer_file())
    encoded = bpe.encode(documents(spark, texts), tokenizer_file())
    rows = bpe.decode(encoded, tokenizer_file()).withColumn("n", bpe.n_tokens(encoded["token_ids"])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_are_cut_where_no_token_holds_the_pair():
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = bpe.FragmentEncoder(f.read())
    fragments = encoder.split("theqzxqvthe")
    assert "".join(text for text, _ in fragments) == "theqzxqvthe"
    assert len(fragments) > 1
    assert [ends for _, ends in fragments] == [False] * (len(fragments) - 1) + [True]


def test_empty_table(spark):
    assert bpe.encode(documents(spark, []), tokenizer_file()).count() == 0
