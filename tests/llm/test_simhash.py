import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerline.llm import simhash
from ledgerline.llm.components import connected_components
from tests.llm.corpora import ODD_TEXTS, documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_matches_a_comparison_of_all_pairs(spark):
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [*ODD_TEXTS, None]
    for _ in range(15):
        base = random.choices(vocabulary, k=300)
        for _ in range(8):
            copy = list(base)
            copy[random.randrange(300)] = "Changed"
            texts.append(" ".join(copy))
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    expected = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [signed(p) for p in expected]
    assert [r.component_id for r in rows] == plain_components(expected)
    assert len({r.component_id for r in rows}) < len(texts) - 50


@pytest.mark.parametrize("slice_size", [5, 2000])
def test_crowded_keys_lose_no_link(spark, monkeypatch, slice_size):
    """Chains of one-bit steps: cutting a key into slices must not break them."""
    monkeypatch.setattr(simhash, "SLICE", slice_size)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 50)
    random.seed(1)
    prints = set()
    for _ in range(6):
        x = random.getrandbits(64)
        for _ in range(40):
            x ^= 1 << random.randrange(20)
            prints.add(x)
    prints = sorted(prints, key=signed)
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.links(table, 3)).collect()}
    expected = [signed(prints[i]) for i in plain_components(prints)]
    assert [found.get(signed(p), signed(p)) for p in prints] == expected


def test_crowded_keys_do_not_enlarge_groups(spark, monkeypatch):
    """All fingerprints share their upper half, so one key holds them all."""
    monkeypatch.setattr(simhash, "SLICE", 20)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 1000)
    monkeypatch.setattr(simhash, "connect", lambda keys, prints, _: (np.array([len(keys)]), np.array([0])))
    random.seed(2)
    table = spark.createDataFrame([(p,) for p in random.sample(range(1 << 32), 1200)], "fingerprint long")
    assert max(r.a for r in simhash.links(table, 3).collect()) < 2 * simhash.GROUP_ROWS


def test_every_close_pair_shares_a_mask():
    masks = np.array(simhash.block_masks(3))
    random.seed(9)
    for _ in range(2000):
        difference = sum(1 << b for b in random.sample(range(64), 3))
        assert (masks & np.int64(signed(difference)) == 0).any()


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_null_ids_and_empty_tables(spark):
    rows = simhash.near_duplicates(documents(spark, ["a b c", "a b c", "q"], ids=[None, 5, None])).collect()
    assert sorted(str(r.component_id) for r in rows) == ["5", "5", "None"]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
