"""SimHash near-duplicate detection with pigeonhole blocks.

Each text gets a 64-bit fingerprint: a bit is set when it is set in more than
half of the hashes of the text's word shingles. Texts are linked when their
fingerprints differ in at most ``max_distance`` bits.

To find links without comparing all pairs, the 64 bits are cut into
``max_distance + 3`` blocks. A close pair leaves at least three of them
untouched, so the two fingerprints share the key made of some three blocks.
Fingerprints are joined on those keys, and each pair within a key is verified
by its Hamming distance. A key's fingerprints yield only the links that
connect them, not all pairs, and keys with many fingerprints are cut into
slices that meet in separate groups.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texts import prepare_workers, cut

BITS = 64
SEED = 42
#: Most fingerprints of one key that meet in one slice, and keys compared per group.
SLICE = 2000
GROUP_ROWS = 50_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, A-Z lower-cased (0 without words)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``: the fingerprint of each whole text."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprint(F.col(text)))


def block_masks(max_distance: int) -> list[int]:
    """Signed masks of every three blocks, of which a close pair must share one."""
    n = max_distance + 3
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def connect(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints under each key, as (fingerprint, smallest connected)."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order].view(np.uint64)
    root = np.arange(len(keys))
    step = 1
    near = np.flatnonzero(keys[:-1] == keys[1:])
    while near.size:
        close = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_distance]
        new = close[root[close] != root[close + step]]
        for a, b in zip(new.tolist(), (new + step).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while new.size and (root[root] != root).any():
            root = root[root]
        step += 1
        near = near[near + step < len(keys)]
        near = near[keys[near] == keys[near + step]]
    linked = np.flatnonzero(root != np.arange(len(root)))
    prints = prints.view(np.int64)
    return prints[linked], prints[root[linked]]


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) connecting all distinct ``fingerprint`` values within ``max_distance`` bits.

    Two fingerprints are connected by these pairs exactly when a chain of
    close fingerprints connects them.
    """
    prepare_workers(prints.sparkSession)
    masks = block_masks(max_distance)
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.table", "k.bits")
    crowded = cut(keyed.groupBy("table", "bits").count().filter(F.col("count") > SLICE))
    slices = F.coalesce(F.ceil(F.col("count") / SLICE), F.lit(1)).cast("int")
    # Each fingerprint of a crowded key is repeated once per slice.
    repeated = crowded.agg(F.sum(F.col("count") * (slices - 1))).first()[0] or 0
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    groups = max(1, (prints.count() * len(masks) + repeated) // GROUP_ROWS)
    met = (
        keyed.join(crowded, ["table", "bits"], "left")
        .withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            "fingerprint",
            F.xxhash64("table", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
        )
        .withColumn("part", F.pmod("key", F.lit(groups)))
    )

    def connected(group: pd.DataFrame) -> pd.DataFrame:
        a, b = connect(group["key"].to_numpy(), group["fingerprint"].to_numpy(), max_distance)
        return pd.DataFrame({"a": a, "b": b})

    return met.groupBy("part").applyInPandas(connected, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key among the documents reachable over
    links. Texts without words share fingerprint zero. Rows repeated with one
    key each get their own result row; null keys are kept and never become a
    component id unless no member has another. Extra columns are not read.
    """
    marked = cut(fingerprints(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), shingle)
                 .select("id", "fingerprint"))
    prints = cut(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(links(prints.select("fingerprint"), max_distance))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = cut(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return marked.join(classes, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
