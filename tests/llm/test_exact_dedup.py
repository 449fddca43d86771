import hashlib

from ledgerline.llm import exact_dedup
from tests.llm.corpora import ODD_TEXTS, documents

TEXTS = [*ODD_TEXTS, "Same Text", "same text", "SAME TEXT", "É", "é", "one", None]


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_a_plain_grouping(spark):
    docs = documents(spark, TEXTS).withColumnsRenamed({"lang": "hash", "source": "keep_id"})
    for keep, pick in (("smallest", min), ("largest", max)):
        rows = exact_dedup.mark_duplicates(docs, keep=keep).collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            group = [i for i, t in enumerate(TEXTS) if normal(t) == normal(TEXTS[row.doc_id])]
            assert (row.keep_id, row.group_size, row.kept) == (pick(group), len(group), row.doc_id == pick(group))
            assert row.text_sha256 == hashlib.sha256(normal(TEXTS[row.doc_id]).encode()).hexdigest()


def test_one_row_of_each_group_stays_even_if_sent_twice(spark):
    docs = documents(spark, ["a", "A", "b", "b", "c", "d"], ids=[1, 2, 3, 3, None, 1])
    left = exact_dedup.deduplicate(docs)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == [("1", "a"), ("1", "d"), ("3", "b"), ("None", "c")]


def test_empty_table(spark):
    assert exact_dedup.deduplicate(documents(spark, [])).count() == 0
