"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import re

import pytest

from ledgerline.llm.near_duplicates import components, drop_near_duplicates, near_duplicate_groups
from tests.llm import odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs: dict) -> dict:
    sets = {k: shingles(v) for k, v in docs.items()}
    group = {k: k for k in docs}
    keys = sorted(docs)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if not sets[a] or not 75 * len(sets[b]) <= 100 * len(sets[a]) <= 134 * len(sets[b]):
                continue
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in docs}


def compare(docs):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows)


def test_groups_of_odd_rows(spark):
    docs = odd_rows.documents(spark)
    compare(docs)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {0, 4, 6, 7, None} <= {r.doc_id for r in kept.collect()}


def test_a_key_with_two_texts(spark):
    """Its longer text counts, and the links of other documents don't suffer."""
    base, other = odd_rows.prose(1, 80), odd_rows.prose(2, 90)
    texts = [(1, base), (1, other), (5, base), (6, odd_rows.edited(base, 3, 1)), (7, odd_rows.edited(other, 4, 1))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == {1: 1, 5: 5, 6: 5, 7: 1}


def test_groups_of_table(spark, sf0001):
    compare(odd_rows.table(spark, sf0001, "documents"))


def test_no_documents(spark):
    assert near_duplicate_groups(odd_rows.empty(spark)).count() == 0


@pytest.mark.parametrize("n", [2, 50])
def test_a_chain_is_one_component(spark, n):
    edges = spark.createDataFrame([(i + 1, i) for i in range(n)], "a long, b long").repartition(7)
    assert {(r.id, r.component) for r in components(edges).collect()} == {
        (i, 0) for i in range(1, n + 1)}
