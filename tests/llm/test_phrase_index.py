"""Benchmark phrases in documents against a brute-force search."""

from __future__ import annotations

import re

from ledgerline.llm import phrase_index
from tests.llm import odd_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list, items: dict) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        w, hit = words(text), set()
        n_words, n_hit, found = out.get(doc, (0, 0, set()))
        for n in sizes:
            for i in range(len(w) - n + 1):
                if items_ := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_
        out[doc] = (n_words + len(w), n_hit + len(hit), found)
    return {doc: (n, hit, sorted(found), bool(hit) and 20 * hit >= n)
            for doc, (n, hit, found) in out.items()}


def compare(docs, items):
    got = phrase_index.contamination(docs, items).where("doc_id is not null").collect()
    want = brute_force([(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None],
                       {r.item_id: r.text for r in items.collect() if r.item_id is not None})
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got}
    assert {k: (v, want[k]) for k, v in found.items() if v != want[k]} == {}
    assert len(got) == len(want)
    return want


def test_table(spark, sf001):
    want = compare(odd_rows.table(spark, sf001, "documents"),
                   odd_rows.table(spark, sf001, "benchmark"))
    assert any(v[3] for v in want.values())


def test_odd_rows(spark):
    docs = odd_rows.documents(spark)
    docs = docs.union(docs.where("doc_id = 0"))  # a repeated row with benchmark text
    base = odd_rows.prose(1, 120).split(" ")
    items = spark.createDataFrame(
        [(1, " ".join(base[10:40])), (2, " ".join(base[30:60]).upper()), (3, "ONE two"), (4, ""),
         (5, None), (None, "one two"), (6, "absent words here"), (7, "x " * 20),
         (1, " ".join(base[10:40]))], "item_id long, text string")
    compare(docs, items)
    clean = phrase_index.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert 0 not in {r.doc_id for r in clean.collect()}


def test_empty_tables(spark):
    docs, none = odd_rows.documents(spark), spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination(docs, none).where("n_hit > 0").count() == 0
    assert phrase_index.contamination(odd_rows.empty(spark), none).count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "the cat sat on a red mat"), (2, "red cats")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "mat cat")], "item_id long, text string")
    rows = docs.select("doc_id", phrase_index.words(docs["text"]).alias("w"))
    looked_up = phrase_index.with_rarest_term(phrase_index.phrases(items), rows)
    index = phrase_index.build_index(rows, looked_up.select("term").distinct(), "doc_id")
    assert [r.doc_id for r in phrase_index.proximity_matches(
        index, looked_up, "doc_id").collect()] == [1]
