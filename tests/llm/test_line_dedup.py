"""Repeated lines against all pairs of lines compared by brute force."""

from __future__ import annotations

import re
from ledgerline.llm.line_dedup import drop_repeated_lines, repeated_lines
from tests.llm import odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs: dict) -> dict:
    lines = [(k, i, WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), line)))
             for k, text in docs.items() for i, line in enumerate((text or "").split("\n"))]
    lines = [(*x, frozenset(x[2])) for x in sorted(x for x in lines if x[2])]
    out: dict = {}
    for j, (k, i, words, s) in enumerate(lines):
        for _, _, others, t in lines[:j]:
            if words == others or min(len(s), len(t)) >= 8 and (
                    100 * min(len(s), len(t)) >= 75 * max(len(s), len(t))) and (
                    100 * len(s & t) >= 75 * len(s | t)):
                out.setdefault(k, []).append(i)
                break
    return out


def compare(docs):
    want = brute_force({r.doc_id: r.text for r in docs.collect() if r.doc_id is not None})
    assert {r.doc_id: r.lines for r in repeated_lines(docs).collect()} == want
    return want


def test_table(spark, sf0001):
    assert compare(odd_rows.table(spark, sf0001, "documents"))


def test_odd_rows(spark):
    docs = odd_rows.documents(spark).where("length(text) < 50000 or text is null")
    gone = compare(docs)
    out = {r.doc_id: r for r in drop_repeated_lines(docs, removed="removed").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for key, text in texts.items():
        rest = None if text is None else "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in gone.get(key, []))
        assert out[key].text == rest and out[key].n_words == (None if key is None else "own")


def test_short_lines_repeat_only_word_for_word(spark):
    docs = spark.createDataFrame([
        (1, "All rights reserved.\n\n0 1\nok"), (2, "one\n\nall  rights reserved. \n1 0\n0 1 1"),
        (3, "All rights\nok\nok")], "doc_id long, text string")
    assert compare(docs) == {2: [2], 3: [1, 2]}
    out = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert out == {1: docs.first().text, 2: "one\n\n1 0\n0 1 1", 3: "All rights"}


def test_no_documents(spark):
    assert drop_repeated_lines(odd_rows.empty(spark)).count() == 0


def test_keys_of_text(spark):
    docs = spark.createDataFrame([
        ("b", "a b c d e f g h\nx\none two three four five six seven eight nine"),
        ("a", "ten one two three four five six seven eight\nx"),
        ("c", "h g f e d c b a")], "doc_id string, text string")
    assert compare(docs) == {"b": [1, 2], "c": [0]}
