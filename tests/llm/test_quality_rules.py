"""Text statistics against a brute-force count, and rules learned from made-up labels."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import STATISTICS, filter_documents, learn_rules, measured
from tests.llm import odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1
                for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated), sum(c in "!?" for c in text))


def compare(docs):
    rows = measured(docs, keep=["doc_id", "text"]).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r.statistics[s] for s in STATISTICS) == brute_force(r.text), r.doc_id


def test_statistics(spark, sf0001):
    compare(odd_rows.documents(spark))
    compare(odd_rows.table(spark, sf0001, "documents"))
    compare(odd_rows.empty(spark))


def test_rules_reject_what_labels_call_bad(spark):
    # Made-up junk: every word of each third text ends in stars.
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 == 0, F.concat_ws("*** ", *[F.md5(F.concat(F.col("id"), F.lit(f" {i}")))
                                                    for i in range(12)])).otherwise(
        F.concat_ws(" ", *[F.md5(F.concat(F.col("id"), F.lit(f" {i}"))) for i in range(12)]))
        .alias("text"), F.lit("own").alias("statistics"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    kept = filter_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}


def test_no_labels_reject_nothing(spark):
    docs = odd_rows.documents(spark)
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert learn_rules(measured(docs, keep=["doc_id"]), none).rules == []
