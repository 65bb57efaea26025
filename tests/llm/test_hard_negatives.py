"""Hard negatives against a plain search; the odd vectors are made up for the tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as hn
from ledgerline.llm.strassen import multiply

ROWS = "vec_id long, embedding array<float>, label int"


def plain(rows, is_anchor) -> list[tuple]:
    """Each anchor against all rows, one pair after the other."""
    usable = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}

    def best(found):
        return sorted(found, key=lambda x: (-x[0], x[1]))[:5]

    out = []
    for i, v, label in usable:
        if not is_anchor(i):
            continue
        scores = [(sum(map(int.__mul__, v, u)), j, other == label) for j, u, other in usable if j != i]
        for ps, p, _ in best(s for s in scores if s[2]):
            inside = best(s for s in scores if not s[2] and 80 * ps <= 100 * s[0] <= 100 * ps)
            out += [(i, p, r, n, ps, ns) for r, (ns, n, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(0, 3, 2), (1, 1, 1), (33, 64, 129), (70, 65, 40), (200, 3, 200)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(5)
    for high in (2, 300, 1 << 28):
        a, b = rng.integers(-high, high, shape[:2]), rng.integers(-high, high, shape[1:])
        assert np.array_equal(multiply(a, b), a @ b)


def test_table_matches_a_plain_search(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    df = df.withColumn("label", F.when(F.col("vec_id") % 7 == 0, 3).otherwise(F.col("label")))
    want = plain([tuple(r) for r in df.collect()], lambda i: i % 20 == 0)
    assert want and sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 20 == 0).collect())) == want


def test_odd_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 9, 5).astype(float).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += rows[:40] + [rows[10]] * 200                                # repeated rows
    rows += [(i, v, (label + 1) % 3) for i, v, label in rows[:20]]      # repeated ids
    rows += [(900 + i, [1.0, 2.0, 3.0, 4.0, 5.0], i % 3) for i in range(60)]  # ties
    rows += [(1, None, 1), (2, [1.0] * 5, None), (3, [1.0, None, 1.0, 1.0, 1.0], 1), (4, [math.nan] * 5, 1),
             (5, [math.inf] * 5, 0), (7, [], 1), (10, [2.0], 2)]
    df = spark.createDataFrame(rows, ROWS).withColumn("score", F.lit("x")).withColumn("key", F.lit(1))
    want = plain(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 10 == 0).collect())) == want
    monkeypatch.setattr(hn, "CELL_ANCHORS", 9)       # a grid with several cells on both sides
    monkeypatch.setattr(hn, "CELL_CANDIDATES", 50)
    assert sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 10 == 0).collect())) == want


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], ROWS)
    assert hn.hard_negatives(df.limit(0), F.col("id") > 0).count() == 0
    assert hn.hard_negatives(df, F.col("id") > 9).count() == 0
    assert hn.hard_negatives(df, F.col("id") > 0).count() == 0  # no other label


def test_a_component_too_large_for_exact_products_takes_no_part(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2), (4, [3e30], 2)], ROWS)
    assert {r.negative_id for r in hn.hard_negatives(df, F.col("id") > 0).collect()} == {3}
