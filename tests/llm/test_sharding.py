"""Sharding: against a plain rendezvous choice, weights, growth and odd rows (made up here)."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import sharding
from ledgerline.session import fresh_dir


def placed(df, keys, weights) -> list:
    return sharding.with_shards(df, keys, weights).collect()


def assert_gapless(rows) -> None:
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_documents_match_a_plain_reading(spark, sf0001):
    rows = sharding.sharded_documents(spark, sf0001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in
             spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]))
        assert r.law == "key" and 0 <= r.shard < 40
        assert r.grown_shard in (r.shard, 40)
    assert_gapless(rows)


def test_choice_ignores_order_partitions_and_other_rows(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    first = {r.k: r.shard for r in placed(df, ["k"], [1.0] * 7)}
    again = placed(df.where("k % 3 = 0").orderBy(F.desc("k")).repartition(5)
                   .withColumn("k", F.col("k").cast("int")), ["k"], [1.0] * 7)
    assert all(first[r.k] == r.shard for r in again)


def test_shares_follow_weights_and_growth_moves_only_into_the_new_shard(spark):
    n, weights = 40_000, [1.0, 2.0, 0.0, 5.0]
    both = spark.range(n).select(sharding.shard_of(["id"], weights).alias("old"),
                                 sharding.shard_of(["id"], [*weights, 2.0]).alias("new")).collect()
    counts = Counter(r.old for r in both)
    assert set(counts) == {0, 1, 3}
    for shard, share in ((0, 1 / 8), (1, 2 / 8), (3, 5 / 8)):
        assert abs(counts[shard] / n - share) < 0.015
    assert {r.new for r in both if r.new != r.old} == {4}
    assert abs(sum(r.new == 4 for r in both) / n - 0.2) < 0.015


def test_odd_rows(spark):
    # Made up: NULL and repeated keys, equal rows, an empty and a long text, clashing names.
    rows = [(None, "a", 9, 9), (None, "a", 9, 9), (1, "", 9, 9), (1, None, 9, 9), (2, "x" * 3_000_000, 9, 9)]
    df = spark.createDataFrame(rows + [(5, "hot", 9, 9)] * 3000, "k long, text string, slot int, shard int")
    got = placed(df, ["k"], [1.0] * 3)
    assert sorted((r.k or 0, r.text or "") for r in got) == sorted((k or 0, t or "") for k, t, _, _ in df.collect())
    assert len({r.shard for r in got if r.k == 5}) == len({r.shard for r in got if r.k is None}) == 1
    assert_gapless(got)
    empty = sharding.with_shards(df.limit(0), ["k", "text"], [1.0])
    assert empty.count() == 0 and empty.columns == ["k", "text", "shard", "slot"]
    with pytest.raises(ValueError):
        sharding.shard_of(["k"], [0.0])


def test_written_shards_hold_all_records_in_order(spark):
    df = spark.range(1000).withColumn("text", F.concat(F.lit("t"), F.col("id")))
    shards = sharding.with_shards(df, ["id"], [1.0] * 4)
    path = fresh_dir(spark, "written-shards")
    sharding.write_shards(shards, path, records_per_file=50)
    back = spark.read.parquet(path).withColumn("file", F.input_file_name())
    assert sorted((r.id, r.text) for r in back.collect()) == sorted(map(tuple, df.collect()))
    one = back.where("shard = 2").groupBy("file").agg(F.min("slot"), F.max("slot"), F.count("*"))
    assert all(high - low + 1 == n for _, low, high, n in one.collect())
