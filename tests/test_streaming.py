"""Streaming jobs: exactly-once appends across restarts, and equality with batch results."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from ledgerline.dataset import StageDataset
from ledgerline.plans.current_state import ACTUAL_FACTS_SQL
from ledgerline.plans.feed import FEED_VALIDATION_SQL
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import SRC_FACTS, STAGE_FACTS
from ledgerline.streaming import current_state, feed_validation, incremental
from tests.support import assert_same, duck_connection

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _fact(i, comment, modified):
    return (i, 1, 2, comment, T0, modified)


def test_incremental_stream_appends_each_version_once(spark):
    landing = fresh_dir(spark, "landing")
    root = fresh_dir(spark, "stream-test")
    ds = StageDataset(spark, root, {"stage_facts": STAGE_FACTS})
    m1, m2 = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    # Made-up rows: a never-updated row, a row sent twice in one file, a tie.
    first = [_fact(1, "a", None), _fact(2, "b", m1), _fact(2, "b", m1), _fact(3, "c", m1)]
    spark.createDataFrame(first, SRC_FACTS).coalesce(1).write.parquet(f"{landing}/f1")
    checkpoint = f"{root}/_checkpoint"
    incremental.stream_incremental_append(spark, f"{landing}/f1", ds, 100, T0, checkpoint)
    # Second delivery: everything again plus a new version of id 3.
    second = first + [_fact(3, "c2", m2)]
    spark.createDataFrame(second, SRC_FACTS).coalesce(1).write.parquet(f"{landing}/f2")
    ds2 = StageDataset(spark, root, {"stage_facts": STAGE_FACTS})
    incremental.stream_incremental_append(spark, f"{landing}/f2", ds2, 200, T0, checkpoint + "2")
    got = sorted((r["id"], r["comments"]) for r in ds2.table("stage_facts").collect())
    assert got == [(2, "b"), (3, "c"), (3, "c2")]


def test_incremental_stream_restart_skips_committed_batches(spark):
    landing = fresh_dir(spark, "landing")
    root = fresh_dir(spark, "stream-test")
    ds = StageDataset(spark, root, {"stage_facts": STAGE_FACTS})
    m1 = T0 + dt.timedelta(hours=1)
    rows = [_fact(i, f"x{i}", m1) for i in range(10)]
    spark.createDataFrame(rows, SRC_FACTS).coalesce(1).write.parquet(f"{landing}/in")
    checkpoint = f"{root}/_checkpoint"
    incremental.stream_incremental_append(spark, f"{landing}/in", ds, 100, T0, checkpoint)
    # Restart from the same checkpoint: nothing new is appended.
    incremental.stream_incremental_append(spark, f"{landing}/in", ds, 100, T0, checkpoint)
    assert ds.table("stage_facts").count() == 10
    # A new file lands in the same folder: three re-sent rows and one new version.
    m2 = T0 + dt.timedelta(hours=2)
    more = rows[:3] + [_fact(4, "x4b", m2)]
    spark.createDataFrame(more, SRC_FACTS).coalesce(1).write.mode("append").parquet(f"{landing}/in")
    incremental.stream_incremental_append(spark, f"{landing}/in", ds, 100, T0, checkpoint)
    got = sorted((r["id"], r["comments"]) for r in ds.table("stage_facts").collect())
    assert got == sorted([(i, f"x{i}") for i in range(10)] + [(4, "x4b")])


def test_current_state_stream_equals_actual_view(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck_connection(tables_dir)
    assert_same(current_state.stream_current_state_job(spark, tables_dir), con, ACTUAL_FACTS_SQL)


def test_current_state_independent_of_batches(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stage = spark.read.parquet(os.path.join(tables_dir, "stage_facts.parquet"))
    landing = fresh_dir(spark, "landing")
    # The same rows split into three files in a shuffled order, one copy repeated.
    parts = stage.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i, part in enumerate(parts + [parts[0]]):
        part.coalesce(1).write.parquet(f"{landing}/p{i}")
    root = fresh_dir(spark, f"state-{uuid.uuid4().hex[:6]}")
    state = current_state._state_dataset(spark, root)
    got = current_state.stream_current_state(
        spark, landing + "/p*", os.path.join(tables_dir, "load_log.parquet"), state, 500, T0,
        f"{root}/_checkpoint", max_files=1)
    con = duck_connection(tables_dir)
    assert_same(got, con, ACTUAL_FACTS_SQL)


def test_feed_validation_stream_matches_sql(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck_connection(tables_dir)
    assert_same(feed_validation.stream_feed_validation_job(spark, tables_dir), con,
                FEED_VALIDATION_SQL)


def test_incremental_stream_matches_sql_on_odd_tables(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck_connection(tables_dir)
    assert_same(incremental.stream_incremental_append_job(spark, tables_dir), con,
                incremental.STREAM_INCREMENTAL_APPEND_SQL)
