"""Streams that go on after new files arrive, over tables stored as folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset
from ledgerline.session import fresh_dir
from ledgerline.sources.feed import parse_payload
from ledgerline.sources.schemas import LOAD_LOG, SRC_FACTS, STAGE_FACTS
from ledgerline.streaming.current_state import _state_dataset, stream_current_state
from ledgerline.streaming.incremental import stream_incremental_append


def test_current_state_keeps_files_that_arrive_later(spark):
    root = fresh_dir(spark, "restart")
    stage, log = f"{root}/stage_facts.parquet", f"{root}/load_log.parquet"
    day = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(i, "own", 0, day + dt.timedelta(days=i), "v") for i in (1, 2, 3)],
                          LOAD_LOG).write.parquet(log)
    state = _state_dataset(spark, f"{root}/state")
    want: dict[int, str] = {}
    for load, ids in ((1, [1, 2]), (2, [2, 3]), (3, [4])):
        rows = [(i, 1, 1, f"load {load}", day, None, load, f"r{load}{i}") for i in ids]
        spark.createDataFrame(rows, STAGE_FACTS).write.mode("append").parquet(stage)
        want |= {i: f"load {load}" for i in ids}
        got = stream_current_state(spark, stage, log, state, 1000, day, f"{root}/checkpoint")
        assert {r.id: r.comments for r in got.collect()} == want


def test_current_state_after_very_many_runs_without_new_files(spark):
    root = fresh_dir(spark, "many-runs")
    stage, log = f"{root}/stage_facts.parquet", f"{root}/load_log.parquet"
    day = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(i, "own", 0, day + dt.timedelta(days=i), "v") for i in (1, 2)],
                          LOAD_LOG).write.parquet(log)
    state = _state_dataset(spark, f"{root}/state")

    def run(checkpoint: str) -> dict:
        got = stream_current_state(spark, stage, log, state, 1000, day, f"{root}/{checkpoint}")
        return {r.id: r.comments for r in got.collect()}

    def arrive(load: int, ids: list[int]) -> None:
        rows = [(i, 1, 1, f"load {load}", day, None, load, f"r{load}{i}") for i in ids]
        spark.createDataFrame(rows, STAGE_FACTS).write.mode("append").parquet(stage)

    arrive(1, [1, 2])
    assert run("checkpoint") == {1: "load 1", 2: "load 1"}
    # What the closing step of the thousandth run leaves in the ledger.
    state.commit(2000, day + dt.timedelta(microseconds=1000), [])
    arrive(2, [2, 3])
    want = {1: "load 1", 2: "load 2", 3: "load 2"}
    assert run("checkpoint") == want
    assert run("new-checkpoint") == want  # all files once more


def test_payload_is_exactly_one_object(spark):
    # Payloads broken on purpose for this test.
    cases = {'{"id": 7}': True, ' {"id": 7}\n': True, "{}": True, '{"id": 7} trailing': False,
             '{"id":7}{"id":8}': False, '{"id":7},{"id":8}': False, "[1]": False, "": False,
             '{"id": ': False, "7": False}
    rows = parse_payload(spark.createDataFrame([(c,) for c in cases], "payload string"))
    assert {r.payload: r.ok for r in rows.select("payload", F.col("_is_object").alias(
        "ok")).collect()} == cases


def test_no_batch_is_lost_when_another_load_takes_the_next_id(spark):
    root = fresh_dir(spark, "taken-id")
    source, day = f"{root}/src_facts.parquet", dt.datetime(2026, 3, 2)
    ds = StageDataset(spark, f"{root}/stage", {"stage_facts": STAGE_FACTS})
    for i in (1, 2, 3):
        spark.createDataFrame([(i, 1, 1, "x", day, day), (None, 1, 1, "x", day, day)],
                              SRC_FACTS).write.mode("append").parquet(source)
        stream_incremental_append(spark, source, ds, 10, day, f"{root}/checkpoint")
        ds.commit(ds.next_load(day)[0], day, [])  # a load of another job
        assert sorted(r.id or 0 for r in ds.table("stage_facts").collect()) == list(range(i + 1))


def test_current_state_after_loads_with_higher_ids_and_earlier_times(spark):
    root = fresh_dir(spark, "earlier-times")
    stage, log = f"{root}/stage_facts.parquet", f"{root}/load_log.parquet"
    day = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(i, "own", 0, day + dt.timedelta(days=i), "v") for i in (1, 2, 3)],
                          LOAD_LOG).write.parquet(log)
    state = _state_dataset(spark, f"{root}/state")
    for load, (base, at) in enumerate([(100, day), (900, day - dt.timedelta(days=9)), (5, day)], 1):
        spark.createDataFrame([(load, 1, 1, "x", day, None, load, "r")],
                              STAGE_FACTS).write.mode("append").parquet(stage)
        got = stream_current_state(spark, stage, log, state, base, at, f"{root}/checkpoint")
        assert sorted(r.id for r in got.collect()) == list(range(1, load + 1))
