"""Rules of the ledger, cursors and row ids, with small made-up rows and hand-made answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.dataset import row_ids
from ledgerline.operators.history import run_starts
from ledgerline.operators.ledger import load_states
from ledgerline.plans import loads, reports, source_activity
from ledgerline.plans.current_state import refresh_actual_views_job
from ledgerline.plans.params import next_load
from ledgerline.sources.tables import Tables


def stage(spark, folder):
    return (loads.adopt_stage(spark, folder), loads.read_sources(spark, folder),
            *next_load(Tables(spark, folder)["load_log"]))


def test_one_completed_row_per_load(spark, sf0001):
    ds, sources, load_id, at = stage(spark, sf0001)
    loads.initial_load(ds, sources, load_id, at)
    assert ds.ledger().where((F.col("load_id") == load_id) & (F.col("status") == 0)).count() == 1


def test_cursors_survive_independent_and_replace_loads(spark, sf0001):
    ds, sources, load_id, at = stage(spark, sf0001)
    before = loads.table_cursor(ds, "stage_facts")
    loads.independent_table_loads(ds, sources.__getitem__, ["src_facts", "src_dict1"], load_id, at)
    newest = sources["src_facts"].agg(F.max("modified")).first()[0]
    assert loads.table_cursor(ds, "stage_facts") == max(before, newest)
    times = [r[0] for r in ds.ledger().where(F.col("load_id") >= load_id).where(
        "status = 0").select("inserted_at").collect()]
    assert len(set(times)) == 2
    loads.replace_load(ds, "stage_dict1", sources["src_dict1"], load_id + 2, at)
    assert loads.table_cursor(ds, "stage_dict1") == sources["src_dict1"].agg(
        F.max("modified")).first()[0]


def test_catch_up_twice_appends_nothing_more(spark, sf0001):
    ds, sources, load_id, at = stage(spark, sf0001)
    loads.catch_up_load(ds, sources, load_id, at)
    again = loads.catch_up_load(ds, sources, load_id + 1, at + dt.timedelta(days=1))
    assert [w.row_count for w in again.values()] == [0, 0]


def test_both_history_plans_agree_on_null_keys(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (7, 1, "a"), (7, 2, "a")],
                               "k int, t int, v string")
    starts = [sorted((str(r.k), r.t) for r in run_starts(df, ["k"], ["t"], ["v"], p).collect())
              for p in (False, True)]
    assert starts[0] == starts[1] == [("7", 1), ("None", 1), ("None", 2)]


def test_other_status_is_unknown(spark):
    log = spark.createDataFrame([(1, 0), (2, 1), (3, 5)], "load_id long, status int").withColumn(
        "inserted_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert {r.load_id: r.status for r in load_states(log).collect()} == {
        1: "committed", 2: "started", 3: "unknown"}


def test_rows_a_microsecond_apart_get_different_ids(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.000001",), ("2024-01-01 00:00:00.000002",)],
                               "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert df.select(row_ids(1, ["t"])).distinct().count() == 2


def test_unknown_names_and_missing_tables(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    assert reports.table_counts({"a": t["src_dict2"]}, include=["b"]).count() == 0
    assert source_activity.scan_source_tables({"a": t["src_dict2"]}, ["b"]).count() == 0
    for name in ("stage_facts", "stage_dict1"):
        t[name].write.parquet(f"{tmp_path}/{name}.parquet")
    assert refresh_actual_views_job(spark, str(tmp_path)).count() == 0  # no ledger: a warning
    t["load_log"].write.parquet(f"{tmp_path}/load_log.parquet")
    report = reports.reconcile_source_stage_counts_job(spark, str(tmp_path)).collect()
    assert [r.expected for r in report] == [0, 0, 0]
