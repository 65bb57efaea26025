"""Load behaviour the SQL comparisons do not cover: repeats, failures, resets, properties.

Small tables here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset
from ledgerline.operators.merge import scd2_adopt
from ledgerline.plans import loads, source_activity
from ledgerline.plans.params import next_load
from ledgerline.plans.reports import approx_distinct_keys_per_load
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import LOAD_LOG, SRC_DICT1, STAGE_DICT1
from ledgerline.sources.tables import Tables

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_modify_source_properties(spark):
    d = folder("sf0.01")
    t = Tables(spark, d)
    tables = {n: t[n] for n in ("src_facts", "src_dict1", "src_dict2")}
    at = dt.datetime(2026, 6, 1, 0, 0, 0)
    out = source_activity.modify_source(tables, at, seed=3, facts=300, dict1=5, dict2=5)
    before = {r["id"]: r for r in tables["src_facts"].collect()}
    after = {r["id"]: r for r in out["src_facts"].collect()}
    assert before.keys() == after.keys()
    changed = [i for i in after if after[i]["modified"] == at]
    assert len(changed) == 300
    d1 = {r["dict_id"] for r in tables["src_dict1"].collect()}
    d2 = {r["dict_id"] for r in tables["src_dict2"].collect()}
    for i in changed:
        assert after[i]["dict1_id"] in d1 and after[i]["dict2_id"] in d2
        assert len(after[i]["comments"]) == 255
        assert after[i]["created"] == before[i]["created"]
    for i in set(after) - set(changed):
        assert after[i] == before[i]
    assert out["src_dict1"].where(F.col("modified") == F.lit(at)).count() == 5
    new_d2 = {r["dict_id"]: r["dict_value"] for r in out["src_dict2"].collect()}
    old_d2 = {r["dict_id"]: r["dict_value"] for r in tables["src_dict2"].collect()}
    assert sum(new_d2[k] != old_d2[k] for k in old_d2) == 5
    # Same seed, other partitioning: the same round.
    again = source_activity.modify_source(
        {n: df.repartition(5) for n, df in tables.items()}, at, seed=3)
    assert sorted(map(tuple, again["src_facts"].collect())) == sorted(
        map(tuple, out["src_facts"].collect()))
    none = source_activity.modify_source(tables, at, seed=3, facts=0, dict1=0, dict2=0)
    assert none["src_facts"].where(F.col("modified") == F.lit(at)).count() == 0
    every = source_activity.modify_source(tables, at, seed=3, facts=10 ** 6, dict1=0, dict2=0)
    assert every["src_facts"].where(F.col("modified") == F.lit(at)).count() == len(before)


def test_scd2_adopt_rehash_keeps_equal_rows_open(spark):
    log = spark.createDataFrame([(1, "stage", 0, T0, "h"), (2, "stage", 0, T0 + dt.timedelta(days=1), "h")],
                                LOAD_LOG)
    c = T0 - dt.timedelta(days=3)
    stage = spark.createDataFrame([
        (1, "a", c, None, 1, "r1"), (1, "a2", c, None, 2, "r2"),   # newest equals source
        (2, "b", c, None, 1, "r3"),                                # changed at the source
        (3, "x", c, None, 1, "r4"),                                # gone from the source
    ], STAGE_DICT1)
    snap = spark.createDataFrame([(1, "a2", c, None), (2, "b2", c, None), (4, "n", c, None)], SRC_DICT1)
    at = T0 + dt.timedelta(days=5)
    rows = sorted((r["dict_id"], r["dict_value"], r["_valid_from"], r["_valid_to"]) for r in
                  scd2_adopt(stage, log, snap, ["dict_id"], ["dict_value", "created", "modified"],
                             at, "rehash").collect())
    assert rows == [
        (1, "a", T0, T0 + dt.timedelta(days=1)),
        (1, "a2", T0 + dt.timedelta(days=1), None),
        (2, "b", T0, at), (2, "b2", at, None),
        (3, "x", T0, at),
        (4, "n", at, None),
    ]


def test_initial_and_replace_twice_leave_one_copy(spark):
    d = folder("sf0.001")
    t = Tables(spark, d)
    load_id, at = next_load(t["load_log"])
    ds = loads.adopt_stage(spark, d)
    sources = loads.read_sources(spark, d)
    loads.initial_load(ds, sources, load_id, at)
    loads.initial_load(ds, sources, load_id + 1, at + dt.timedelta(hours=1))
    facts = ds.table("stage_facts")
    assert facts.count() == t["src_facts"].count()
    assert {r[0] for r in facts.select("_load_id").distinct().collect()} == {load_id + 1}
    assert ds.cursor("stage_facts") is None
    loads.replace_load(ds, "stage_dict1", sources["src_dict1"], load_id + 2, at + dt.timedelta(hours=2))
    loads.replace_load(ds, "stage_dict1", sources["src_dict1"], load_id + 3, at + dt.timedelta(hours=3))
    assert ds.table("stage_dict1").count() == t["src_dict1"].count()
    empty = spark.createDataFrame([], SRC_DICT1)
    loads.replace_load(ds, "stage_dict1", empty, load_id + 4, at + dt.timedelta(hours=4))
    back = ds.table("stage_dict1")
    assert back.count() == 0 and dict(back.dtypes)["modified"] == "timestamp_ntz"


def test_independent_loads_continue_after_failure(spark):
    d = folder("sf0.001")
    t = Tables(spark, d)
    load_id, at = next_load(t["load_log"])
    ds = loads.adopt_stage(spark, d)
    out = loads.independent_table_loads(
        ds, lambda n: loads.read_table(spark, d, n), ["src_dict1", "no_such_table", "src_facts"],
        load_id, at)
    got = {r["table_name"]: (r["status"], r["rows_written"]) for r in out.collect()}
    assert got == {"src_dict1": ("ok", t["src_dict1"].count()), "no_such_table": ("failed", 0),
                   "src_facts": ("ok", t["src_facts"].count())}
    assert ds.committed_load_ids() == {load_id, load_id + 2}


def test_clear_stage_resets_cursors_and_keeps_views(spark):
    d = folder("sf0.001")
    t = Tables(spark, d)
    load_id, at = next_load(t["load_log"])
    ds = loads.adopt_stage(spark, d)
    loads.clear_stage(ds, load_id, at)
    assert spark.table("stage_facts_a").count() == 0
    assert loads.table_cursor(ds, "stage_facts") is None
    assert ds.ledger().count() == t["load_log"].count() + 1   # the reset is one load
    # The next incremental load has no lower bound: every updated row comes back.
    loads.incremental_append(ds, loads.read_sources(spark, d), load_id + 1,
                             at + dt.timedelta(hours=1), tables=("src_facts",))
    assert ds.table("stage_facts").count() == t["src_facts"].where("modified IS NOT NULL").count()


def test_resume_takes_failed_attempt_rows_again(spark):
    d = folder("sf0.001")
    t = Tables(spark, d)
    load_id, at = next_load(t["load_log"])
    ds = StageDataset(spark, fresh_dir(spark, "resume"), loads.STAGE_SCHEMAS,
                      base_tables={n: t[n] for n in ("stage_facts", "stage_dict1", "stage_dict2")},
                      base_ledger=t["load_log"])
    sources = loads.read_sources(spark, d)
    # A failed attempt: data appended, no completed ledger row.
    ds.begin(load_id, at)
    ds.append("stage_facts", sources["src_facts"].where("modified IS NOT NULL"), load_id)
    loads.incremental_append(ds, sources, load_id + 1, at + dt.timedelta(hours=1),
                             tables=("src_facts",))
    first = ds.table("stage_facts").where(F.col("_load_id") == load_id + 1).count()
    assert first == loads.incremental_append_load_job(spark, d).count()
    loads.incremental_append(ds, sources, load_id + 2, at + dt.timedelta(hours=2),
                             tables=("src_facts",))
    assert ds.table("stage_facts").where(F.col("_load_id") == load_id + 2).count() == 0


def test_approx_distinct_keys_within_ten_percent(spark):
    d = folder("sf0.01")
    facts = Tables(spark, d)["stage_facts"]
    exact = {r["_load_id"]: r["n"] for r in
             facts.groupBy("_load_id").agg(F.countDistinct("id").alias("n")).collect()}
    for r in approx_distinct_keys_per_load(facts).collect():
        assert abs(r["approx_keys"] - exact[r["_load_id"]]) <= 0.1 * exact[r["_load_id"]]
        assert r["approx_keys"] >= 1
