"""Library forms: generators, hints, producers, spec-driven loads, generic checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators.generate import generate_dimension, generate_fact
from ledgerline.operators.schema import apply_hints, evolve_schema
from ledgerline.plans import checks, loads, reports, runs
from ledgerline.plans.params import next_load
from ledgerline.sources import database, producer
from ledgerline.sources.tables import Tables

AT = dt.datetime(2026, 5, 1, 12, 0, 0)


def test_generate_dimension_and_fact(spark):
    dim = generate_dimension(spark, 10, AT)
    rows = sorted(dim.collect())
    assert [r["dict_value"] for r in rows] == [f"Value {i}" for i in range(1, 11)]
    assert {r["created"] for r in rows} == {AT - dt.timedelta(days=1)}
    assert all(r["modified"] is None for r in rows)
    parents = {"dict1_id": dim.select("dict_id"), "dict2_id": generate_dimension(spark, 3, AT)}
    facts = generate_fact(spark, 1000, parents, seed=4, at=AT)
    assert facts.count() == 1000
    assert facts.select("dict1_id").distinct().count() == 10
    assert {len(r[0]) for r in facts.select("comments").collect()} == {255}
    md5 = generate_fact(spark, 50, parents, seed=4, at=AT, text="md5")
    assert {len(r[0]) for r in md5.select("comments").collect()} == {32}
    again = generate_fact(spark.range(1).sparkSession, 1000, parents, seed=4, at=AT)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, facts.collect()))


def test_apply_hints_and_evolve_schema(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id bigint, modified string")
    hinted = apply_hints(df, {"modified": "timestamp_ntz", "note": "string"})
    assert dict(hinted.dtypes) == {"id": "bigint", "modified": "timestamp_ntz", "note": "string"}
    later = spark.createDataFrame([(3, "x")], "id bigint, source_note string")
    evolved = evolve_schema(df, later)
    assert evolved.columns == ["id", "modified", "source_note"]
    assert evolved.where("id = 1").first()["source_note"] is None


def test_producer_source_runs_in_partitions(spark):
    def produce(part, parts):
        for i in range(part, 20, parts):
            yield (i, f"v{i}", None)

    res = producer.Resource(produce, "dict_id bigint, dict_value string, modified string",
                            partitions=4, type_hints={"modified": "timestamp_ntz"})
    out = producer.custom_source(spark, {"dict1": res})["dict1"]
    assert out.rdd.getNumPartitions() == 4
    assert sorted(r["dict_id"] for r in out.collect()) == list(range(20))
    assert dict(out.dtypes)["modified"] == "timestamp_ntz"


def test_run_load_matches_named_append_job(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, tables_dir)
    load_id, at = next_load(t["load_log"])
    ds = loads.adopt_stage(spark, tables_dir)
    runs.run_load(ds, loads.read_sources(spark, tables_dir), runs.DEFAULT_SPECS[:2], load_id, at)
    got = ds.table("stage_facts").where(F.col("_load_id") == load_id)
    want = loads.incremental_append_load_job(spark, tables_dir)
    cols = ["id", "dict1_id", "dict2_id", "comments", "created", "modified", "_load_id"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.collect()))


def test_full_refresh_resets_only_chosen_cursors(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, tables_dir)
    load_id, at = next_load(t["load_log"])
    ds = loads.adopt_stage(spark, tables_dir)
    sources = loads.read_sources(spark, tables_dir)
    runs.run_load(ds, sources, runs.DEFAULT_SPECS[:2], load_id, at)
    assert ds.cursor("stage_dict1") is not None
    runs.full_refresh(ds, sources, runs.DEFAULT_SPECS[:1], load_id + 1, at + dt.timedelta(hours=1))
    assert ds.cursor("stage_facts") is None
    assert ds.cursor("stage_dict1") is not None
    assert ds.table("stage_facts").count() == t["src_facts"].count()


def test_generic_counts_checks_and_query(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, tables_dir)
    src = reports.table_counts({"a": t["src_dict1"], "b": t["src_dict2"]}, include=["a", "zz"])
    assert [tuple(r) for r in src.collect()] == [("a", t["src_dict1"].count())]
    doubled = reports.table_counts({"a": t["src_dict1"].unionByName(t["src_dict1"])})
    ok = {r["table_name"]: r["ok"] for r in
          reports.reconcile_counts(src, doubled, "multiple", factor=2).collect()}
    assert ok == {"a": True}
    nulls = {r["column_name"]: r["null_count"] for r in
             checks.check_not_null(t["src_facts"], ["id", "modified"]).collect()}
    assert nulls["id"] == 0
    assert nulls["modified"] == t["src_facts"].where("modified IS NULL").count()
    q = database.scan_query(spark, database.ParquetSource(tables_dir, prefix="src_"),
                            "SELECT * FROM src_dict1 ORDER BY dict_id LIMIT 3")
    assert q.count() == 3
