"""Row counts after appending and upserting loads; small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans.continued import open_dataset
from ledgerline.plans.count_rules import counts_after_load, load_changes
from ledgerline.plans.loads import initial_load
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import SRC_DICT1, SRC_DICT2, SRC_FACTS

OLD, NEW = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def sources(spark, changed: set[int]):
    """Four facts, two rows of dict1 and three of dict2; those in ``changed`` have a new time."""
    at = lambda i: NEW if i in changed else OLD if i % 2 else None
    return {
        "src_facts": spark.createDataFrame([(i, 1, 1, "x", OLD, at(i)) for i in range(4)], SRC_FACTS),
        "src_dict1": spark.createDataFrame([(i, "x", OLD, at(i)) for i in range(2)], SRC_DICT1),
        "src_dict2": spark.createDataFrame([(i, "x") for i in range(3)], SRC_DICT2)}


def loaded(spark, mode: str, loads: int):
    ds = open_dataset(spark, fresh_dir(spark, "counts"))
    initial_load(ds, sources(spark, set()), *ds.next_load(OLD))
    changed = sources(spark, {0, 2, 3})
    for _ in range(loads):
        load_changes(ds, changed, mode, NEW)
    rows = counts_after_load(ds, changed, NEW, mode).collect()
    return ds, {r.object_name: (r.rule, r.expected, r.actual, r.ok) for r in rows}


@pytest.mark.parametrize("mode,facts,dict1", [
    ("append", ("source plus changed", 7, 7, True), ("source plus changed", 3, 3, True)),
    ("merge", ("equal", 4, 4, True), ("equal", 2, 2, True))])
def test_counts_follow_the_rule(spark, mode, facts, dict1):
    ds, got = loaded(spark, mode, 1)
    assert got == {"facts": facts, "dict1": dict1, "dict2": ("multiple of source", 6, 6, True),
                   "facts_a": ("equal", 4, 4, True), "dict1_a": ("equal", 2, 2, True),
                   "dict2_a": ("equal", 3, 3, True)}
    open_ = ds.table("stage_dict2").where("_valid_to IS NULL").count()
    assert open_ == (3 if mode == "merge" else 6)


def test_a_mismatch_is_reported(spark):
    _, got = loaded(spark, "merge", 2)  # one snapshot of dict2 too many
    assert got["dict2"] == ("multiple of source", 6, 9, False)
    assert got["facts"][3] and got["dict2_a"][3]
