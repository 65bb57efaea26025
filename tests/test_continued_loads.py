"""Datasets that go on from run to run, and loads taken back; small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.plans.continued import continue_loads, open_dataset, rows_by_run
from ledgerline.plans.runs import upsert_delivery
from ledgerline.plans.withdrawal import WITHDRAW_LARGEST_LOAD_SQL, withdraw_load, withdraw_load_job
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import SRC_DICT2, SRC_FACTS
from tests.support import assert_same, duck_connection

DAY = dt.datetime(2026, 3, 2)


def day(n: int) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def facts(spark, modified: dict[int, int | None]):
    """One fact for each id, last changed on the given day."""
    return spark.createDataFrame([(i, 1, 1, f"{i} on {m}", DAY, None if m is None else day(m))
                                  for i, m in modified.items()], SRC_FACTS)


def test_runs_continue_from_the_last_one(spark):
    root = fresh_dir(spark, "continued")
    sources = [{1: None, 2: 5, 3: 1},          # all of it
               {1: 2, 2: 5, 3: 1},             # no lower bound yet: the change on day 2 counts
               {1: 3, 2: 5, 3: 5, 4: None},    # day 3 is too late, since day 5 was staged; a tie counts
               {1: 3, 2: 6, 3: 5, 4: 6}]
    for source in sources:
        continue_loads(open_dataset(spark, root), facts(spark, source), DAY)
    rows = rows_by_run(open_dataset(spark, root))
    got = {(r.run_no, r.id, r.modified and (r.modified - DAY).days) for r in rows.collect()}
    assert rows.count() == len(got)
    assert got == {(0, 1, None), (0, 2, 5), (0, 3, 1), (1, 1, 2), (2, 3, 5), (3, 2, 6), (3, 4, 6)}
    statuses = open_dataset(spark, root).ledger().groupBy("load_id").agg(F.count_if(F.col("status") == 0))
    assert [r[1] for r in statuses.collect()] == [1] * 4


def test_loads_started_together_get_their_own_ids(spark):
    root = fresh_dir(spark, "together")
    with ThreadPoolExecutor(4) as pool:
        ids = list(pool.map(lambda i: continue_loads(open_dataset(spark, root), facts(spark, {i: None}), DAY),
                            range(4)))
    assert len(set(ids)) == 4
    assert sorted(r.id for r in open_dataset(spark, root).table("stage_facts").collect()) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="in use"):
        open_dataset(spark, root).begin(ids[0], DAY)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawal_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(withdraw_load_job(spark, tables), duck_connection(tables), WITHDRAW_LARGEST_LOAD_SQL)


def test_a_withdrawn_load_is_taken_again(spark):
    ds = open_dataset(spark, fresh_dir(spark, "withdrawn"))
    continue_loads(ds, facts(spark, {1: None, 2: 1}), DAY)
    continue_loads(ds, facts(spark, {1: 2, 2: 1}), DAY)
    before, cursor = ds.table("stage_facts").collect(), ds.cursor("stage_facts")
    changed = facts(spark, {1: 2, 2: 4, 3: 3})
    bad = continue_loads(ds, changed, DAY)
    taken = {r.id for r in ds.table("stage_facts").where(F.col("_load_id") == bad).collect()}
    withdraw_load(ds, bad, *ds.next_load(DAY))
    assert sorted(ds.table("stage_facts").collect()) == sorted(before)
    assert ds.cursor("stage_facts") == cursor == day(2)
    again = continue_loads(ds, changed, DAY)
    assert {r.id for r in ds.table("stage_facts").where(F.col("_load_id") == again).collect()} == taken == {2, 3}
    withdraw_load(ds, 12345, *ds.next_load(DAY))  # unknown: nothing happens
    assert ds.table("stage_facts").count() == len(before) + 2


@pytest.mark.parametrize("later", [False, True])
def test_withdrawal_gives_back_the_old_history(spark, later):
    """Values that change, go, come and stay, with or without a load after the bad one."""
    snapshots = [{1: "a", 2: "b", 3: "c"}, {1: "bad", 3: "c", 4: "bad"}]
    snapshots += [{1: "new", 2: "new", 3: "c"}] if later else []

    def history(steps: list[int]):
        ds = open_dataset(spark, fresh_dir(spark, "history"))
        for i in steps:
            loads.scd2_load(ds, spark.createDataFrame(list(snapshots[i].items()), SRC_DICT2), i + 1, day(i))
        return ds

    ds = history(list(range(len(snapshots))))
    withdraw_load(ds, 2, *ds.next_load(day(9)))
    want = history([0, 2] if later else [0])
    assert sorted(map(str, ds.table("stage_dict2").collect())) == sorted(map(str, want.table("stage_dict2").collect()))


def test_a_load_whose_past_was_overwritten_stays(spark):
    ds = open_dataset(spark, fresh_dir(spark, "overwritten"))
    first = continue_loads(ds, facts(spark, {1: None}), DAY)
    loads.replace_load(ds, "stage_facts", facts(spark, {1: 1}), *ds.next_load(DAY))
    with pytest.raises(ValueError, match="in full"):
        withdraw_load(ds, first, *ds.next_load(DAY))


def test_a_delivery_in_any_order_and_division_gives_one_result(spark):
    values = [(7, 1, 1, "a", DAY, day(3)), (7, 2, 1, "b", DAY, day(3)), (7, 2, 1, "b", day(1), day(3)),
              (7, 3, 1, "late", DAY, day(1)), (7, 1, 1, "a", DAY, day(3)), (8, 1, None, None, DAY, day(1))]
    results = []
    for rows, parts in ((values, 1), (values[::-1], 5)):
        ds = open_dataset(spark, fresh_dir(spark, "delivery"))
        loads.replace_load(ds, "stage_facts", facts(spark, {7: 9, 9: 1}), *ds.next_load(DAY))
        delivery = spark.createDataFrame(rows, SRC_FACTS).repartition(parts)
        for _ in range(2):  # the second time, nothing changes
            got = upsert_delivery(ds, delivery, *ds.next_load(DAY)).select(*SRC_FACTS.fieldNames())
            results.append(sorted(map(tuple, got.collect())))
    best = max(values[:3], key=lambda r: (hashlib.sha256(f"{r[1]}|{r[2]}|{r[3]}".encode()).hexdigest(), r[4]))
    assert results == [[best, values[-1], (9, 1, 1, "9 on 1", DAY, day(1))]] * 4
