"""Operators on small hand-built tables, with odd rows, against brute-force answers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.core import row_hash
from ledgerline.operators import joins, sampling
from ledgerline.operators.current import actual_view, state_after
from ledgerline.operators.merge import incremental_delta, scd2_merge, update_by_key, upsert
from ledgerline.plans.checks import scd2_integrity_check
from ledgerline.plans.current_state import replay_upserts_in_order
from ledgerline.plans.reports import approx_distinct_keys_per_load, approx_load_latency_quantiles
from ledgerline.sources.schemas import LOAD_LOG, SRC_FACTS, STAGE_DICT2, STAGE_FACTS

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)


def t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def ledger(spark, rows):
    return spark.createDataFrame(
        [(i, "stage", s, at, "h1") for i, s, at in rows], LOAD_LOG)


def stage(spark, rows):
    """Rows (id, comments, modified, load id, row id)."""
    return spark.createDataFrame(
        [(i, 1, 2, c, T0, m, load, rid) for i, c, m, load, rid in rows], STAGE_FACTS)


# ----------------------------------------------------------------------------- views

def test_actual_view_follows_load_time_and_ignores_unfinished(spark):
    log = ledger(spark, [
        (10, 0, t(1)),
        (20, 0, t(3)),            # later id, later time
        (30, 0, t(2)),            # higher id, earlier time than 20
        (40, 1, t(4)),            # started only
        (50, 1, t(5)), (50, 0, t(6)),  # started, then completed
        (60, 0, t(7)), (70, 0, t(7)),  # equal completion times
    ])
    rows = stage(spark, [
        (1, "v10", None, 10, "a"), (1, "v20", t(0.5), 20, "b"), (1, "v30", t(9), 30, "c"),
        (2, "v10", None, 10, "d"), (2, "v40", t(1), 40, "e"),   # failed load uncovers v10
        (3, "v99", None, 99, "f"),                              # unknown load: key hidden
        (4, "v50", None, 50, "g"),
        (5, "v60", None, 60, "h"), (5, "v70", None, 70, "i"),   # tie on time: greater id
        (6, "dup", None, 10, "j"), (6, "dup", None, 10, "j"),   # exact copies count once
    ])
    got = {r["id"]: r["comments"] for r in actual_view(rows, log, ["id"]).collect()}
    assert got == {1: "v20", 2: "v10", 4: "v50", 5: "v70", 6: "dup"}


def test_state_after_excludes_later_commits(spark):
    log = ledger(spark, [(10, 0, t(1)), (20, 0, t(3)), (30, 0, t(2))])
    rows = stage(spark, [(1, "a", None, 10, "x"), (1, "b", None, 20, "y"), (1, "c", None, 30, "z")])
    assert [r["comments"] for r in state_after(rows, log, ["id"], 30).collect()] == ["c"]
    assert [r["comments"] for r in state_after(rows, log, ["id"], 20).collect()] == ["b"]
    assert state_after(rows, log, ["id"], 99).count() == 0


def test_replay_equals_loop_of_upserts(spark):
    rnd = random.Random(3)
    log_rows, stage_rows = [], []
    for load in range(1, 9):
        log_rows.append((load, 0 if load != 4 else 1, t(rnd.choice([1, 2, 3, 4]))))
        for key in rnd.sample(range(12), 5):
            for copy in range(rnd.choice([1, 1, 2])):
                stage_rows.append((key, f"k{key}l{load}c{copy}", None, load, f"r{load}{key}{copy}"))
    log = ledger(spark, log_rows)
    rows = stage(spark, stage_rows)
    replayed = {r["id"]: r["_row_id"] for r in replay_upserts_in_order(rows, log).collect()}
    # Brute force: apply committed loads one at a time in completion order.
    done = {}
    for load, status, at in log_rows:
        if status == 0:
            done[load] = max(done.get(load, at), at)
    table = {}
    for load in sorted(done, key=lambda i: (done[i], i)):
        batch = {}
        for key, _, _, lid, rid in stage_rows:
            if lid == load and (key not in batch or rid > batch[key]):
                batch[key] = rid
        table.update(batch)
    assert replayed == table


# ----------------------------------------------------------------------------- cursor

def test_incremental_delta_takes_ties_once_and_skips_null_cursor(spark):
    log = ledger(spark, [(1, 0, t(1)), (2, 1, t(2))])
    staged = stage(spark, [(1, "a", t(5), 1, "x"), (9, "z", t(6), 2, "y")])
    cursor = t(5)
    src = spark.createDataFrame([
        (1, 1, 2, "a", T0, t(5)),      # already staged at the boundary
        (2, 1, 2, "b", T0, t(5)),      # tie at the boundary, not staged
        (3, 1, 2, "c", T0, t(4)),      # behind the cursor
        (4, 1, 2, "d", T0, None),      # never updated
        (9, 1, 2, "z", T0, t(6)),      # staged only by an unfinished load
    ], SRC_FACTS)
    got = sorted(r["id"] for r in incremental_delta(src, staged, log, cursor, ["id"]).collect())
    assert got == [2, 9]
    no_bound = sorted(r["id"] for r in incremental_delta(src, staged, log, None, ["id"]).collect())
    assert no_bound == [2, 3, 9]


# ----------------------------------------------------------------------------- merges

def test_upsert_replaces_inserts_and_keeps_lineage(spark):
    target = stage(spark, [(1, "old", t(1), 10, "a"), (2, "keep", t(1), 10, "b")])
    delta = stage(spark, [(1, "new1", t(2), 20, "c"), (1, "new2", t(3), 20, "d"),
                          (3, "ins", t(2), 20, "e")])
    got = {r["id"]: (r["comments"], r["_load_id"]) for r in upsert(target, delta, ["id"]).collect()}
    assert got == {1: ("new2", 20), 2: ("keep", 10), 3: ("ins", 20)}


def test_update_by_key_can_set_null(spark):
    target = spark.createDataFrame([(1, 1, 2, "x", T0, None), (2, 1, 2, "y", T0, None)], SRC_FACTS)
    changes = spark.createDataFrame([(1, None)], "id bigint, comments string")
    out = {r["id"]: (r["comments"], r["modified"]) for r in
           update_by_key(target, changes, ["id"], ["comments"], "modified", F.lit(t(1)).cast(
               "timestamp_ntz")).collect()}
    assert out[1][0] is None and out[1][1] is not None
    assert out[2] == ("y", None)


def _hist(spark, rows):
    return spark.createDataFrame(rows, STAGE_DICT2)


def test_scd2_change_delete_revert(spark):
    def snap(rows):
        return spark.createDataFrame(rows, "dict_id bigint, dict_value string")

    h0 = _hist(spark, [])
    h1 = scd2_merge(h0, snap([(1, "A"), (2, "x")]), ["dict_id"], ["dict_value"], t(1), 1)
    h2 = scd2_merge(h1, snap([(1, "B")]), ["dict_id"], ["dict_value"], t(2), 2)
    h3 = scd2_merge(h2, snap([(1, "A")]), ["dict_id"], ["dict_value"], t(3), 3)
    rows = sorted((r["dict_id"], r["dict_value"], r["_valid_from"], r["_valid_to"])
                  for r in h3.collect())
    assert rows == [(1, "A", t(1), t(2)), (1, "A", t(3), None), (1, "B", t(2), t(3)),
                    (2, "x", t(1), t(2))]
    again = scd2_merge(h3, snap([(1, "A")]), ["dict_id"], ["dict_value"], t(4), 4)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, h3.collect()))
    empty = scd2_merge(h3, snap([]), ["dict_id"], ["dict_value"], t(5), 5)
    assert empty.where("_valid_to IS NULL").count() == 0


@pytest.mark.parametrize("by_position", [False, True])
@pytest.mark.parametrize("seed", [11, 12, 13])
def test_scd2_overlap_count_matches_pairs(spark, by_position, seed):
    rnd = random.Random(seed)
    rows = []
    for key in range(6):
        for _ in range(rnd.randint(1, 7)):
            start = rnd.randint(0, 10)
            end = rnd.choice([None, start + rnd.randint(-2, 6)])
            rows.append((key, "v", 1, t(start), None if end is None else t(end)))
    rows.append(rows[0])  # a row repeated in full counts twice
    got = {(r["dict_id"], r["problem"]): r["count"]
           for r in scd2_integrity_check(_hist(spark, rows), by_position=by_position).collect()}
    want = {}
    for key in range(6):
        mine = [r for r in rows if r[0] == key]
        good = [r for r in mine if r[4] is None or r[4] > r[3]]
        pairs = sum(1 for a, b in itertools.combinations(good, 2)
                    if (b[4] is None or a[3] < b[4]) and (a[4] is None or b[3] < a[4]))
        opened = sum(1 for r in mine if r[4] is None)
        bad = sum(1 for r in mine if r[4] is not None and r[4] <= r[3])
        for problem, n, floor in (("overlap", pairs, 0), ("multiple_open", opened, 1),
                                  ("bad_interval", bad, 0)):
            if n > floor:
                want[(key, problem)] = n
    assert got == want


# ----------------------------------------------------------------------------- sampling

def _brute_sample(spark, ids, n, seed):
    from ledgerline.functions.core import seeded_hash
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    ranked = df.select("id", seeded_hash(seed, F.col("id")).alias("h")).collect()
    return sorted(r["id"] for r in sorted(ranked, key=lambda r: (r["h"], r["id"]))[:n])


@pytest.mark.parametrize("n", [0, 1, 37, 500, 5000])
def test_sample_exact_both_paths(spark, monkeypatch, n):
    ids = list(range(1, 2001)) + [10_000_000 + i for i in range(50)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(7)
    want = _brute_sample(spark, ids, n, 5)
    got_small = sorted(r["id"] for r in sampling.sample_exact(df, "id", n, 5).collect())
    monkeypatch.setattr(sampling, "SMALL_SAMPLE", 0)
    got_large = sorted(r["id"] for r in sampling.sample_exact(df, "id", n, 5).collect())
    assert got_small == want == got_large
    assert len(got_large) == min(n, len(ids))


def test_dense_index_is_gapless_and_repeatable(spark):
    df = spark.createDataFrame([(i * 3 % 101, "x") for i in range(300)], "k bigint, v string")
    one = sorted((r["k"], r["_idx"]) for r in sampling.dense_index(df.repartition(5), ["k"]).collect())
    two = sorted((r["k"], r["_idx"]) for r in sampling.dense_index(df.repartition(2), ["k"]).collect())
    assert sorted(i for _, i in one) == list(range(300))
    assert [k for k, _ in sorted(one, key=lambda x: x[1])] == sorted(k for k, _ in one)
    assert sorted(i for _, i in two) == list(range(300))


def test_dense_index_splits_identical_rows(spark):
    # A third of the rows are one repeated row.
    rows = [(7, "same")] * 400 + [(i, f"v{i}") for i in range(800)]
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(4)
    out = sampling.dense_index(df, ["k", "v"])
    assert sorted(r["_idx"] for r in out.collect()) == list(range(1200))
    per_task = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 400


def test_assign_foreign_keys_uses_existing_keys(spark):
    rows = spark.createDataFrame([(i, None) for i in range(500)], "id bigint, ref bigint")
    parents = spark.createDataFrame([(k,) for k in (3, 8, 21, 55)], "dict_id bigint")
    a = sampling.assign_foreign_keys(rows.repartition(3), parents, "ref", "id", 9)
    b = sampling.assign_foreign_keys(rows.repartition(6), parents, "ref", "id", 9)
    got = {r["id"]: r["ref"] for r in a.collect()}
    assert set(got.values()) == {3, 8, 21, 55}
    assert got == {r["id"]: r["ref"] for r in b.collect()}


# ----------------------------------------------------------------------------- joins

def test_lookup_join_split_path_equals_plain_join(spark):
    # One hot key holds a third of the rows.
    facts = spark.createDataFrame([(i, 1 if i % 3 == 0 else 2 + i % 300) for i in range(30000)],
                                  "id bigint, ref bigint")
    dims = spark.createDataFrame([(k, f"d{k}") for k in range(0, 250)], "key bigint, val string")
    for how in ("left", "inner", "left_anti"):
        plain = facts.join(dims, facts["ref"] == dims["key"], how)
        split = joins.lookup_join(facts, dims, "ref", "key", how, max_broadcast_rows=0)
        assert joins.hot_keys(facts, "ref", fraction=1.0) == [1]
        assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


# ----------------------------------------------------------------------------- hashes, approximations

def test_row_hash_separates_null_positions_and_microseconds(spark):
    df = spark.createDataFrame([("a", None, T0), (None, "a", T0),
                                ("a", None, T0 + dt.timedelta(microseconds=1))],
                               "x string, y string, z timestamp_ntz")
    hashes = [r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()]
    assert len(set(hashes)) == 3


def test_approximations_within_bounds(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 4000), 1, 2, "c", T0, t(rnd.random() * 10), load, "r")
            for load in (1, 2) for _ in range(6000)]
    df = spark.createDataFrame(rows, STAGE_FACTS)
    exact = {load: len({r[0] for r in rows if r[6] == load}) for load in (1, 2)}
    for r in approx_distinct_keys_per_load(df).collect():
        assert abs(r["approx_keys"] - exact[r["_load_id"]]) <= 0.1 * exact[r["_load_id"]]
        assert r["row_count"] == 6000
    log = ledger(spark, [(1, 0, t(12)), (2, 0, t(13))])
    delays = sorted(((t(12) if r[6] == 1 else t(13)) - r[5]).total_seconds() for r in rows)
    for r in approx_load_latency_quantiles(df, log).collect():
        lo = delays[max(0, int((r["p"] - 0.01) * len(delays)) - 1)]
        hi = delays[min(len(delays) - 1, int((r["p"] + 0.01) * len(delays)))]
        assert lo <= r["delay_s"] <= hi


def test_changes_between_loads_edges(spark):
    from ledgerline.plans.current_state import changes_between_loads
    log = ledger(spark, [(10, 0, t(1)), (20, 0, t(2)), (30, 1, t(3))])
    rows = stage(spark, [(1, "a", None, 10, "x"), (1, "b", t(1), 20, "y"), (2, "c", None, 20, "z"),
                         (3, "d", None, 10, "w")])

    def run(a, b):
        return sorted((r["id"], r["change"]) for r in changes_between_loads(rows, log, a, b).collect())

    assert run(10, 20) == [(1, "updated"), (2, "added")]
    assert run(20, 10) == [(1, "updated"), (2, "removed")]
    assert run(10, 10) == []
    assert run(30, 20) == [(1, "added"), (2, "added"), (3, "added")]
    assert run(30, 30) == []


def test_audit_trail_with_one_hot_id(spark, monkeypatch):
    from ledgerline.plans.current_state import fact_audit_trail
    # One id holds a third of the rows; force the split path of the lookup join.
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_SAMPLE_FRACTION", 1.0)
    log = ledger(spark, [(load, 0, t(load)) for load in range(1, 31)] + [(99, 1, t(40))])
    rows = [(1, f"h{load}", None, load, f"r{n}") for load in range(1, 31) for n in range(10)]
    rows += [(k, "c", None, 1 + k % 30, "a") for k in range(2, 602)]
    rows += [(1, "late", None, 99, "zz")]
    assert joins.hot_keys(stage(spark, rows), "id") == [1]
    out = fact_audit_trail(stage(spark, rows), log).collect()
    current = {r["id"]: (r["_load_id"], r["_row_id"]) for r in out if r["is_current"]}
    assert current[1] == (30, "r9")
    assert len(current) == 601
    assert len(out) == len(rows)
    assert not [r for r in out if r["_load_id"] == 99 and r["is_current"]]


@pytest.mark.parametrize("by_position", [False, True])
def test_neighbours_both_plans_agree(spark, by_position):
    from ledgerline.operators.history import run_starts, with_neighbours
    rnd = random.Random(21)
    # Key 1 has a long history (a third of the rows); values repeat and return.
    rows = [(1, i, rnd.choice("aab")) for i in range(60)]
    rows += [(k, i, rnd.choice("ab")) for k in range(2, 32) for i in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string").repartition(3)
    nb = {(r["k"], r["t"]): (r["_prev_v"], r["_next_v"], r["_has_prev"], r["_has_next"])
          for r in with_neighbours(df, ["k"], ["t"], ["v"], by_position).collect()}
    starts = sorted((r["k"], r["t"], r["_first"]) for r in
                    run_starts(df, ["k"], ["t"], ["v"], by_position).collect())
    want_nb, want_starts = {}, []
    for k in sorted({r[0] for r in rows}):
        seq = sorted((t_, v) for kk, t_, v in rows if kk == k)
        for i, (t_, v) in enumerate(seq):
            prev = seq[i - 1][1] if i else None
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            want_nb[(k, t_)] = (prev, nxt, i > 0, i + 1 < len(seq))
            if i == 0 or prev != v:
                want_starts.append((k, t_, i == 0))
    assert nb == want_nb
    assert starts == sorted(want_starts)
