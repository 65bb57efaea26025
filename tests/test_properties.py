"""Properties over generated inputs: partition independence and history invariants.

All inputs are generated for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.current import actual_view
from ledgerline.operators.merge import scd2_merge
from ledgerline.plans.checks import scd2_integrity_check
from ledgerline.sources.schemas import LOAD_LOG, STAGE_DICT2, STAGE_FACTS

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

loads_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from([0, 0, 1]), st.integers(0, 4)),
    min_size=1, max_size=10)
rows_strategy = st.lists(
    st.tuples(st.integers(1, 5), st.integers(1, 7), st.sampled_from(["a", "b", "c"])),
    min_size=0, max_size=25)


def brute_view(ledger_rows, stage_rows):
    done = {}
    for load, status, hour in ledger_rows:
        if status == 0:
            at = T0 + dt.timedelta(hours=hour)
            done[load] = max(done.get(load, at), at)
    best = {}
    for key, load, rid in stage_rows:
        if load in done:
            rank = (done[load], load, rid)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, (key, load, rid))
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(ledger_rows=loads_strategy, stage_rows=rows_strategy)
def test_actual_view_matches_model_for_any_partitioning(spark, ledger_rows, stage_rows):
    log = spark.createDataFrame(
        [(load, "stage", status, T0 + dt.timedelta(hours=h), "h") for load, status, h in ledger_rows],
        LOAD_LOG)
    stage = spark.createDataFrame(
        [(k, 1, 2, "x", T0, None, load, rid) for k, load, rid in stage_rows], STAGE_FACTS)
    want = brute_view(ledger_rows, stage_rows)
    for parts in (1, 5):
        got = sorted((r["id"], r["_load_id"], r["_row_id"]) for r in
                     actual_view(stage.repartition(parts), log, ["id"]).collect())
        assert got == want


snapshots_strategy = st.lists(
    st.dictionaries(st.integers(1, 4), st.sampled_from(["p", "q", "r"]), max_size=4),
    min_size=1, max_size=5)


@SETTINGS
@given(snapshots=snapshots_strategy)
def test_scd2_history_never_overlaps_and_replay_is_stable(spark, snapshots):
    history = spark.createDataFrame([], STAGE_DICT2)
    for i, snap in enumerate(snapshots):
        frame = spark.createDataFrame(sorted(snap.items()), "dict_id bigint, dict_value string")
        history = scd2_merge(history, frame, ["dict_id"], ["dict_value"],
                             T0 + dt.timedelta(days=i), i + 1).checkpoint(eager=True)
    assert scd2_integrity_check(history).count() == 0
    last = spark.createDataFrame(sorted(snapshots[-1].items()), "dict_id bigint, dict_value string")
    again = scd2_merge(history, last, ["dict_id"], ["dict_value"],
                       T0 + dt.timedelta(days=len(snapshots)), 99)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, history.collect()))
    open_now = {(r["dict_id"], r["dict_value"]) for r in history.where("_valid_to IS NULL").collect()}
    assert open_now == set(snapshots[-1].items())
