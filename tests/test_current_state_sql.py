"""Current-state jobs against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import current_state as cs
from tests.support import assert_same, duck_connection

CASES = [
    (cs.committed_stage_rows_job, cs.COMMITTED_STAGE_ROWS_SQL),
    (cs.refresh_actual_views_job, cs.ACTUAL_FACTS_SQL),
    (cs.latest_by_cursor_job, cs.LATEST_BY_CURSOR_SQL),
    (cs.table_as_of_load_job, cs.TABLE_AS_OF_MIDDLE_LOAD_SQL),
    (cs.changes_between_loads_job, cs.CHANGES_MIDDLE_TO_LAST_LOAD_SQL),
    (cs.fact_audit_trail_job, cs.FACT_AUDIT_TRAIL_SQL),
    (cs.history_to_validity_intervals_job, cs.HISTORY_TO_VALIDITY_INTERVALS_SQL),
    (cs.versions_opened_per_load_job, cs.VERSIONS_OPENED_PER_LOAD_SQL),
    (cs.replay_upserts_in_order_job, cs.ACTUAL_FACTS_SQL),
    (cs.current_facts_enriched_job, cs.CURRENT_FACTS_ENRICHED_SQL),
    (cs.facts_per_dict1_job, cs.FACTS_PER_DICT1_SQL),
    (cs.orphan_current_facts_job, cs.ORPHAN_CURRENT_FACTS_SQL),
    (cs.source_stage_diff_job, cs.SOURCE_STAGE_DIFF_SQL),
    (cs.facts_with_dict2_as_of_job, cs.FACTS_WITH_DICT2_AS_OF_SQL),
    (cs.dict2_as_of_job, cs.DICT2_AS_OF_MIDDLE_LOAD_SQL),
    (cs.snapshot_diff_dict2_job, cs.SNAPSHOT_DIFF_DICT2_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_connection(tables_dir)
    assert_same(job(spark, tables_dir), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_position_plan_matches_sql(spark, monkeypatch, folder):
    # Treat every id as hot, so neighbours come from positions, not windows.
    from ledgerline.operators import joins
    from ledgerline.plans import loads
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.0)
    monkeypatch.setattr(joins, "HOT_MIN_SAMPLED", 0)
    monkeypatch.setattr(joins, "HOT_SAMPLE_FRACTION", 1.0)
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_connection(tables_dir)
    assert_same(cs.history_to_validity_intervals_job(spark, tables_dir), con,
                cs.HISTORY_TO_VALIDITY_INTERVALS_SQL)
    assert_same(cs.versions_opened_per_load_job(spark, tables_dir), con,
                cs.VERSIONS_OPENED_PER_LOAD_SQL)
    assert_same(loads.scd2_adopt_appended_job(spark, tables_dir), con, loads.SCD2_ADOPT_RETIRE_SQL)
