"""Load and source-side jobs against their reference SQL.

Write jobs really write to a fresh folder under the session's checkpoint
folder and are compared on what they read back.
"""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import loads, runs, source_activity as sa
from tests.support import assert_same, duck_connection

CASES = [
    (loads.initial_load_job, loads.INITIAL_LOAD_FACTS_SQL),
    (loads.full_refresh_tables_job, loads.FULL_REFRESH_TABLES_SQL),
    (loads.catch_up_load_job, loads.CATCH_UP_FACTS_SQL),
    (loads.incremental_append_load_job, loads.INCREMENTAL_APPEND_FACTS_SQL),
    (loads.resume_after_failed_load_job, loads.INCREMENTAL_APPEND_FACTS_SQL),
    (loads.incremental_merge_load_job, loads.INCREMENTAL_MERGE_FACTS_SQL),
    (loads.replace_load_job, loads.REPLACE_LOAD_DICT1_SQL),
    (loads.scd2_load_dict2_job, loads.SCD2_LOAD_DICT2_SQL),
    (loads.scd2_adopt_appended_job, loads.SCD2_ADOPT_RETIRE_SQL),
    (loads.clear_stage_job, loads.CLEAR_STAGE_SQL),
    (loads.independent_table_loads_job, loads.INDEPENDENT_TABLE_LOADS_SQL),
    (runs.configured_load_job, runs.CONFIGURED_LOAD_SQL),
    (runs.upsert_delivery_job, runs.UPSERT_DELIVERY_SQL),
    (sa.modified_rows_job, sa.MODIFIED_ROWS_SQL),
    (sa.first_rows_by_key_job, sa.FIRST_ROWS_BY_KEY_SQL),
    (sa.scan_source_tables_job, sa.SCAN_SOURCE_TABLES_SQL),
    (sa.sample_fact_keys_job, sa.SAMPLE_FACT_KEYS_SQL),
    (sa.apply_fact_updates_job, sa.APPLY_FACT_UPDATES_SQL),
    (sa.insert_fact_rows_job, sa.INSERT_FACT_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_connection(tables_dir)
    assert_same(job(spark, tables_dir), con, sql)
