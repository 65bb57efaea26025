"""Report and check jobs against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import checks, reports
from tests.support import assert_same, duck_connection

CASES = [
    (reports.modified_row_counts_job, reports.MODIFIED_ROW_COUNTS_SQL),
    (reports.reconcile_source_stage_counts_job, reports.RECONCILE_SOURCE_STAGE_COUNTS_SQL),
    (reports.stage_count_report_job, reports.STAGE_COUNT_REPORT_SQL),
    (reports.cursor_watermark_job, reports.CURSOR_WATERMARK_SQL),
    (reports.load_summary_job, reports.LOAD_SUMMARY_SQL),
    (reports.uncommitted_rows_report_job, reports.UNCOMMITTED_ROWS_REPORT_SQL),
    (reports.ledger_anomalies_job, reports.LEDGER_ANOMALIES_SQL),
    (reports.schema_version_history_job, reports.SCHEMA_VERSION_HISTORY_SQL),
    (reports.load_gap_report_job, reports.LOAD_GAP_REPORT_SQL),
    (reports.versions_per_key_job, reports.VERSIONS_PER_KEY_SQL),
    (reports.update_batch_sizes_job, reports.UPDATE_BATCH_SIZES_SQL),
    (reports.stage_lag_report_job, reports.STAGE_LAG_REPORT_SQL),
    (reports.boundary_tie_rows_job, reports.BOUNDARY_TIE_ROWS_SQL),
    (reports.missed_late_updates_job, reports.MISSED_LATE_UPDATES_SQL),
    (reports.never_loaded_rows_job, reports.NEVER_LOADED_ROWS_SQL),
    (checks.orphan_fact_refs_job, checks.ORPHAN_FACT_REFS_SQL),
    (checks.duplicate_key_report_job, checks.DUPLICATE_KEY_REPORT_SQL),
    (checks.stage_exact_duplicates_job, checks.STAGE_EXACT_DUPLICATES_SQL),
    (checks.scd2_integrity_check_job, checks.SCD2_INTEGRITY_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_connection(tables_dir)
    assert_same(job(spark, tables_dir), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_stage_facts(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_connection(tables_dir)
    assert_same(checks.validate_stage_facts_job(spark, tables_dir), con,
                checks.VALIDATE_STAGE_FACTS_SQL)
