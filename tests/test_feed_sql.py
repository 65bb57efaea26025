"""Producer-feed jobs against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import feed
from tests.support import assert_same, duck_connection

CASES = [
    (feed.apply_type_hints_job, feed.APPLY_TYPE_HINTS_SQL),
    (feed.null_violation_counts_job, feed.NULL_VIOLATION_COUNTS_SQL),
    (feed.feed_schema_evolution_job, feed.FEED_SCHEMA_EVOLUTION_SQL),
    (feed.custom_feed_load_job, feed.CUSTOM_FEED_FACTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_connection(tables_dir)
    assert_same(job(spark, tables_dir), con, sql)


def test_validation_matches_sql(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck_connection(tables_dir)
    df = feed.validate_messages(feed.read_table(spark, tables_dir, "raw_feed")).select(
        "seq", "resource", "outcome", "reason")
    assert_same(df, con, feed.FEED_VALIDATION_SQL)
