"""The command line lists the jobs and runs one over a folder of tables."""

from __future__ import annotations

import os

from ledgerline import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("refresh_actual_views", "incremental_merge_load", "stream_current_state",
                 "scan_database_partitioned", "load_gap_report"):
        assert name in names


def test_runs_a_job(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["stage_count_report", folder]) == 0
    assert capsys.readouterr().out.strip() == "5"
