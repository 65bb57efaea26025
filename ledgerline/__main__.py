"""Run one job over a folder of Parquet tables: ``python -m ledgerline <job> <folder>``."""

from __future__ import annotations

import argparse
import sys

from ledgerline.plans import (checks, current_state, feed, loads, reports, runs, source_activity,
                              withdrawal)
from ledgerline.session import build_session
from ledgerline.sources import database
from ledgerline.streaming import current_state as stream_state
from ledgerline.streaming import feed_validation, incremental

MODULES = [current_state, reports, checks, loads, runs, withdrawal, source_activity, feed,
           database, incremental, stream_state, feed_validation]


def jobs() -> dict:
    """Every ``<name>_job(spark, tables_dir)`` of the package, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
