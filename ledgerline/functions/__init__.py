"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from ledgerline.functions.core import (
    micros_between, row_hash, seeded_hash, ts_lit, rows_differ,
)

__all__ = ["micros_between", "row_hash", "seeded_hash", "ts_lit", "rows_differ"]
