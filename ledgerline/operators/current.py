"""Current state of an append history: the newest committed row per key.

The actual view of a stage table keeps, per key, the row of a committed load
with the latest load time; ties go to the greater ``_load_id``, then the
greater ``_row_id``.  Load time decides, not ``modified`` and not load id
order, and a failed load uncovers the previous version instead of hiding the
key.

Top-1 per key is a ``row_number() == 1`` window, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it: each
task keeps one row per key before anything moves, so a key with many versions
does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.core import ts_lit
from ledgerline.operators.ledger import committed_loads_snapshot, committed_rows, load_time_of

def view_order() -> list[Column]:
    """Order that picks the visible row among committed candidates of one key."""
    return [F.col("load_time").desc(), F.col("_load_id").desc(), F.col("_row_id").desc()]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
            .where(F.col("_rank") == 1).drop("_rank"))


def actual_view(stage: DataFrame, load_log: DataFrame, keys: list[str],
                keep_load_time: bool = False) -> DataFrame:
    """The newest committed row per key of an append-history stage table."""
    rows = latest_per_key(committed_rows(stage, load_log), keys, view_order())
    return rows if keep_load_time else rows.drop("load_time")


def state_after(stage: DataFrame, load_log: DataFrame, keys: list[str],
                load_id: int) -> DataFrame:
    """The table as readers saw it right after committed load ``load_id``.

    Candidates are rows of committed loads whose load time is at or before
    that load's; loads committed later are excluded even with smaller ids.  An
    uncommitted ``load_id`` gives no rows.
    """
    cut = load_time_of(load_log, load_id)
    loads = committed_loads_snapshot(load_log)
    if cut is None:
        loads = loads.where(F.lit(False))
    else:
        loads = loads.where(F.col("load_time") <= ts_lit(cut))
    loads = F.broadcast(loads)
    rows = committed_rows(stage, load_log, loads)
    return latest_per_key(rows, keys, view_order()).drop("load_time")
