"""Keep a stage up to date over many runs, each continuing from the last.

A run needs only the dataset's folder: its stage tables, ledger and cursor are read
from there, so another process can go on where the last one stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset, TableWrite
from ledgerline.operators.merge import incremental_delta
from ledgerline.plans.loads import STAGE_KEYS, STAGE_SCHEMAS


def open_dataset(spark: SparkSession, root: str) -> StageDataset:
    """The dataset kept in ``root``; an empty one if the folder is new."""
    return StageDataset(spark, root, STAGE_SCHEMAS)


def continue_loads(ds: StageDataset, source: DataFrame, at: dt.datetime,
                   table: str = "stage_facts", cursor: str = "modified") -> int:
    """Run the next load of ``table`` and return its load id.

    The first run appends the whole source.  Each later one appends the rows changed
    since the greatest ``cursor`` value staged that the stage lacks; the first of
    these has no lower bound.
    """
    loads = [r for r in ds.committed_writes(table) if r["disposition"] == "append"]
    load_id, at = ds.next_load(at)
    ledger = ds.ledger()
    ds.begin(load_id, at)
    old = ds.cursor(table)
    batch = source if not loads else incremental_delta(source, ds.table(table), ledger, old,
                                                       STAGE_KEYS[table], cursor)
    folder, rows, new = ds.append(table, batch, load_id, cursor=cursor)
    top = None
    if loads:
        if old is None:  # what the first run staged counts from now on
            old = ds.table(table).agg(F.max(cursor)).first()[0]
        top = max([v for v in (old, new) if v is not None], default=None)
    ds.commit(load_id, at, [TableWrite(table, "append", folder, rows, top)])
    return load_id


def rows_by_run(ds: StageDataset, table: str = "stage_facts") -> DataFrame:
    """All rows of ``table`` with ``run_no``, which counts its appending loads from 0."""
    loads = sorted(int(r["load_id"]) for r in ds.committed_writes(table) if r["disposition"] == "append")
    runs = ds.spark.createDataFrame([(load, run) for run, load in enumerate(loads)],
                                    "_load_id bigint, run_no int")
    return ds.table(table).join(F.broadcast(runs), "_load_id")
