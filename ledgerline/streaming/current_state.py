"""Current state per key, maintained from the stage append history read as a stream.

State lives in two tables of a dataset in the shared folder, rewritten per
micro-batch to fresh folders and committed by a ledger row:

  current   the visible row per key, with its load time
  pending   rows whose load has no completed ledger row yet

Each batch joins its rows (plus the pending ones) to the ledger as it stands:
rows of committed loads compete with the current row of their key under the
view order (load time, then ``_load_id``, then ``_row_id``); the rest wait in
``pending``.  The order is total, so arrival order and batch boundaries do not
change the result, and exact copies collapse.  A batch replayed after a stop is
therefore folded again, which changes nothing.  A final pass with no new rows
settles pending rows whose loads committed after they arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.dataset import StageDataset, TableWrite
from ledgerline.operators.current import latest_per_key, view_order
from ledgerline.operators.ledger import committed_loads_snapshot
from ledgerline.plans.params import next_load
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import LOAD_LOG, STAGE_FACTS
from ledgerline.sources.tables import Tables
from ledgerline.streaming import file_stream, run_available

CURRENT = T.StructType(STAGE_FACTS.fields + [T.StructField("load_time", T.TimestampNTZType())])


def _state_dataset(spark: SparkSession, root: str) -> StageDataset:
    return StageDataset(spark, root, {"current": CURRENT, "pending": STAGE_FACTS},
                        schema_name="stream_state")


def fold_batch(state: StageDataset, batch: DataFrame, load_log: DataFrame, keys: list[str],
               load_id: int, at: dt.datetime) -> None:
    """Fold one batch of stage rows into the current state and commit it."""
    loads = committed_loads_snapshot(load_log)
    incoming = batch.select(*STAGE_FACTS.fieldNames()).unionByName(state.table("pending"))
    if incoming.isEmpty():
        # Nothing new and nothing waiting: record the batch, keep the state as is.
        state.commit(load_id, at, [])
        return
    joined = incoming.join(loads, incoming["_load_id"] == loads["load_id"], "left")
    ready = joined.where(F.col("load_id").isNotNull()).drop("load_id")
    waiting = joined.where(F.col("load_id").isNull()).drop("load_id", "load_time").dropDuplicates()
    candidates = state.table("current").unionByName(ready)
    current = latest_per_key(candidates, keys, view_order())
    writes = []
    for name, df in (("current", current), ("pending", waiting)):
        folder, rows = state.write_full(name, df, load_id, stamp=False)
        writes.append(TableWrite(name, "replace", folder, rows, None))
    state.commit(load_id, at, writes)


def stream_current_state(spark: SparkSession, stage_path: str, ledger_path: str,
                         state: StageDataset, base_load_id: int, at: dt.datetime,
                         checkpoint: str, keys: list[str] | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Run the stream over everything available, settle, and return the state.

    ``max_files`` bounds the files of one micro-batch.
    """
    keys = keys or ["id"]
    stream = file_stream(spark, STAGE_FACTS, stage_path, max_files)

    def ledger() -> DataFrame:
        return read_table_at(spark, ledger_path)

    def handle(batch: DataFrame, batch_id: int | None = None) -> None:
        # The newest state is the one with the latest time, so each step comes after the last.
        fold_batch(state, batch, ledger(), keys, *state.next_load(at, base_load_id))

    run_available(stream, handle, checkpoint, "current_state")
    handle(spark.createDataFrame([], STAGE_FACTS))
    return state.table("current").drop("load_time")


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    """The ledger as it stands now (re-read for every batch)."""
    return spark.read.schema(LOAD_LOG).parquet(path)


def stream_current_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = fresh_dir(spark, "stream-current")
    state = _state_dataset(spark, root)
    return stream_current_state(spark, t.path("stage_facts"), t.path("load_log"), state,
                                *next_load(t["load_log"]),
                                f"{root}/_checkpoint")

