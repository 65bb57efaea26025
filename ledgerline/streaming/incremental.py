"""Continuous incremental load: source changes appended to the stage exactly once.

Source rows arrive as a file stream.  Rows never updated (NULL ``modified``)
are skipped.  Each micro-batch becomes one load with the next free id, whatever
ids other loads took in the meantime.  Its distinct ``(id, modified)`` versions
that no committed stage row has are appended as that load's partition, and a
ledger row commits it.  A replayed batch, or rows delivered twice in one batch or
across batches and restarts, therefore add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset, TableWrite
from ledgerline.functions.core import ts_lit
from ledgerline.operators.ledger import committed_rows
from ledgerline.plans.params import next_load
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import SRC_FACTS, STAGE_FACTS
from ledgerline.sources.tables import Tables
from ledgerline.streaming import file_stream, run_available


def stream_incremental_append(spark: SparkSession, source_path: str, ds: StageDataset,
                              base_load_id: int, at: dt.datetime, checkpoint: str,
                              table: str = "stage_facts", keys: tuple[str, ...] = ("id",),
                              cursor: str = "modified") -> None:
    """Append every changed source version to ``table`` exactly once."""
    source = file_stream(spark, SRC_FACTS, source_path)
    changes = source.where(F.col(cursor).isNotNull())
    join_keys = list(keys) + [cursor]

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = batch.dropDuplicates(join_keys).persist()
        low = versions.agg(F.min(cursor)).first()[0]
        if low is None:
            versions.unpersist()
            return
        staged = (committed_rows(ds.table(table).where(F.col(cursor) >= ts_lit(low)),
                                 ds.ledger()).select(*join_keys).distinct())
        same = [versions[c].eqNullSafe(staged[c]) for c in join_keys]
        fresh = versions.join(staged, same, "left_anti")
        load_id, when = ds.next_load(at, base_load_id)
        ds.begin(load_id, when)
        folder, rows, top = ds.append(table, fresh, load_id, cursor=cursor)
        ds.commit(load_id, when, [TableWrite(table, "append", folder, rows, top)])
        versions.unpersist()

    run_available(changes, handle, checkpoint, f"incremental_{table}")


def stream_incremental_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the source fact table into an empty stage; return the appended versions."""
    t = Tables(spark, tables_dir)
    root = fresh_dir(spark, "stream-stage")
    ds = StageDataset(spark, root, {"stage_facts": STAGE_FACTS})
    load_id, at = next_load(t["load_log"])
    stream_incremental_append(spark, t.path("src_facts"), ds, load_id, at, f"{root}/_checkpoint")
    return ds.table("stage_facts").select(*SRC_FACTS.fieldNames())


STREAM_INCREMENTAL_APPEND_SQL = """
SELECT * FROM src_facts WHERE modified IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, modified ORDER BY comments) = 1
"""
