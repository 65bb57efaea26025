"""Spec-driven loads: one load id over many tables, each by its own disposition.

``run_load`` is the general form of the named load jobs: every table in
``specs`` is extracted (in full, or by cursor), written by its disposition
(or by one passed for the whole run, which overrides the specs), and the
load is committed by one ledger file.  ``full_refresh`` discards the chosen
tables' data and cursors and reloads them in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset, TableWrite, row_ids
from ledgerline.functions.core import ts_lit
from ledgerline.operators.current import actual_view
from ledgerline.operators.merge import incremental_delta, reopen_all, scd2_merge, upsert
from ledgerline.operators.schema import apply_hints
from ledgerline.plans.loads import adopt_stage, read_sources
from ledgerline.plans.params import LOADS_CTE, NEXT_LOAD_ID_SQL
from ledgerline.plans.reports import committed_cursor
from ledgerline.sources.tables import read_table
from ledgerline.spec import TableSpec


def _cursor(ds: StageDataset, spec: TableSpec):
    return ds.cursor(spec.target, derived=lambda: committed_cursor(
        ds.table(spec.target), ds.ledger(), spec.cursor))


def run_load(ds: StageDataset, sources: dict[str, DataFrame], specs: list[TableSpec],
             load_id: int, at: dt.datetime, disposition: str | None = None) -> list[TableWrite]:
    """Load every spec'd table under ``load_id`` and commit them together."""
    ledger = ds.ledger()
    ds.begin(load_id, at)
    writes = []
    for spec in specs:
        how = disposition or spec.disposition
        batch = apply_hints(sources[spec.source], spec.type_hints)
        keys = list(spec.key)
        old = _cursor(ds, spec) if spec.cursor else None
        if spec.cursor and how in ("append", "merge"):
            batch = incremental_delta(batch, ds.table(spec.target), ledger, old, keys, spec.cursor)
        if how == "append":
            folder, rows, new = ds.append(spec.target, batch, load_id, cursor=spec.cursor)
            top = max([v for v in (old, new) if v is not None], default=None)
            writes.append(TableWrite(spec.target, "append", folder, rows, top, rows_taken=rows))
        elif how == "replace":
            if "_valid_from" in ds.schemas[spec.target].fieldNames():
                batch = batch.withColumn("_valid_from", ts_lit(at))  # open versions
            folder, rows = ds.write_full(spec.target, batch, load_id)
            writes.append(TableWrite(spec.target, "replace", folder, rows, None, rows_taken=rows))
        elif how == "merge":
            business = [c for c in batch.columns]
            stamped = (batch.withColumn("_load_id", F.lit(int(load_id)).cast("bigint"))
                       .withColumn("_row_id", row_ids(load_id, business)).checkpoint(eager=True))
            order = [F.col(spec.cursor).desc_nulls_last()] if spec.cursor else None
            merged = upsert(actual_view(ds.table(spec.target), ledger, keys), stamped, keys, order)
            taken, new = stamped.agg(F.count("*"), F.max(spec.cursor) if spec.cursor else F.lit(None)).first()
            folder, rows = ds.write_full(spec.target, merged, load_id, stamp=False)
            top = max([v for v in (old, new) if v is not None], default=None)
            writes.append(TableWrite(spec.target, "merge", folder, rows, top, rows_taken=taken))
        else:
            old_rows = ds.table(spec.target)
            if how == "reopen":
                history = reopen_all(old_rows, batch, keys + list(spec.columns), at, load_id)
            else:
                history = scd2_merge(old_rows, batch, keys, list(spec.columns), at, load_id)
            folder, rows = ds.write_full(spec.target, history, load_id, stamp=False)
            writes.append(TableWrite(spec.target, "scd2", folder, rows, None))
    ds.commit(load_id, at, writes)
    return writes


def full_refresh(ds: StageDataset, sources: dict[str, DataFrame], specs: list[TableSpec],
                 load_id: int, at: dt.datetime) -> list[TableWrite]:
    """Reload the chosen tables in full and unset their cursors; others untouched."""
    ds.begin(load_id, at)
    writes = []
    for spec in specs:
        batch = apply_hints(sources[spec.source], spec.type_hints)
        if spec.disposition == "scd2":
            batch = batch.select(*spec.key, *spec.columns,
                                 F.lit(int(load_id)).cast("bigint").alias("_load_id"),
                                 ts_lit(at).alias("_valid_from"),
                                 F.lit(None).cast("timestamp_ntz").alias("_valid_to"))
        folder, rows = ds.write_full(spec.target, batch, load_id)
        writes.append(TableWrite(spec.target, "replace", folder, rows, None))
    ds.commit(load_id, at, writes)
    return writes


# The usual setup: facts and dict1 by cursor, dict2 (no timestamps) by snapshot.
DEFAULT_SPECS = [
    TableSpec("src_facts", "stage_facts", ("id",), "append", "modified",
              type_hints={"modified": "timestamp_ntz"}),
    TableSpec("src_dict1", "stage_dict1", ("dict_id",), "append", "modified",
              type_hints={"modified": "timestamp_ntz"}),
    TableSpec("src_dict2", "stage_dict2", ("dict_id",), "scd2", None, ("dict_value",)),
]


# --------------------------------------------------------------------------
# configured_load

# A different mode for each table: history for facts, current rows for dict1, a copy of dict2.
MIXED_SPECS = [
    TableSpec("src_facts", "stage_facts", ("id",), "append", "modified"),
    TableSpec("src_dict1", "stage_dict1", ("dict_id",), "merge", "modified"),
    TableSpec("src_dict2", "stage_dict2", ("dict_id",), "replace"),
]


def configured_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load by table settings, and once more, from the same stage, with one mode for all.

    Returns for each run and table the mode, the rows taken from the source and the
    rows of the stage table afterwards.
    """
    report = []
    for run, mode in (("settings", None), ("override", "replace")):
        ds = adopt_stage(spark, tables_dir)
        writes = run_load(ds, read_sources(spark, tables_dir), MIXED_SPECS,
                          *ds.next_load(dt.datetime(1970, 1, 2)), disposition=mode)
        report += [(run, spec.source, write.disposition, write.rows_taken, ds.table(spec.target).count())
                   for spec, write in zip(MIXED_SPECS, writes)]
    return spark.createDataFrame(report, "run string, table_name string, mode string, "
                                         "rows_taken bigint, rows_after bigint")


def _taken_sql(source: str, stage: str, key: str) -> str:
    return f"""(SELECT s.* FROM {source} s WHERE s.modified IS NOT NULL
  AND s.modified >= coalesce((SELECT max(modified) FROM {stage} WHERE _load_id IN (FROM done)), s.modified)
  AND NOT EXISTS (SELECT 1 FROM {stage} t WHERE t._load_id IN (FROM done)
                  AND t.{key} = s.{key} AND t.modified = s.modified))"""


CONFIGURED_LOAD_SQL = f"""
WITH done AS (SELECT DISTINCT load_id FROM load_log WHERE status = 0),
facts AS {_taken_sql("src_facts", "stage_facts", "id")},
dict1 AS {_taken_sql("src_dict1", "stage_dict1", "dict_id")}
SELECT 'settings' AS run, 'src_facts' AS table_name, 'append' AS mode, (SELECT count(*) FROM facts) AS rows_taken,
  (SELECT count(*) FROM stage_facts) + (SELECT count(*) FROM facts) AS rows_after
UNION ALL SELECT 'settings', 'src_dict1', 'merge', (SELECT count(*) FROM dict1),
  (SELECT count(*) FROM (SELECT dict_id FROM stage_dict1 WHERE _load_id IN (FROM done)
                         UNION SELECT dict_id FROM dict1))
UNION ALL SELECT 'settings', 'src_dict2', 'replace', count(*), count(*) FROM src_dict2
UNION ALL SELECT 'override', 'src_facts', 'replace', count(*), count(*) FROM src_facts
UNION ALL SELECT 'override', 'src_dict1', 'replace', count(*), count(*) FROM src_dict1
UNION ALL SELECT 'override', 'src_dict2', 'replace', count(*), count(*) FROM src_dict2
"""


# --------------------------------------------------------------------------
# upsert_dedup_in_batch

def delivery_order() -> list[F.Column]:
    """Which row of a key wins in one delivery, whatever the order the rows come in.

    The latest change; of equal ones the greatest hash of the values, then the latest created.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("dict1_id", "dict2_id", "comments")]
    return [F.col("modified").desc(), F.sha2(F.concat_ws("|", *values), 256).desc(), F.col("created").desc()]


def upsert_delivery(ds: StageDataset, delivery: DataFrame, load_id: int, at: dt.datetime) -> DataFrame:
    """Write one delivery of facts, which may repeat ids, into the current facts."""
    current = actual_view(ds.table("stage_facts"), ds.ledger(), ["id"])
    ds.begin(load_id, at)
    stamped = delivery.withColumn("_load_id", F.lit(int(load_id)).cast("bigint")).withColumn(
        "_row_id", row_ids(load_id, delivery.columns))
    merged = upsert(current, stamped, ["id"], delivery_order())
    folder, rows = ds.write_full("stage_facts", merged, load_id, stamp=False)
    # The written table has the new cursor, so the delivery needn't be read again for it.
    cursor = ds.spark.read.schema(ds.schemas["stage_facts"]).parquet(folder).agg(F.max("modified")).first()[0]
    ds.commit(load_id, at, [TableWrite("stage_facts", "merge", folder, rows, cursor)])
    return ds.table("stage_facts")


def upsert_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    changes = read_table(spark, tables_dir, "fact_changes")
    return upsert_delivery(ds, changes, *ds.next_load(dt.datetime(1970, 1, 2))).drop("_row_id")


UPSERT_DELIVERY_SQL = f"""
WITH {LOADS_CTE},
target AS (SELECT f.* FROM stage_facts f JOIN loads ON _load_id = load_id
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_time DESC, _load_id DESC, _row_id DESC) = 1),
winners AS (SELECT * FROM fact_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC,
  sha256(coalesce(dict1_id::VARCHAR, '') || '|' || coalesce(dict2_id::VARCHAR, '') || '|' || coalesce(comments, ''))
  DESC, created DESC) = 1)
SELECT id, dict1_id, dict2_id, comments, created, modified, {NEXT_LOAD_ID_SQL} AS _load_id FROM winners
UNION ALL SELECT id, dict1_id, dict2_id, comments, created, modified, _load_id FROM target
WHERE id NOT IN (SELECT id FROM winners)
"""
