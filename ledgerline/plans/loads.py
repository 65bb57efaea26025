"""Load jobs: copy the source into the stage and record each load in the ledger.

Every job reads the source tables with their declared schemas, computes its
batch with a transform from ``operators``, writes (an appended partition or a
whole table in a fresh folder) and then commits one ledger file.  A job that
dies before the commit leaves data that no reader sees.

Dispositions:
  append   add the batch as a new partition; history grows
  replace  the table becomes exactly the batch
  merge    upsert by key into a current-state table
  scd2     type-2 history from a full snapshot

Each ``*_job(spark, tables_dir)`` adopts the stage tables of the folder as the
base of a new dataset in the shared folder, derives its load id and time from
the ledger (one above the greatest id, one day after the latest time), runs,
and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.dataset import StageDataset, TableWrite, row_ids, spread_by_load, text_of
from ledgerline.functions.core import ts_lit
from ledgerline.operators.current import actual_view
from ledgerline.operators.merge import incremental_delta, scd2_adopt, scd2_merge, upsert
from ledgerline.plans.current_state import refresh_actual_views
from ledgerline.plans.params import next_load
from ledgerline.plans.reports import committed_cursor
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import (
    DICT1_COLUMNS, SRC_DICT1, SRC_DICT2, SRC_FACTS, STAGE_DICT1, STAGE_DICT2, STAGE_FACTS,
)
from ledgerline.sources.tables import Tables, read_table

log = logging.getLogger(__name__)

STAGE_SCHEMAS: dict[str, T.StructType] = {
    "stage_facts": STAGE_FACTS,
    "stage_dict1": STAGE_DICT1,
    "stage_dict2": STAGE_DICT2,
    "stage_dict1_scd2": T.StructType(SRC_DICT1.fields + [
        T.StructField("_valid_from", T.TimestampNTZType(), True),
        T.StructField("_valid_to", T.TimestampNTZType(), True)]),
}

# Source table -> stage table, and the stage key of each.
STAGE_OF = {"src_facts": "stage_facts", "src_dict1": "stage_dict1", "src_dict2": "stage_dict2"}
STAGE_KEYS = {"stage_facts": ["id"], "stage_dict1": ["dict_id"], "stage_dict2": ["dict_id"]}
SOURCE_SCHEMAS = {"src_facts": SRC_FACTS, "src_dict1": SRC_DICT1, "src_dict2": SRC_DICT2}

FACT_OUT = SRC_FACTS.fieldNames() + ["_load_id"]
DICT1_OUT = SRC_DICT1.fieldNames() + ["_load_id"]


def adopt_stage(spark: SparkSession, tables_dir: str, root: str | None = None) -> StageDataset:
    """A dataset in the shared folder whose base is the folder's stage tables."""
    t = Tables(spark, tables_dir)
    base = {n: t[n] for n in ("stage_facts", "stage_dict1", "stage_dict2")}
    return StageDataset(spark, root or fresh_dir(spark, "stage"), STAGE_SCHEMAS,
                        base_tables=base, base_ledger=t["load_log"])


def read_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in SOURCE_SCHEMAS}


def _history_rows(snapshot: DataFrame, load_id: int, at) -> DataFrame:
    """A dictionary snapshot as open type-2 versions starting at ``at``."""
    return snapshot.select("dict_id", "dict_value",
                           F.lit(int(load_id)).cast("bigint").alias("_load_id"),
                           ts_lit(at).alias("_valid_from"),
                           F.lit(None).cast("timestamp_ntz").alias("_valid_to"))


def table_cursor(ds: StageDataset, table: str):
    """The table's cursor: kept by this dataset's ledger, else from committed rows."""
    return ds.cursor(table, derived=lambda: committed_cursor(ds.table(table), ds.ledger()))


def _read_partition(ds: StageDataset, table: str, load_id: int) -> DataFrame:
    return ds.table(table).where(F.col("_load_id") == int(load_id))


# --------------------------------------------------------------------------
# initial_load

def initial_load(ds: StageDataset, sources: dict[str, DataFrame], load_id: int, at: dt.datetime,
                 tables: tuple[str, ...] = tuple(STAGE_KEYS)) -> dict[str, TableWrite]:
    """Discard data and cursors of stage ``tables``; copy their source tables in full.

    Each table goes to a fresh folder stamped with the one load id; the
    ledger file that commits them keeps every cursor unset, so the next
    incremental load has no lower bound.
    """
    ds.begin(load_id, at)
    writes = {}
    for src, stage in STAGE_OF.items():
        if stage not in tables:
            continue
        batch = sources[src]
        if stage == "stage_dict2":
            batch = _history_rows(batch, load_id, at)
        folder, rows = ds.write_full(stage, batch, load_id)
        writes[stage] = TableWrite(stage, "replace", folder, rows, None)
    ds.commit(load_id, at, list(writes.values()))
    return writes


def initial_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    initial_load(ds, read_sources(spark, tables_dir), *next_load(ledger))
    return ds.table("stage_facts").select(*FACT_OUT)


# --------------------------------------------------------------------------
# full_refresh_tables

REFRESHED = ("stage_facts", "stage_dict2")


def full_refresh_tables(ds: StageDataset, sources: dict[str, DataFrame], load_id: int,
                        at: dt.datetime, tables: tuple[str, ...] = REFRESHED) -> DataFrame:
    """Load the chosen stage tables again in full; leave the others and their cursors alone.

    Returns, for every stage table, whether it was refreshed, its rows before and
    after, and its cursor, which a refresh unsets.
    """
    before = {t: ds.table(t).count() for t in STAGE_KEYS}
    initial_load(ds, sources, load_id, at, tables)
    rows = [(t, t in tables, before[t], ds.table(t).count(),
             text_of(table_cursor(ds, t)) if "modified" in ds.schemas[t].fieldNames() else None)
            for t in STAGE_KEYS]
    report = ds.spark.createDataFrame(rows, "table_name string, refreshed boolean, "
                                            "rows_before bigint, rows_after bigint, cursor string")
    return report.select("table_name", "refreshed", "rows_before", "rows_after",
                         F.col("cursor").cast("timestamp_ntz").alias("cursor_value"))


def full_refresh_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    return full_refresh_tables(ds, read_sources(spark, tables_dir), *next_load(ledger))


# --------------------------------------------------------------------------
# catch_up_load

def catch_up_load(ds: StageDataset, sources: dict[str, DataFrame], load_id: int,
                  at: dt.datetime) -> dict[str, TableWrite]:
    """Append every fact and dict1 row that the stage lacks or holds outdated.

    Source rows are compared with the actual view, whatever their ``modified``,
    so rows never updated and late changes come along, which an incremental
    load never takes.
    """
    ledger = ds.ledger()
    ds.begin(load_id, at)
    writes = {}
    for src in ("src_facts", "src_dict1"):
        stage = STAGE_OF[src]
        source, state = sources[src], actual_view(ds.table(stage), ledger, STAGE_KEYS[stage])
        same = [source[c].eqNullSafe(state[c]) for c in source.columns]
        old = table_cursor(ds, stage)
        folder, rows, new = ds.append(stage, source.join(state, same, "left_anti"), load_id,
                                      cursor="modified")
        cursor = max([v for v in (old, new) if v is not None], default=None)
        writes[stage] = TableWrite(stage, "append", folder, rows, cursor)
    ds.commit(load_id, at, list(writes.values()))
    return writes


def catch_up_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    load_id, at = next_load(Tables(spark, tables_dir)["load_log"])
    catch_up_load(ds, read_sources(spark, tables_dir), load_id, at)
    return _read_partition(ds, "stage_facts", load_id).select(*FACT_OUT)


# --------------------------------------------------------------------------
# incremental_append_load, resume_after_failed_load

def incremental_append(ds: StageDataset, sources: dict[str, DataFrame], load_id: int,
                       at: dt.datetime, tables: tuple[str, ...] = ("src_facts", "src_dict1",
                                                                   "src_dict2")) -> dict[str, TableWrite]:
    """Append rows changed since each table's cursor; tables without a cursor in full.

    Facts and dict1 are extracted by cursor (see ``incremental_delta``);
    dict2 has no timestamps, so a full copy is appended.  The new cursor is the
    greatest value appended, observed during the write, or the old one when
    nothing was; it advances only with the ledger row that commits the load.
    """
    ledger = ds.ledger()
    ds.begin(load_id, at)
    writes = {}
    for src in tables:
        stage = STAGE_OF[src]
        if src == "src_dict2":
            batch = _history_rows(sources[src], load_id, at)
            folder, rows, _ = ds.append(stage, batch, load_id)
            writes[stage] = TableWrite(stage, "append", folder, rows, None)
            continue
        old = table_cursor(ds, stage)
        delta = incremental_delta(sources[src], ds.table(stage), ledger, old, STAGE_KEYS[stage])
        folder, rows, new = ds.append(stage, delta, load_id, cursor="modified")
        cursor = max([v for v in (old, new) if v is not None], default=None)
        writes[stage] = TableWrite(stage, "append", folder, rows, cursor)
    ds.commit(load_id, at, list(writes.values()))
    return writes


def incremental_append_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    load_id, at = next_load(ledger)
    incremental_append(ds, read_sources(spark, tables_dir), load_id, at)
    return _read_partition(ds, "stage_facts", load_id).select(*FACT_OUT)


def resume_after_failed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the fact load: rows of unfinished attempts count for nothing.

    The delta is computed against committed rows only, so rows a failed
    attempt wrote are taken again and stay in place unseen.
    """
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    load_id, at = next_load(ledger)
    incremental_append(ds, read_sources(spark, tables_dir), load_id, at,
                       tables=("src_facts",))
    return _read_partition(ds, "stage_facts", load_id).select(*FACT_OUT)


# --------------------------------------------------------------------------
# incremental_merge_load

def incremental_merge(ds: StageDataset, sources: dict[str, DataFrame], load_id: int,
                      at: dt.datetime) -> dict[str, TableWrite]:
    """Upsert changed facts and dict1 rows into current-state tables; dict2 by type 2.

    The target is the actual view (newest committed row per key).  Each result
    is written whole to a fresh folder; upserting rewrites the table, whereas
    appending and reading through the view writes only the delta.
    """
    ledger = ds.ledger()
    ds.begin(load_id, at)
    writes = {}
    for src in ("src_facts", "src_dict1"):
        stage = STAGE_OF[src]
        keys = STAGE_KEYS[stage]
        old = table_cursor(ds, stage)
        current = ds.table(stage)
        delta = incremental_delta(sources[src], current, ledger, old, keys)
        business = [c for c in sources[src].columns]
        # The delta feeds the cursor and the merge: compute it once.
        stamped = (delta.withColumn("_load_id", F.lit(int(load_id)).cast("bigint"))
                   .withColumn("_row_id", row_ids(load_id, business))
                   .checkpoint(eager=True))
        merged = upsert(actual_view(current, ledger, keys), stamped, keys)
        new = stamped.agg(F.max("modified")).first()[0]
        folder, rows = ds.write_full(stage, merged, load_id, stamp=False)
        cursor = max([v for v in (old, new) if v is not None], default=None)
        writes[stage] = TableWrite(stage, "merge", folder, rows, cursor)
    history = scd2_merge(ds.table("stage_dict2"), sources["src_dict2"], ["dict_id"],
                         ["dict_value"], at, load_id)
    folder, rows = ds.write_full("stage_dict2", history, load_id, stamp=False)
    writes["stage_dict2"] = TableWrite("stage_dict2", "scd2", folder, rows, None)
    ds.commit(load_id, at, list(writes.values()))
    return writes


def incremental_merge_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    incremental_merge(ds, read_sources(spark, tables_dir), *next_load(ledger))
    return ds.table("stage_facts").select(*FACT_OUT)


# --------------------------------------------------------------------------
# replace_load, scd2_load_dict2, scd2_adopt_appended

def replace_load(ds: StageDataset, table: str, batch: DataFrame, load_id: int,
                 at: dt.datetime) -> TableWrite:
    """The stage table becomes exactly ``batch``, written to a fresh folder."""
    folder, rows = ds.write_full(table, batch, load_id)
    cursor = None
    if "modified" in ds.schemas[table].fieldNames():
        cursor = ds.spark.read.schema(ds.schemas[table]).parquet(folder).agg(
            F.max("modified")).first()[0]
    write = TableWrite(table, "replace", folder, rows, cursor)
    ds.commit(load_id, at, [write])
    return write


def replace_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    replace_load(ds, "stage_dict1", read_table(spark, tables_dir, "src_dict1"),
                 *next_load(ledger))
    return ds.table("stage_dict1").select(*DICT1_OUT)


def scd2_load(ds: StageDataset, snapshot: DataFrame, load_id: int, at: dt.datetime,
              table: str = "stage_dict2") -> TableWrite:
    """Type-2 load of a full snapshot into a history table (fresh folder)."""
    history = scd2_merge(ds.table(table), snapshot, ["dict_id"], ["dict_value"], at, load_id)
    folder, rows = ds.write_full(table, history, load_id, stamp=False)
    write = TableWrite(table, "scd2", folder, rows, None)
    ds.commit(load_id, at, [write])
    return write


def scd2_load_dict2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    scd2_load(ds, read_table(spark, tables_dir, "src_dict2"), *next_load(ledger))
    return ds.table("stage_dict2")


def scd2_adopt_appended(ds: StageDataset, snapshot: DataFrame, load_id: int,
                        at: dt.datetime, mode: str = "retire") -> TableWrite:
    """First type-2 history of dict1 from its append history plus the snapshot."""
    history = scd2_adopt(ds.table("stage_dict1"), ds.ledger(), snapshot, ["dict_id"],
                         DICT1_COLUMNS, at, mode)
    folder, rows = ds.write_full("stage_dict1_scd2", history, load_id, stamp=False)
    write = TableWrite("stage_dict1_scd2", "scd2", folder, rows, None)
    ds.commit(load_id, at, [write])
    return write


def scd2_adopt_appended_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    scd2_adopt_appended(ds, read_table(spark, tables_dir, "src_dict1"), *next_load(ledger))
    return ds.table("stage_dict1_scd2")


# --------------------------------------------------------------------------
# independent_table_loads

def independent_table_loads(ds: StageDataset, read_source, names: list[str],
                            first_load_id: int, at: dt.datetime) -> DataFrame:
    """Append each named source table in full as its own load, in order.

    Each load completes a second after the one before.  A table that fails (for
    example an unknown name) is reported and the run
    goes on; only successful tables get a completed ledger row.  Returns
    ``(table_name, status, rows_written)``.
    """
    results = []
    load_id = int(first_load_id)
    for name in names:
        try:
            stage = STAGE_OF[name]
            batch = read_source(name)
            if stage == "stage_dict2":
                batch = _history_rows(batch, load_id, at)
            timed = "modified" in batch.columns
            old = table_cursor(ds, stage) if timed else None
            ds.begin(load_id, at)
            folder, rows, new = ds.append(stage, batch, load_id,
                                          cursor="modified" if timed else None)
            cursor = max([v for v in (old, new) if v is not None], default=None)
            ds.commit(load_id, at, [TableWrite(stage, "append", folder, rows, cursor)])
            results.append((name, "ok", rows))
        except Exception as exc:  # one table's failure must not stop the others
            log.warning("load of %s failed: %s", name, exc)
            results.append((name, "failed", 0))
        load_id += 1
        at += dt.timedelta(seconds=1)
    return ds.spark.createDataFrame(results, "table_name string, status string, rows_written bigint")


INDEPENDENT_TABLES = ["src_facts", "src_dict1", "src_dict2"]


def independent_table_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    return independent_table_loads(ds, lambda n: read_table(spark, tables_dir, n),
                                   INDEPENDENT_TABLES, *next_load(ledger))


# --------------------------------------------------------------------------
# clear_stage

def clear_stage(ds: StageDataset, load_id: int, at: dt.datetime,
                tables: tuple[str, ...] = ("stage_facts", "stage_dict1", "stage_dict2")) -> DataFrame:
    """Empty every stage table, keeping schemas, views and the ledger's history.

    Each table becomes an empty folder read with its declared schema; one
    committed ledger row per table records the truncation with an unset
    cursor.  The actual views are redefined and resolve to no rows.
    """
    before = {t: ds.table(t).count() for t in tables}
    writes = []
    for t in tables:
        empty = ds.spark.createDataFrame([], ds.schemas[t])
        folder, _ = ds.write_full(t, empty, load_id, stamp=False)
        writes.append(TableWrite(t, "truncate", folder, 0, None))
    ds.commit(load_id, at, writes)
    refresh_actual_views(ds.spark, {"stage_facts": ds.table("stage_facts"),
                                    "stage_dict1": ds.table("stage_dict1")}, ds.ledger())
    after = {t: ds.table(t).count() for t in tables}
    return ds.spark.createDataFrame([(t, before[t], after[t]) for t in tables],
                                    "table_name string, rows_before bigint, rows_after bigint")


def clear_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    return clear_stage(ds, *next_load(ledger))


# --------------------------------------------------------------------------
# compact_stage_history

def compact_stage_history(ds: StageDataset, table: str = "stage_facts") -> tuple[str, DataFrame]:
    """Rewrite an append history as its actual view, in a fresh folder.

    Superseded versions, rows of unfinished loads and duplicate copies go;
    every kept row keeps its ``_load_id`` and ``_row_id``, so the actual view of
    the compacted table equals the view before.  The ledger is not touched.
    """
    view = actual_view(ds.table(table), ds.ledger(), STAGE_KEYS[table])
    folder = fresh_dir(ds.spark, f"{table}-compacted")
    spread_by_load(view).write.mode("errorifexists").partitionBy("_load_id").parquet(folder)
    schema = ds.schemas[table]
    back = ds.spark.read.schema(schema).option("basePath", folder).parquet(folder)
    return folder, back.select(*schema.fieldNames())


def compact_stage_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    return compact_stage_history(ds)[1]


# --------------------------------------------------------------------------
# Reference SQL for the loads above, with the load id and time derived from
# the ledger as the jobs derive them.

_NEXT_ID = "(SELECT max(load_id) + 1 FROM load_log)"
_NEXT_AT = "(SELECT max(inserted_at) + INTERVAL 1 DAY FROM load_log)"

INITIAL_LOAD_FACTS_SQL = f"SELECT f.*, {_NEXT_ID} AS _load_id FROM src_facts f"

FULL_REFRESH_TABLES_SQL = """
SELECT 'stage_facts' AS table_name, true AS refreshed, (SELECT count(*) FROM stage_facts) AS rows_before,
       (SELECT count(*) FROM src_facts) AS rows_after, NULL::TIMESTAMP AS cursor_value
UNION ALL
SELECT 'stage_dict1', false, count(*), count(*),
       max(modified) FILTER (_load_id IN (SELECT load_id FROM load_log WHERE status = 0))
FROM stage_dict1
UNION ALL
SELECT 'stage_dict2', true, (SELECT count(*) FROM stage_dict2), (SELECT count(*) FROM src_dict2), NULL
"""

CATCH_UP_FACTS_SQL = f"""
WITH loads AS (SELECT load_id, max(inserted_at) AS load_time FROM load_log
               WHERE status = 0 GROUP BY load_id),
state AS (
  SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id
  QUALIFY row_number() OVER (PARTITION BY s.id
      ORDER BY l.load_time DESC, s._load_id DESC, s._row_id DESC) = 1)
SELECT f.*, {_NEXT_ID} AS _load_id
FROM (SELECT * FROM src_facts
      EXCEPT SELECT id, dict1_id, dict2_id, comments, created, modified FROM state) f
"""

REPLACE_LOAD_DICT1_SQL = f"SELECT d.*, {_NEXT_ID} AS _load_id FROM src_dict1 d"

_DELTA_FACTS = """
c AS (SELECT s.id, s.modified FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
cur AS (SELECT max(modified) AS cv FROM c),
delta AS (
  SELECT f.* FROM src_facts f
  WHERE f.modified IS NOT NULL
    AND ((SELECT cv FROM cur) IS NULL OR f.modified >= (SELECT cv FROM cur))
    AND NOT EXISTS (SELECT 1 FROM c WHERE c.id = f.id AND c.modified = f.modified))"""

INCREMENTAL_APPEND_FACTS_SQL = f"""
WITH loads AS (SELECT load_id, max(inserted_at) AS load_time FROM load_log
               WHERE status = 0 GROUP BY load_id),
{_DELTA_FACTS}
SELECT delta.*, {_NEXT_ID} AS _load_id FROM delta
"""

INCREMENTAL_MERGE_FACTS_SQL = f"""
WITH loads AS (SELECT load_id, max(inserted_at) AS load_time FROM load_log
               WHERE status = 0 GROUP BY load_id),
{_DELTA_FACTS},
target AS (
  SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id
  QUALIFY row_number() OVER (PARTITION BY s.id
      ORDER BY l.load_time DESC, s._load_id DESC, s._row_id DESC) = 1)
SELECT id, dict1_id, dict2_id, comments, created, modified, _load_id FROM target
WHERE id NOT IN (SELECT id FROM delta)
UNION ALL
SELECT delta.*, {_NEXT_ID} FROM delta
"""

SCD2_LOAD_DICT2_SQL = f"""
WITH o AS (SELECT * FROM stage_dict2 WHERE _valid_to IS NULL),
s AS (SELECT DISTINCT dict_id, dict_value FROM src_dict2)
SELECT dict_id, dict_value, _load_id, _valid_from, _valid_to FROM stage_dict2
WHERE _valid_to IS NOT NULL
UNION ALL
SELECT o.dict_id, o.dict_value, o._load_id, o._valid_from,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.dict_id = o.dict_id
                    AND s.dict_value IS NOT DISTINCT FROM o.dict_value)
       THEN NULL ELSE {_NEXT_AT} END
FROM o
UNION ALL
SELECT s.dict_id, s.dict_value, {_NEXT_ID}, {_NEXT_AT}, NULL FROM s
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.dict_id = s.dict_id
                  AND o.dict_value IS NOT DISTINCT FROM s.dict_value)
"""

SCD2_ADOPT_RETIRE_SQL = f"""
WITH loads AS (SELECT load_id, max(inserted_at) AS load_time FROM load_log
               WHERE status = 0 GROUP BY load_id),
r AS (SELECT s.dict_id, s.dict_value, s.created, s.modified, s._load_id, l.load_time,
             min(s._row_id) AS _row_id
      FROM stage_dict1 s JOIN loads l ON s._load_id = l.load_id GROUP BY ALL),
v AS (SELECT *, lead(load_time) OVER w AS nxt,
             lead(_load_id) OVER w IS NULL AS is_last
      FROM r WINDOW w AS (PARTITION BY dict_id ORDER BY load_time, _load_id, _row_id))
SELECT dict_id, dict_value, created, modified, load_time AS _valid_from,
       CASE WHEN is_last THEN {_NEXT_AT} ELSE nxt END AS _valid_to FROM v
UNION ALL
SELECT dict_id, dict_value, created, modified, {_NEXT_AT}, NULL
FROM (SELECT DISTINCT * FROM src_dict1)
"""

CLEAR_STAGE_SQL = """
SELECT 'stage_facts' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM stage_facts
UNION ALL SELECT 'stage_dict1', count(*), 0 FROM stage_dict1
UNION ALL SELECT 'stage_dict2', count(*), 0 FROM stage_dict2
"""

INDEPENDENT_TABLE_LOADS_SQL = """
SELECT 'src_facts' AS table_name, 'ok' AS status, count(*) AS rows_written FROM src_facts
UNION ALL SELECT 'src_dict1', 'ok', count(*) FROM src_dict1
UNION ALL SELECT 'src_dict2', 'ok', count(*) FROM src_dict2
"""


# --------------------------------------------------------------------------
# atomic_multi_table_commit

def _visible_counts(ds: StageDataset) -> dict[str, int]:
    ledger = ds.ledger()
    return {
        "stage_facts": actual_view(ds.table("stage_facts"), ledger, ["id"]).count(),
        "stage_dict1": actual_view(ds.table("stage_dict1"), ledger, ["dict_id"]).count(),
        "stage_dict2": ds.table("stage_dict2").where(F.col("_valid_to").isNull()).count(),
    }


def atomic_multi_table_commit(ds: StageDataset, sources: dict[str, DataFrame], load_id: int,
                              at: dt.datetime) -> DataFrame:
    """One load writing three tables, visible together only after its ledger row.

    Facts and dict1 get appended partitions (hidden from the views until the
    load commits); dict2 gets a type-2 history in a fresh folder (not current
    until the ledger row names it).  Visible rows are counted before the load,
    after the data is written but before the commit, and after the commit.
    """
    before = _visible_counts(ds)
    ledger = ds.ledger()
    ds.begin(load_id, at)
    writes = []
    for src in ("src_facts", "src_dict1"):
        stage = STAGE_OF[src]
        old = table_cursor(ds, stage)
        delta = incremental_delta(sources[src], ds.table(stage), ledger, old, STAGE_KEYS[stage])
        folder, rows, new = ds.append(stage, delta, load_id, cursor="modified")
        cursor = max([v for v in (old, new) if v is not None], default=None)
        writes.append(TableWrite(stage, "append", folder, rows, cursor))
    history = scd2_merge(ds.table("stage_dict2"), sources["src_dict2"], ["dict_id"],
                         ["dict_value"], at, load_id)
    folder, rows = ds.write_full("stage_dict2", history, load_id, stamp=False)
    writes.append(TableWrite("stage_dict2", "scd2", folder, rows, None))
    pending = _visible_counts(ds)
    ds.commit(load_id, at, writes)
    after = _visible_counts(ds)
    return ds.spark.createDataFrame(
        [(w.table_name, int(load_id), w.disposition, w.row_count, before[w.table_name],
          pending[w.table_name], after[w.table_name]) for w in writes],
        "table_name string, load_id bigint, disposition string, rows_written bigint, "
        "visible_before bigint, visible_before_commit bigint, visible_after bigint")


def atomic_multi_table_commit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = adopt_stage(spark, tables_dir)
    ledger = Tables(spark, tables_dir)["load_log"]
    return atomic_multi_table_commit(ds, read_sources(spark, tables_dir), *next_load(ledger))
