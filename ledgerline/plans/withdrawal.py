"""Take back a load that turned out bad.

Its rows disappear from the append histories, so readers see the versions before
it, and each cursor falls back, so that the next incremental load takes the same
changes again.  Nothing is rewritten for that: the ledger names the withdrawn load,
and readers skip its partition.  The type-2 history is rewritten: versions that
the load opened go, and those that it closed run on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset, TableWrite
from ledgerline.operators.ledger import COMMITTED, committed_rows
from ledgerline.plans.loads import STAGE_KEYS, adopt_stage
from ledgerline.plans.reports import committed_cursor
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import SRC_FACTS

OUT = [c for c in SRC_FACTS.fieldNames() if c != "id"] + ["_load_id"]


def withdrawal_effects(stage: DataFrame, load_log: DataFrame, load_id: int) -> DataFrame:
    """Each id whose visible row is the load's, with the row seen once that is gone.

    ``outcome`` is 'restored', or 'gone' if no committed row is left.  Only ids that
    the load wrote are compared, and each task first reduces its rows to two per id.
    """
    rows = committed_rows(stage, load_log)
    mine = F.col("_load_id") == int(load_id)
    touched = stage.where(mine).select(F.col("id").alias("_id")).distinct()
    rows = rows.join(touched, rows["id"].eqNullSafe(touched["_id"]), "left_semi")
    version = F.struct("load_time", "_load_id", "_row_id", *[c for c in OUT if c != "_load_id"])
    seen = rows.groupBy("id").agg(F.max(version).alias("before"), F.max(F.when(~mine, version)).alias("after"))
    return seen.where(F.col("before._load_id") == int(load_id)).select(
        "id", F.when(F.col("after").isNull(), "gone").otherwise("restored").alias("outcome"),
        *[F.col(f"after.{c}").alias(c) for c in OUT])


def history_without(history: DataFrame, load_log: DataFrame, load_id: int,
                    key: str = "dict_id") -> DataFrame:
    """The type-2 history as if the load had never been.

    A load opens and closes versions at one time, which tells what it closed.  Such a
    version ends where the load's own version of the key did, or, if the load only
    closed it, where the key's next version starts.
    """
    mine = F.col("_load_id").eqNullSafe(F.lit(int(load_id)))
    opened, rest = history.where(mine), history.where(~mine)
    recorded = load_log.where(F.col("load_id") == int(load_id)).select(F.col("inserted_at").alias("_at"))
    times = opened.select(F.col("_valid_from").alias("_at")).union(recorded).distinct()
    closed = rest.join(F.broadcast(times), rest["_valid_to"] == times["_at"], "left")
    own = opened.groupBy(F.col(key).alias("_key")).agg(
        F.max(F.struct("_valid_from", "_valid_to")).alias("_own"))
    later = rest.join(F.broadcast(times), rest["_valid_from"] > times["_at"]).groupBy(
        F.col(key).alias("_later_key"), F.col("_at").alias("_later_at")).agg(F.min("_valid_from").alias("_next"))
    found = (closed.join(own, closed[key].eqNullSafe(own["_key"]), "left")
             .join(later, closed[key].eqNullSafe(later["_later_key"])
                   & (closed["_at"] == later["_later_at"]), "left"))
    end = (F.when(F.col("_at").isNull(), F.col("_valid_to"))
           .when(F.col("_own").isNotNull(), F.col("_own._valid_to")).otherwise(F.col("_next")))
    return found.withColumn("_valid_to", end).select(*history.columns)


def withdraw_load(ds: StageDataset, load_id: int, withdrawal_id: int, at: dt.datetime) -> None:
    """Take back load ``load_id`` under a load of its own, ``withdrawal_id``.

    A later upsert or replacement of an append history has used up the versions from
    before the load; such a load can't be withdrawn, and a ``ValueError`` says so.
    An unknown or unfinished load changes nothing.
    """
    log = ds.ledger()
    done = log.where((F.col("load_id") == int(load_id)) & (F.col("status") == COMMITTED)).agg(
        F.max("inserted_at")).first()[0]
    if done is None:
        return
    appended = [t for t in STAGE_KEYS if "modified" in ds.schemas[t].fieldNames()]
    for table in appended:
        written = ds.last_full_write(table)
        if written is not None and written >= done:
            raise ValueError(f"load {load_id} can't be withdrawn: {table} was written in full since")
    ds.begin(withdrawal_id, at)
    writes = []
    for table in appended:
        rows = ds.table(table)
        mine = F.col("_load_id") == int(load_id)
        cursor = committed_cursor(rows.where(~mine), log)
        writes.append(TableWrite(table, "withdraw", None, rows.where(mine).count(), cursor, int(load_id)))
    history = history_without(ds.table("stage_dict2"), log, load_id)
    folder, count = ds.write_full("stage_dict2", history, withdrawal_id, stamp=False)
    writes.append(TableWrite("stage_dict2", "scd2", folder, count))
    ds.commit(withdrawal_id, at, writes)


def largest_load(stage: DataFrame, load_log: DataFrame) -> int | None:
    """The committed load with the most rows; of equal ones, that with the greatest id."""
    row = committed_rows(stage, load_log).groupBy("_load_id").count().orderBy(
        F.desc("count"), F.desc("_load_id")).first()
    return None if row is None else int(row["_load_id"])


def withdraw_load_job(spark: SparkSession, tables_dir: str, load_id: int | None = None) -> DataFrame:
    """Withdraw a load, by default the largest; return what readers see instead of its facts."""
    ds = adopt_stage(spark, tables_dir)
    facts, log = ds.table("stage_facts"), ds.ledger()
    if load_id is None:
        load_id = largest_load(facts, log)
    effects = withdrawal_effects(facts, log, -1 if load_id is None else load_id)
    path = fresh_dir(spark, "withdrawal")
    effects.write.parquet(path)
    if load_id is not None:
        withdraw_load(ds, load_id, *ds.next_load(dt.datetime(1970, 1, 2)))
    return spark.read.schema(effects.schema).parquet(path)


WITHDRAW_LARGEST_LOAD_SQL = """
WITH loads AS (SELECT load_id, max(inserted_at) AS load_time FROM load_log WHERE status = 0 GROUP BY load_id),
committed AS (SELECT f.*, load_time FROM stage_facts f JOIN loads ON _load_id = load_id),
bad AS (SELECT _load_id AS bad_id FROM committed GROUP BY _load_id ORDER BY count(*) DESC, _load_id DESC LIMIT 1),
seen AS (SELECT * FROM committed
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_time DESC, _load_id DESC, _row_id DESC) = 1),
remaining AS (SELECT * FROM committed WHERE _load_id NOT IN (SELECT bad_id FROM bad)
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_time DESC, _load_id DESC, _row_id DESC) = 1)
SELECT s.id, CASE WHEN r._load_id IS NULL THEN 'gone' ELSE 'restored' END AS outcome,
  r.dict1_id, r.dict2_id, r.comments, r.created, r.modified, r._load_id
FROM seen s JOIN bad ON s._load_id = bad_id LEFT JOIN remaining r ON s.id IS NOT DISTINCT FROM r.id
"""
