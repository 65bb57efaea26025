"""Source-side jobs: extract, sample, update and insert rows of the source tables.

These cover what happens on the source between loads (batches of updates,
inserts with column defaults, a simulated round of activity for tests at any
scale) and the small query-defined resources a load may extract (rows ever
updated, the first rows of a dictionary, the declared schema report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset, TableWrite
from ledgerline.functions.core import ts_lit
from ledgerline.operators.current import latest_per_key
from ledgerline.operators.joins import MAX_BROADCAST_ROWS, union_all
from ledgerline.operators.merge import insert_with_defaults, update_by_key
from ledgerline.operators.sampling import assign_foreign_keys, random_text, sample_exact
from ledgerline.plans.params import next_load
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import SRC_DICT1, SRC_DICT2, SRC_FACTS
from ledgerline.sources.tables import Tables, read_table

SOURCE_TABLES = ["src_facts", "src_dict1", "src_dict2"]


# --------------------------------------------------------------------------
# modified_rows, first_rows_by_key

def modified_rows(src_facts: DataFrame) -> DataFrame:
    """Source facts that have ever been updated (``modified`` not NULL)."""
    return src_facts.where(F.col("modified").isNotNull())


MODIFIED_ROWS_SQL = "SELECT * FROM src_facts WHERE modified IS NOT NULL"


def modified_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modified_rows(read_table(spark, tables_dir, "src_facts"))


def first_rows_by_key(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """At most ``n`` rows with the smallest keys: a repeatable small extract.

    Planned as a per-task top-n and one merge of at most ``n`` rows per task.
    """
    if n <= 0:
        return df.where(F.lit(False))
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


FIRST_ROWS_BY_KEY_SQL = "SELECT * FROM src_dict1 ORDER BY dict_id NULLS LAST LIMIT 3"


def first_rows_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_rows_by_key(read_table(spark, tables_dir, "src_dict1"), "dict_id", 3)


# --------------------------------------------------------------------------
# scan_source_tables

def scan_source_tables(tables: dict[str, DataFrame],
                       names: list[str] | None = None) -> DataFrame:
    """Columns, types and row count of each chosen table, for the load log.

    An empty ``names`` means every table given; unknown names are ignored.
    Types are Spark SQL type names from the declared schemas.
    """
    chosen = [n for n in (names or list(tables)) if n in tables]
    if not chosen:
        return SparkSession.active().createDataFrame(
            [], "table_name string, position int, column_name string, data_type string, "
                "row_count bigint")
    frames = []
    for name in chosen:
        df = tables[name]
        spark = df.sparkSession
        cols = spark.createDataFrame(
            [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "table_name string, position int, column_name string, data_type string")
        count = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        frames.append(cols.join(count, "table_name"))
    return union_all(frames)


SCAN_SOURCE_TABLES_SQL = """
WITH c AS (
  SELECT 'src_facts' AS table_name, (SELECT count(*) FROM src_facts) AS row_count
  UNION ALL SELECT 'src_dict1', (SELECT count(*) FROM src_dict1)
  UNION ALL SELECT 'src_dict2', (SELECT count(*) FROM src_dict2)),
s AS (SELECT * FROM (VALUES
  ('src_facts', 1, 'id', 'bigint'), ('src_facts', 2, 'dict1_id', 'bigint'),
  ('src_facts', 3, 'dict2_id', 'bigint'), ('src_facts', 4, 'comments', 'string'),
  ('src_facts', 5, 'created', 'timestamp_ntz'), ('src_facts', 6, 'modified', 'timestamp_ntz'),
  ('src_dict1', 1, 'dict_id', 'bigint'), ('src_dict1', 2, 'dict_value', 'string'),
  ('src_dict1', 3, 'created', 'timestamp_ntz'), ('src_dict1', 4, 'modified', 'timestamp_ntz'),
  ('src_dict2', 1, 'dict_id', 'bigint'), ('src_dict2', 2, 'dict_value', 'string'))
  t(table_name, position, column_name, data_type))
SELECT s.table_name, s.position::INTEGER AS position, s.column_name, s.data_type, c.row_count
FROM s JOIN c USING (table_name)
"""


def scan_source_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_source_tables({n: read_table(spark, tables_dir, n) for n in SOURCE_TABLES})


# --------------------------------------------------------------------------
# sample_fact_keys

def sample_fact_keys(src_facts: DataFrame, n: int = 300, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct fact ids, uniformly, repeatable for a seed."""
    return sample_exact(src_facts.select("id"), "id", n, seed)


SAMPLE_FACT_KEYS_SQL = """
SELECT id FROM src_facts
ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT, id LIMIT 300
"""


def sample_fact_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_fact_keys(read_table(spark, tables_dir, "src_facts"))


# --------------------------------------------------------------------------
# apply_fact_updates

def apply_fact_updates(src_facts: DataFrame, fact_updates: DataFrame) -> DataFrame:
    """Apply change requests by key: the latest batch per id wins; never insert.

    ``dict1_id``, ``dict2_id`` and ``comments`` take the change's values, NULL
    included; ``modified`` takes the batch's ``changed_at``.  Resends within
    a batch are identical, so any of them stands for the batch.
    """
    latest = latest_per_key(fact_updates, ["id"], [F.col("change_batch").desc(),
                                                   F.col("changed_at").desc()])
    return update_by_key(src_facts, latest, ["id"], ["dict1_id", "dict2_id", "comments"],
                         touch="modified", touch_value=F.col("changed_at"))


APPLY_FACT_UPDATES_SQL = """
WITH u AS (SELECT * FROM fact_updates
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_batch DESC, changed_at DESC) = 1)
SELECT f.id,
  CASE WHEN u.id IS NULL THEN f.dict1_id ELSE u.dict1_id END AS dict1_id,
  CASE WHEN u.id IS NULL THEN f.dict2_id ELSE u.dict2_id END AS dict2_id,
  CASE WHEN u.id IS NULL THEN f.comments ELSE u.comments END AS comments,
  f.created,
  CASE WHEN u.id IS NULL THEN f.modified ELSE u.changed_at END AS modified
FROM src_facts f LEFT JOIN u ON f.id = u.id
"""


def apply_fact_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return apply_fact_updates(t["src_facts"], t["fact_updates"])


# --------------------------------------------------------------------------
# insert_fact_rows

INSERT_ORDER = ["batch_no", "dict1_id", "dict2_id", "comments", "created"]


def insert_fact_rows(src_facts: DataFrame, fact_inserts: DataFrame, at) -> DataFrame:
    """New fact rows with serial ids and default timestamps.

    Ids run from ``max(id) + 1`` without gaps, assigned in a repeatable order
    of the inserted rows through a distributed dense index; ``created``
    defaults to the insert time and ``modified`` is NULL.
    """
    return insert_with_defaults(src_facts, fact_inserts, "id",
                                {"created": ts_lit(at),
                                 "modified": F.lit(None).cast("timestamp_ntz")}, INSERT_ORDER)


INSERT_FACT_ROWS_SQL = """
SELECT (SELECT max(id) FROM src_facts) + row_number() OVER (
         ORDER BY batch_no NULLS FIRST, dict1_id NULLS FIRST, dict2_id NULLS FIRST,
                  comments NULLS FIRST, created NULLS FIRST) AS id,
  dict1_id, dict2_id, comments,
  coalesce(created, (SELECT max(inserted_at) + INTERVAL 1 DAY FROM load_log)) AS created,
  NULL::TIMESTAMP AS modified
FROM fact_inserts
"""


def source_dataset(spark: SparkSession, tables_dir: str, root: str | None = None) -> StageDataset:
    """The source tables as a dataset whose writes commit together."""
    t = Tables(spark, tables_dir)
    return StageDataset(spark, root or fresh_dir(spark, "source"),
                        {"src_facts": SRC_FACTS, "src_dict1": SRC_DICT1, "src_dict2": SRC_DICT2},
                        schema_name="source",
                        base_tables={n: t[n] for n in SOURCE_TABLES})


def insert_fact_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the queued rows and append them to a copy of the source fact table."""
    t = Tables(spark, tables_dir)
    load_id, at = next_load(t["load_log"])
    rows = insert_fact_rows(t["src_facts"], t["fact_inserts"], at).checkpoint(eager=True)
    src = source_dataset(spark, tables_dir)
    folder, n, _ = src.append("src_facts", rows, load_id)
    src.commit(load_id, at, [TableWrite("src_facts", "append", folder, n, None)])
    return rows


# --------------------------------------------------------------------------
# modify_source

def modify_source(tables: dict[str, DataFrame], at, seed: int = 42, facts: int = 300,
                  dict1: int = 5, dict2: int = 5) -> dict[str, DataFrame]:
    """One simulated round of source activity on exact-size random samples.

    ``facts`` fact ids get new dictionary references drawn uniformly from
    existing keys, a new 255-character comment and ``modified = at``;
    ``dict1`` dict1 rows get a new 30-character value and ``modified = at``;
    ``dict2`` dict2 rows a new 30-character value.  Nothing is added or
    removed.  Choices follow seeded hashes, so any partitioning gives the same
    round.
    """
    facts_df, d1, d2 = tables["src_facts"], tables["src_dict1"], tables["src_dict2"]
    stamp = ts_lit(at)
    chosen = sample_exact(facts_df.select("id"), "id", facts, f"{seed}:facts")
    chosen = assign_foreign_keys(chosen.withColumn("dict1_id", F.lit(None).cast("bigint")),
                                 d1.select("dict_id"), "dict1_id", "id", seed)
    chosen = assign_foreign_keys(chosen.withColumn("dict2_id", F.lit(None).cast("bigint")),
                                 d2.select("dict_id"), "dict2_id", "id", seed)
    chosen = chosen.withColumn("comments", random_text(f"{seed}:comments", F.col("id"), 255))
    if facts <= MAX_BROADCAST_ROWS:
        chosen = F.broadcast(chosen)  # so that the fact table needs no shuffle
    new_facts = update_by_key(facts_df, chosen, ["id"], ["dict1_id", "dict2_id", "comments"],
                              touch="modified", touch_value=stamp)
    c1 = (sample_exact(d1.select("dict_id"), "dict_id", dict1, f"{seed}:dict1")
          .withColumn("dict_value", random_text(f"{seed}:dict1", F.col("dict_id"), 30)))
    new_d1 = update_by_key(d1, c1, ["dict_id"], ["dict_value"], touch="modified", touch_value=stamp)
    c2 = (sample_exact(d2.select("dict_id"), "dict_id", dict2, f"{seed}:dict2")
          .withColumn("dict_value", random_text(f"{seed}:dict2", F.col("dict_id"), 30)))
    new_d2 = update_by_key(d2, c2, ["dict_id"], ["dict_value"])
    return {"src_facts": new_facts, "src_dict1": new_d1, "src_dict2": new_d2}


def modify_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one round and commit the three new source tables together."""
    t = Tables(spark, tables_dir)
    load_id, at = next_load(t["load_log"])
    src = source_dataset(spark, tables_dir)
    new = modify_source({n: t[n] for n in SOURCE_TABLES}, at)
    writes = []
    for name, df in new.items():
        folder, n = src.write_full(name, df, load_id)
        writes.append(TableWrite(name, "replace", folder, n, None))
    src.commit(load_id, at, writes)
    return src.table("src_facts")

