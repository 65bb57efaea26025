"""Load reports: counts, cursors, ledger health, freshness and history sizes.

These answer the questions a team asks after each load: how many rows each
table and view holds, where each table's cursor stands, which loads failed or
are unknown, how far the stage trails the source, and which source changes no
incremental load can pick up.  All counts combine map-side before any shuffle;
only one-row results (a cursor value) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.core import micros_between, ts_lit
from ledgerline.operators.current import actual_view
from ledgerline.operators.joins import checked_broadcast, union_all
from ledgerline.operators.ledger import (
    committed_loads, committed_loads_snapshot, committed_rows, load_states_snapshot,
)
from ledgerline.plans.current_state import ACTUAL_DICT1_SQL, ACTUAL_FACTS_SQL
from ledgerline.plans.params import LOADS_CTE
from ledgerline.sources.schemas import FACT_COLUMNS
from ledgerline.sources.tables import Tables


def committed_cursor(stage: DataFrame, load_log: DataFrame, column: str = "modified"):
    """Greatest non-NULL cursor value among rows of committed loads, or None."""
    row = committed_rows(stage, load_log).agg(F.max(column).alias("c")).first()
    return row["c"]


def _count(df: DataFrame, **labels) -> DataFrame:
    out = df.agg(F.count(F.lit(1)).alias("row_count"))
    return out.select(*[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


# --------------------------------------------------------------------------
# modified_row_counts

DEFAULT_MODIFIED_TABLES = ["src_facts", "src_dict1", "src_dict2", "stage_facts", "stage_dict1"]


def modified_row_counts(tables: dict[str, DataFrame],
                        include: list[str] | None = None) -> DataFrame:
    """Rows with a non-NULL ``modified`` per chosen table that has the column.

    An empty ``include`` means every table given; unknown names are ignored;
    tables without a ``modified`` column are left out rather than reported 0.
    """
    names = [n for n in (include or list(tables)) if n in tables]
    frames = [tables[n].agg(F.count("modified").alias("modified_count"))
              .select(F.lit(n).alias("table_name"), "modified_count")
              for n in names if "modified" in tables[n].columns]
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, modified_count bigint")
    return union_all(frames)


MODIFIED_ROW_COUNTS_SQL = """
SELECT 'src_facts' AS table_name, count(modified) AS modified_count FROM src_facts
UNION ALL SELECT 'src_dict1', count(modified) FROM src_dict1
UNION ALL SELECT 'stage_facts', count(modified) FROM stage_facts
UNION ALL SELECT 'stage_dict1', count(modified) FROM stage_dict1
"""


def modified_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return modified_row_counts({n: t[n] for n in DEFAULT_MODIFIED_TABLES})


# --------------------------------------------------------------------------
# reconcile_source_stage_counts, stage_count_report

def reconcile_source_stage_counts(src: dict[str, DataFrame], stage: dict[str, DataFrame],
                                  load_log: DataFrame) -> DataFrame:
    """Source row counts against the stage's current state, under the rule 'equal'.

    Pairs: facts with the facts actual view, dict1 with the dict1 actual view,
    dict2 with the open type-2 versions.  A missing side counts 0.
    """
    spark = load_log.sparkSession
    empty = spark.createDataFrame([], "x int")

    def n_rows(df):
        return df if df is not None else empty

    pairs = [
        ("src_facts", "stage_facts_a", src.get("src_facts"),
         actual_view(stage["stage_facts"], load_log, ["id"]) if "stage_facts" in stage else None),
        ("src_dict1", "stage_dict1_a", src.get("src_dict1"),
         actual_view(stage["stage_dict1"], load_log, ["dict_id"]) if "stage_dict1" in stage else None),
        ("src_dict2", "stage_dict2", src.get("src_dict2"),
         stage["stage_dict2"].where(F.col("_valid_to").isNull()) if "stage_dict2" in stage else None),
    ]
    frames = []
    for source_name, stage_name, s, v in pairs:
        e = _count(n_rows(s), source_table=source_name).withColumnRenamed("row_count", "expected")
        a = _count(n_rows(v), stage_object=stage_name).withColumnRenamed("row_count", "actual")
        frames.append(e.join(a.withColumn("source_table", F.lit(source_name)), "source_table"))
    out = union_all(frames)
    return out.select("source_table", "stage_object", "expected", "actual",
                      (F.col("expected") == F.col("actual")).alias("ok"))


RECONCILE_SOURCE_STAGE_COUNTS_SQL = f"""
WITH p AS (
  SELECT 'src_facts' AS source_table, 'stage_facts_a' AS stage_object,
         (SELECT count(*) FROM src_facts) AS expected, (SELECT count(*) FROM ({ACTUAL_FACTS_SQL})) AS actual
  UNION ALL
  SELECT 'src_dict1', 'stage_dict1_a', (SELECT count(*) FROM src_dict1),
         (SELECT count(*) FROM ({ACTUAL_DICT1_SQL}))
  UNION ALL
  SELECT 'src_dict2', 'stage_dict2', (SELECT count(*) FROM src_dict2),
         (SELECT count(*) FROM stage_dict2 WHERE _valid_to IS NULL))
SELECT *, expected = actual AS ok FROM p
"""


def reconcile_source_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile_source_stage_counts(
        t.present("src_facts", "src_dict1", "src_dict2"),
        t.present("stage_facts", "stage_dict1", "stage_dict2"), t["load_log"])


def stage_count_report(stage: dict[str, DataFrame], load_log: DataFrame) -> DataFrame:
    """Rows per stage table and per actual view (all rows, duplicates included)."""
    views = {"stage_facts_a": actual_view(stage["stage_facts"], load_log, ["id"]),
             "stage_dict1_a": actual_view(stage["stage_dict1"], load_log, ["dict_id"])}
    frames = [_count(df, object_name=n, kind="table") for n, df in stage.items()]
    frames += [_count(df, object_name=n, kind="view") for n, df in views.items()]
    return union_all(frames)


STAGE_COUNT_REPORT_SQL = f"""
SELECT 'stage_facts' AS object_name, 'table' AS kind, count(*) AS row_count FROM stage_facts
UNION ALL SELECT 'stage_dict1', 'table', count(*) FROM stage_dict1
UNION ALL SELECT 'stage_dict2', 'table', count(*) FROM stage_dict2
UNION ALL SELECT 'stage_facts_a', 'view', count(*) FROM ({ACTUAL_FACTS_SQL})
UNION ALL SELECT 'stage_dict1_a', 'view', count(*) FROM ({ACTUAL_DICT1_SQL})
"""


def stage_count_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stage_count_report({n: t[n] for n in ["stage_facts", "stage_dict1", "stage_dict2"]},
                              t["load_log"])


# --------------------------------------------------------------------------
# generic counts and reconciliation rules

def table_counts(tables: dict[str, DataFrame], include: list[str] | None = None,
                 views: dict[str, DataFrame] | None = None) -> DataFrame:
    """``(table_name, row_count)`` per chosen table and, optionally, per view.

    Unknown names are ignored; an empty ``include`` means all.  One query: the
    per-table counts are unioned.
    """
    objects = dict(tables)
    objects.update(views or {})
    names = [n for n in (include or list(objects)) if n in objects]
    if not names:
        return SparkSession.active().createDataFrame([], "table_name string, row_count bigint")
    return union_all([_count(objects[n], table_name=n) for n in names])


RULES = ("equal", "plus_changed", "multiple")


def reconcile_counts(source: DataFrame, stage: DataFrame, rule: str = "equal",
                     changed: DataFrame | None = None, factor: int = 2) -> DataFrame:
    """Compare per-table counts of two ``table_counts`` results under a rule.

    'equal': stage = source.  'plus_changed': stage = source + changed rows
    (an append run adds one row per change).  'multiple': stage = factor x
    source (repeated full copies).  A table missing on one side counts 0.
    Returns ``(table_name, expected, actual, ok)``.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}")
    s = source.select("table_name", F.col("row_count").alias("_src"))
    t = stage.select("table_name", F.col("row_count").alias("actual"))
    joined = s.join(t, "table_name", "full_outer")
    if changed is not None:
        joined = joined.join(changed.select("table_name", F.col("row_count").alias("_chg")),
                             "table_name", "left")
    else:
        joined = joined.withColumn("_chg", F.lit(0))
    src = F.coalesce(F.col("_src"), F.lit(0))
    expected = {"equal": src, "plus_changed": src + F.coalesce(F.col("_chg"), F.lit(0)),
                "multiple": src * F.lit(int(factor))}[rule]
    actual = F.coalesce(F.col("actual"), F.lit(0))
    return joined.select("table_name", expected.cast("bigint").alias("expected"),
                         actual.cast("bigint").alias("actual"), (expected == actual).alias("ok"))


# --------------------------------------------------------------------------
# cursor_watermark

def cursor_watermark(stage: dict[str, DataFrame], load_log: DataFrame) -> DataFrame:
    """Each stage table's cursor and the committed loads present in it.

    Rows are first reduced to one per load (map-side), then to one per table.
    """
    frames = []
    for name, df in stage.items():
        per_load = (committed_rows(df, load_log).groupBy("_load_id", "load_time")
                    .agg(F.max("modified").alias("m")))
        frames.append(per_load.agg(
            F.max("m").alias("cursor_value"),
            F.count(F.lit(1)).alias("committed_loads"),
            F.max_by("_load_id", F.struct("load_time", "_load_id")).alias("last_load_id"))
            .select(F.lit(name).alias("table_name"), "cursor_value", "committed_loads",
                    "last_load_id"))
    return union_all(frames)


def _cursor_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, max(s.modified) AS cursor_value,
  count(DISTINCT s._load_id) AS committed_loads,
  arg_max(s._load_id, (l.load_time, s._load_id)) AS last_load_id
FROM {table} s JOIN loads l ON s._load_id = l.load_id"""


CURSOR_WATERMARK_SQL = f"""
WITH {LOADS_CTE}
{_cursor_sql('stage_facts')}
UNION ALL
{_cursor_sql('stage_dict1')}
"""


def cursor_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cursor_watermark({"stage_facts": t["stage_facts"], "stage_dict1": t["stage_dict1"]},
                            t["load_log"])


# --------------------------------------------------------------------------
# load_summary, uncommitted_rows_report

def _status_column() -> F.Column:
    return F.coalesce(F.col("status"), F.lit("unknown"))


def load_summary(stage: dict[str, DataFrame], load_log: DataFrame) -> DataFrame:
    """One row per (load id, stage append table): rows written and load status."""
    per_table = union_all([
        df.groupBy("_load_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("modified").isNull()).alias("null_cursor_rows"))
        .withColumn("table_name", F.lit(name))
        for name, df in stage.items()])
    ids = union_all([load_log.select(F.col("load_id").alias("_load_id"))]
                    + [df.select("_load_id") for df in stage.values()]).distinct()
    grid = union_all([ids.withColumn("table_name", F.lit(name)) for name in stage])
    states = load_states_snapshot(load_log)
    out = (grid.join(per_table, ["_load_id", "table_name"], "left")
           .join(states, F.col("_load_id") == states["load_id"], "left"))
    return out.select(F.col("_load_id").alias("load_id"), "table_name",
                      F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                      F.coalesce("null_cursor_rows", F.lit(0)).cast("bigint")
                      .alias("null_cursor_rows"),
                      _status_column().alias("status"), "load_time")


LOAD_SUMMARY_SQL = """
WITH st AS (
  SELECT load_id, CASE WHEN bool_or(status = 0) THEN 'committed' WHEN bool_or(status = 1)
         THEN 'started' ELSE 'unknown' END AS status,
         max(CASE WHEN status = 0 THEN inserted_at END) AS load_time
  FROM load_log GROUP BY load_id),
ids AS (SELECT load_id FROM load_log UNION SELECT _load_id FROM stage_facts
        UNION SELECT _load_id FROM stage_dict1),
c AS (SELECT 'stage_facts' AS table_name, _load_id, count(*) AS n,
             count(*) FILTER (WHERE modified IS NULL) AS nn FROM stage_facts GROUP BY _load_id
      UNION ALL
      SELECT 'stage_dict1', _load_id, count(*), count(*) FILTER (WHERE modified IS NULL)
      FROM stage_dict1 GROUP BY _load_id),
g AS (SELECT ids.load_id, t.table_name FROM ids,
      (VALUES ('stage_facts'), ('stage_dict1')) t(table_name))
SELECT g.load_id, g.table_name, coalesce(c.n, 0) AS row_count,
       coalesce(c.nn, 0) AS null_cursor_rows, coalesce(st.status, 'unknown') AS status,
       st.load_time
FROM g LEFT JOIN c ON g.load_id IS NOT DISTINCT FROM c._load_id AND g.table_name = c.table_name
LEFT JOIN st ON g.load_id = st.load_id
"""


def load_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_summary({"stage_facts": t["stage_facts"], "stage_dict1": t["stage_dict1"]},
                        t["load_log"])


def uncommitted_rows_report(stage: dict[str, DataFrame], keys: dict[str, str],
                            load_log: DataFrame) -> DataFrame:
    """Stage rows no reader may see, per table and load: started or unknown loads."""
    states = load_states_snapshot(load_log)
    frames = []
    for name, df in stage.items():
        key = keys[name]
        rows = (df.join(states, df["_load_id"] == states["load_id"], "left")
                .where(F.col("status").isNull() | (F.col("status") != "committed")))
        per_key = rows.groupBy("_load_id", "status", key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.groupBy("_load_id", "status").agg(
            F.sum("n").alias("row_count"), F.count(key).alias("keys"))
            .select(F.lit(name).alias("table_name"), "_load_id",
                    F.when(F.col("status") == "started", F.lit("started"))
                    .otherwise(F.lit("unknown")).alias("reason"),
                    F.col("row_count").cast("bigint").alias("row_count"), "keys"))
    return union_all(frames)


UNCOMMITTED_ROWS_REPORT_SQL = """
WITH st AS (SELECT load_id, bool_or(status = 0) AS done, bool_or(status = 1) AS started
            FROM load_log GROUP BY load_id)
SELECT 'stage_facts' AS table_name, s._load_id,
       CASE WHEN st.started THEN 'started' ELSE 'unknown' END AS reason,
       count(*) AS row_count, count(DISTINCT s.id) AS keys
FROM stage_facts s LEFT JOIN st ON s._load_id = st.load_id
WHERE st.done IS NULL OR NOT st.done GROUP BY ALL
UNION ALL
SELECT 'stage_dict1', s._load_id, CASE WHEN st.started THEN 'started' ELSE 'unknown' END,
       count(*), count(DISTINCT s.dict_id)
FROM stage_dict1 s LEFT JOIN st ON s._load_id = st.load_id
WHERE st.done IS NULL OR NOT st.done GROUP BY ALL
"""


def uncommitted_rows_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return uncommitted_rows_report({"stage_facts": t["stage_facts"], "stage_dict1": t["stage_dict1"]},
                                   {"stage_facts": "id", "stage_dict1": "dict_id"}, t["load_log"])


# --------------------------------------------------------------------------
# ledger_anomalies, schema_version_history

def ledger_anomalies(load_log: DataFrame, stage: dict[str, DataFrame]) -> DataFrame:
    """Ledger irregularities that change what readers see.

    'started_only' and 'unknown' loads, and pairs of committed loads with
    equal load time ('same_time') or with completion order against id order
    ('out_of_order').  The pair checks join the committed-load list (one row
    per load, broadcast after a size check) with itself; the stage tables are
    only reduced to their distinct load ids.
    """
    null_id = F.lit(None).cast("bigint").alias("other_load_id")
    by_load = load_log.groupBy("load_id").agg(
        F.max((F.col("status") == 0).cast("int")).alias("done"),
        F.max((F.col("status") == 1).cast("int")).alias("started"))
    started_only = (by_load.where((F.col("started") == 1) & (F.col("done") == 0))
                    .select("load_id", F.lit("started_only").alias("anomaly"), null_id))
    used = union_all([df.select(F.col("_load_id").alias("load_id")) for df in stage.values()])
    unknown = (used.where(F.col("load_id").isNotNull()).distinct()
               .join(checked_broadcast(load_log.select("load_id").distinct()), "load_id",
                     "left_anti")
               .select("load_id", F.lit("unknown").alias("anomaly"), null_id))
    loads = committed_loads(load_log)
    a = loads.select(F.col("load_id").alias("a_id"), F.col("load_time").alias("a_time"))
    b = checked_broadcast(loads.select(F.col("load_id").alias("b_id"),
                                       F.col("load_time").alias("b_time")))
    same = (a.join(b, (F.col("a_time") == F.col("b_time")) & (F.col("a_id") < F.col("b_id")))
            .select(F.col("a_id").alias("load_id"), F.lit("same_time").alias("anomaly"),
                    F.col("b_id").alias("other_load_id")))
    out_of_order = (a.join(b, (F.col("a_id") < F.col("b_id")) & (F.col("a_time") > F.col("b_time")))
                    .select(F.col("a_id").alias("load_id"), F.lit("out_of_order").alias("anomaly"),
                            F.col("b_id").alias("other_load_id")))
    return union_all([started_only, unknown, same, out_of_order])


LEDGER_ANOMALIES_SQL = f"""
WITH {LOADS_CTE},
by_load AS (SELECT load_id, bool_or(status = 0) AS done, bool_or(status = 1) AS started
            FROM load_log GROUP BY load_id)
SELECT load_id, 'started_only' AS anomaly, NULL::BIGINT AS other_load_id FROM by_load
WHERE started AND NOT done
UNION
SELECT u.load_id, 'unknown', NULL FROM (SELECT _load_id AS load_id FROM stage_facts
  UNION SELECT _load_id FROM stage_dict1) u
WHERE u.load_id IS NOT NULL AND u.load_id NOT IN (SELECT load_id FROM load_log)
UNION
SELECT a.load_id, 'same_time', b.load_id FROM loads a JOIN loads b
  ON a.load_time = b.load_time AND a.load_id < b.load_id
UNION
SELECT a.load_id, 'out_of_order', b.load_id FROM loads a JOIN loads b
  ON a.load_id < b.load_id AND a.load_time > b.load_time
"""


def ledger_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger_anomalies(t["load_log"], {"stage_facts": t["stage_facts"],
                                            "stage_dict1": t["stage_dict1"]})


def schema_version_history(load_log: DataFrame, schema_name: str = "stage") -> DataFrame:
    """Each stage schema version with the loads that first and last used it."""
    rows = load_log.where((F.col("status") == 0) & (F.col("schema_name") == schema_name))
    return rows.groupBy("schema_version_hash").agg(
        F.min_by("load_id", F.struct("inserted_at", "load_id")).alias("first_load_id"),
        F.max_by("load_id", F.struct("inserted_at", "load_id")).alias("last_load_id"),
        F.count_distinct("load_id").alias("loads"),
        F.min("inserted_at").alias("first_at"))


SCHEMA_VERSION_HISTORY_SQL = """
SELECT schema_version_hash,
  arg_min(load_id, (inserted_at, load_id)) AS first_load_id,
  arg_max(load_id, (inserted_at, load_id)) AS last_load_id,
  count(DISTINCT load_id) AS loads, min(inserted_at) AS first_at
FROM load_log WHERE status = 0 AND schema_name = 'stage' GROUP BY schema_version_hash
"""


def schema_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_version_history(Tables(spark, tables_dir)["load_log"])


# --------------------------------------------------------------------------
# versions_per_key, approximate monitors, update_batch_sizes

def versions_per_key(stage_facts: DataFrame, load_log: DataFrame) -> DataFrame:
    """How many ids have v distinct committed versions, for each v.

    Three aggregations, each combined map-side: rows per (id, version), then
    versions per id, then ids per version count.
    """
    rows = committed_rows(stage_facts, load_log)
    per_version = rows.groupBy("id", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("id").agg(F.count(F.lit(1)).alias("versions"),
                                           F.sum("n").alias("n"))
    return per_id.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"),
                                          F.sum("n").cast("bigint").alias("row_count"))


VERSIONS_PER_KEY_SQL = f"""
WITH {LOADS_CTE},
r AS (SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
v AS (SELECT id, count(*) AS n FROM r GROUP BY id, dict1_id, dict2_id, comments, created, modified),
k AS (SELECT id, count(*) AS versions, sum(n) AS n FROM v GROUP BY id)
SELECT versions, count(*) AS keys, sum(n)::BIGINT AS row_count FROM k GROUP BY versions
"""


def versions_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return versions_per_key(t["stage_facts"], t["load_log"])


def approx_distinct_keys_per_load(stage_facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an estimate of distinct ids per load id (HyperLogLog++).

    Sketches merge map-side, so the cost is one pass with a small state per
    load, whatever the number of ids.
    """
    return stage_facts.groupBy("_load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_keys"))


def approx_distinct_keys_per_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keys_per_load(Tables(spark, tables_dir)["stage_facts"])


QUANTILES = [0.5, 0.9, 0.99]


def approx_load_latency_quantiles(stage_facts: DataFrame, load_log: DataFrame,
                                  probabilities: list[float] | None = None,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of seconds from a fact's ``modified`` to its load time.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    about ``1 / accuracy``.
    """
    probabilities = probabilities or QUANTILES
    rows = committed_rows(stage_facts, load_log).where(F.col("modified").isNotNull())
    delay = (micros_between(F.col("load_time"), F.col("modified")) / F.lit(1_000_000.0))
    q = rows.agg(F.percentile_approx(delay, probabilities, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "delay_s")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]),
                     F.col("i") + 1).alias("p"), "delay_s")


def approx_load_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_load_latency_quantiles(t["stage_facts"], t["load_log"])


def update_batch_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per distinct non-NULL ``modified`` stamp: the size of each update."""
    return union_all([
        df.where(F.col("modified").isNotNull()).groupBy("modified")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "modified", "row_count")
        for name, df in tables.items()])


UPDATE_BATCH_SIZES_SQL = """
SELECT 'src_facts' AS table_name, modified, count(*) AS row_count FROM src_facts
WHERE modified IS NOT NULL GROUP BY modified
UNION ALL
SELECT 'src_dict1', modified, count(*) FROM src_dict1 WHERE modified IS NOT NULL GROUP BY modified
"""


def update_batch_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return update_batch_sizes({"src_facts": t["src_facts"], "src_dict1": t["src_dict1"]})


# --------------------------------------------------------------------------
# stage_lag_report, boundary_tie_rows, missed_late_updates, never_loaded_rows

def stage_lag_report(pairs: list[tuple[str, DataFrame, DataFrame]],
                     load_log: DataFrame) -> DataFrame:
    """How far each stage append table's cursor trails its source, and what waits.

    ``pairs`` holds ``(stage table name, source, stage)``.
    """
    frames = []
    for name, source, stage in pairs:
        cursor = committed_cursor(stage, load_log)
        waiting = (F.col("modified") > ts_lit(cursor)) if cursor is not None \
            else F.col("modified").isNotNull()
        frames.append(source.agg(F.max("modified").alias("source_max"),
                                 F.count_if(waiting).alias("pending"))
                      .select(F.lit(name).alias("table_name"), "source_max",
                              ts_lit(cursor).alias("cursor_value"), "pending"))
    out = union_all(frames)
    return out.select("table_name", "source_max", "cursor_value",
                      micros_between(F.col("source_max"), F.col("cursor_value")).alias("lag_us"),
                      "pending")


def _lag_sql(src: str, stage: str) -> str:
    return f"""SELECT '{stage}' AS table_name, (SELECT max(modified) FROM {src}) AS source_max,
  c.cv AS cursor_value,
  date_diff('microsecond', c.cv, (SELECT max(modified) FROM {src})) AS lag_us,
  (SELECT count(*) FROM {src} WHERE modified IS NOT NULL
     AND (c.cv IS NULL OR modified > c.cv)) AS pending
FROM (SELECT max(s.modified) AS cv FROM {stage} s JOIN loads l ON s._load_id = l.load_id) c"""


STAGE_LAG_REPORT_SQL = f"""
WITH {LOADS_CTE}
{_lag_sql('src_facts', 'stage_facts')}
UNION ALL
{_lag_sql('src_dict1', 'stage_dict1')}
"""


def stage_lag_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stage_lag_report([("stage_facts", t["src_facts"], t["stage_facts"]),
                             ("stage_dict1", t["src_dict1"], t["stage_dict1"])], t["load_log"])


def boundary_tie_rows(src_facts: DataFrame, stage_facts: DataFrame,
                      load_log: DataFrame) -> DataFrame:
    """Source facts stamped exactly at the committed cursor, and whether staged."""
    cursor = committed_cursor(stage_facts, load_log)
    spark = load_log.sparkSession
    if cursor is None:
        return spark.createDataFrame([], "id bigint, modified timestamp_ntz, staged boolean")
    at = ts_lit(cursor)
    staged = (committed_rows(stage_facts.where(F.col("modified") == at), load_log)
              .select(F.col("id").alias("st_id")).distinct().withColumn("staged", F.lit(True)))
    ties = src_facts.where(F.col("modified") == at).select("id", "modified")
    return (ties.join(staged, F.col("id") == F.col("st_id"), "left")
            .select("id", "modified", F.coalesce("staged", F.lit(False)).alias("staged")))


BOUNDARY_TIE_ROWS_SQL = f"""
WITH {LOADS_CTE},
c AS (SELECT s.id, s.modified FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
cur AS (SELECT max(modified) AS cv FROM c)
SELECT f.id, f.modified,
  EXISTS (SELECT 1 FROM c WHERE c.id = f.id AND c.modified = f.modified) AS staged
FROM src_facts f WHERE f.modified = (SELECT cv FROM cur)
"""


def boundary_tie_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return boundary_tie_rows(t["src_facts"], t["stage_facts"], t["load_log"])


def missed_late_updates(src_facts: DataFrame, stage_facts: DataFrame,
                        load_log: DataFrame) -> DataFrame:
    """Source updates stamped behind the committed cursor and never staged."""
    cursor = committed_cursor(stage_facts, load_log)
    spark = load_log.sparkSession
    if cursor is None:
        return spark.createDataFrame(
            [], "id bigint, modified timestamp_ntz, cursor_value timestamp_ntz, lag_us bigint")
    at = ts_lit(cursor)
    behind = src_facts.where(F.col("modified") < at).select("id", "modified")
    staged = committed_rows(stage_facts.where(F.col("modified") < at), load_log).select(
        "id", "modified")
    missed = behind.join(staged, ["id", "modified"], "left_anti")
    return missed.select("id", "modified", at.alias("cursor_value"),
                         micros_between(at, F.col("modified")).alias("lag_us"))


MISSED_LATE_UPDATES_SQL = f"""
WITH {LOADS_CTE},
c AS (SELECT s.id, s.modified FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
cur AS (SELECT max(modified) AS cv FROM c)
SELECT f.id, f.modified, (SELECT cv FROM cur) AS cursor_value,
  date_diff('microsecond', f.modified, (SELECT cv FROM cur)) AS lag_us
FROM src_facts f
WHERE f.modified < (SELECT cv FROM cur)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.id = f.id AND c.modified = f.modified)
"""


def missed_late_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return missed_late_updates(t["src_facts"], t["stage_facts"], t["load_log"])


def never_loaded_rows(src_facts: DataFrame, stage_facts: DataFrame,
                      load_log: DataFrame) -> DataFrame:
    """Never-updated source facts that no completed load has staged."""
    staged = committed_rows(stage_facts.select("id", "_load_id"), load_log).select("id")
    return (src_facts.where(F.col("modified").isNull()).select("id", "created")
            .join(staged, "id", "left_anti"))


NEVER_LOADED_ROWS_SQL = f"""
WITH {LOADS_CTE}
SELECT f.id, f.created FROM src_facts f
WHERE f.modified IS NULL AND NOT EXISTS (
  SELECT 1 FROM stage_facts s JOIN loads l ON s._load_id = l.load_id WHERE s.id = f.id)
"""


def never_loaded_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return never_loaded_rows(t["src_facts"], t["stage_facts"], t["load_log"])


# --------------------------------------------------------------------------
# load_gap_report

def load_gap_report(load_log: DataFrame) -> DataFrame:
    """Time between consecutive completed loads, in completion order.

    Loads run about daily, so a long gap marks a missed run and a tiny one a
    rerun.  The order runs over the committed-load snapshot (one row per
    load, metadata), so the window over all loads reads only that.
    """
    loads = committed_loads_snapshot(load_log)
    order = Window.orderBy("load_time", "load_id")
    previous = F.lag("load_time").over(order)
    return loads.select(
        "load_id", "load_time", F.lag("load_id").over(order).alias("previous_load_id"),
        (micros_between(F.col("load_time"), previous) / F.lit(1_000_000.0)).alias("gap_s"))


LOAD_GAP_REPORT_SQL = f"""
WITH {LOADS_CTE}
SELECT load_id, load_time,
  lag(load_id) OVER w AS previous_load_id,
  date_diff('microsecond', lag(load_time) OVER w, load_time) / 1000000.0 AS gap_s
FROM loads WINDOW w AS (ORDER BY load_time, load_id)
"""


def load_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_gap_report(Tables(spark, tables_dir)["load_log"])
