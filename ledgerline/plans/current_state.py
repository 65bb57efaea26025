"""Jobs over the current state of the stage tables.

The stage tables are append histories: one fact id has a row per load that
saw it change.  These jobs answer what readers see (the actual view), what
they saw after an earlier load (time travel), how the state moved between two
loads, and how the current facts relate to the dictionaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.core import rows_differ, ts_lit
from ledgerline.operators.current import actual_view, view_order, latest_per_key, state_after
from ledgerline.operators.history import run_starts, with_neighbours
from ledgerline.operators.joins import hot_keys, lookup_join
from ledgerline.operators.ledger import committed_rows, load_time_of, with_load_state
from ledgerline.plans.params import (
    LAST_LOAD_SQL, LOADS_CTE, MIDDLE_LOAD_SQL, last_committed_load, middle_committed_load,
)
from ledgerline.sources.schemas import FACT_COLUMNS, STAGE_DICT1, STAGE_FACTS
from ledgerline.sources.tables import Tables

log = logging.getLogger(__name__)

STAGE_FACT_COLUMNS = STAGE_FACTS.fieldNames()
STAGE_DICT1_COLUMNS = STAGE_DICT1.fieldNames()

# The actual view of stage_facts: newest committed row per id.
ACTUAL_FACTS_SQL = f"""
WITH {LOADS_CTE}
SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id
QUALIFY row_number() OVER (PARTITION BY s.id
    ORDER BY l.load_time DESC, s._load_id DESC, s._row_id DESC) = 1
"""

ACTUAL_DICT1_SQL = f"""
WITH {LOADS_CTE}
SELECT s.* FROM stage_dict1 s JOIN loads l ON s._load_id = l.load_id
QUALIFY row_number() OVER (PARTITION BY s.dict_id
    ORDER BY l.load_time DESC, s._load_id DESC, s._row_id DESC) = 1
"""

# Open stage_dict2 versions, one per key: latest _valid_from, then greater _load_id.
OPEN_DICT2_SQL = """
SELECT * FROM stage_dict2 WHERE _valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY dict_id
    ORDER BY _valid_from DESC, _load_id DESC, dict_value DESC) = 1
"""


def open_versions(history: DataFrame) -> DataFrame:
    """One open version per key of a type-2 history (``_valid_to`` NULL).

    A key with several open versions keeps the latest ``_valid_from``, then
    the greater ``_load_id``, then the greater value, so the choice is
    repeatable.
    """
    return latest_per_key(history.where(F.col("_valid_to").isNull()), ["dict_id"],
                          [F.col("_valid_from").desc(), F.col("_load_id").desc(),
                           F.col("dict_value").desc()])


# --------------------------------------------------------------------------
# committed_stage_rows

def committed_stage_rows(stage_facts: DataFrame, load_log: DataFrame) -> DataFrame:
    """Stage fact rows of committed loads, each with its load's completion time."""
    return committed_rows(stage_facts, load_log)


COMMITTED_STAGE_ROWS_SQL = f"""
WITH {LOADS_CTE}
SELECT s.*, l.load_time FROM stage_facts s JOIN loads l ON s._load_id = l.load_id
"""


def committed_stage_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return committed_stage_rows(t["stage_facts"], t["load_log"])


# --------------------------------------------------------------------------
# refresh_actual_views

def refresh_actual_views(spark: SparkSession, stage: dict[str, DataFrame],
                         load_log: DataFrame | None,
                         keys: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Define ``<table>_a`` for each stage append table as a temporary view.

    The view is the newest committed row per key.  With no ledger no view is
    defined and a warning is logged.  Views capture the tables' file lists, so
    they are redefined after each load.
    """
    keys = keys or {"stage_facts": ["id"], "stage_dict1": ["dict_id"]}
    if load_log is None:
        log.warning("no load ledger: actual views are not defined")
        return {}
    views = {}
    for name, df in stage.items():
        view = actual_view(df, load_log, keys[name])
        view.createOrReplaceTempView(f"{name}_a")
        views[f"{name}_a"] = view
    return views


def refresh_actual_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    views = refresh_actual_views(
        spark, {"stage_facts": t["stage_facts"], "stage_dict1": t["stage_dict1"]},
        t.present("load_log").get("load_log"))
    return spark.table("stage_facts_a") if views else spark.createDataFrame([], STAGE_FACTS)


# --------------------------------------------------------------------------
# latest_by_cursor

def latest_by_cursor(stage_facts: DataFrame) -> DataFrame:
    """Per id, the staged row with the greatest ``modified``, whatever its load.

    A never-updated row (NULL ``modified``) loses to any update; ties go to the
    greater ``_load_id``, then the greater ``_row_id``.
    """
    return latest_per_key(stage_facts, ["id"], [
        F.col("modified").desc_nulls_last(), F.col("_load_id").desc(), F.col("_row_id").desc()])


LATEST_BY_CURSOR_SQL = """
SELECT * FROM stage_facts
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY modified DESC NULLS LAST, _load_id DESC, _row_id DESC) = 1
"""


def latest_by_cursor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_by_cursor(Tables(spark, tables_dir)["stage_facts"])


# --------------------------------------------------------------------------
# table_as_of_load

def table_as_of_load(stage_facts: DataFrame, load_log: DataFrame, load_id: int) -> DataFrame:
    """The stage fact table as readers saw it right after committed load ``load_id``."""
    return state_after(stage_facts, load_log, ["id"], load_id)


TABLE_AS_OF_MIDDLE_LOAD_SQL = f"""
WITH {LOADS_CTE},
cut AS (SELECT load_time FROM loads WHERE load_id = {MIDDLE_LOAD_SQL})
SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id
WHERE l.load_time <= (SELECT load_time FROM cut)
QUALIFY row_number() OVER (PARTITION BY s.id
    ORDER BY l.load_time DESC, s._load_id DESC, s._row_id DESC) = 1
"""


def table_as_of_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time travel to the committed load halfway through completion order."""
    t = Tables(spark, tables_dir)
    middle = middle_committed_load(t["load_log"])
    load_id = middle[0] if middle else -1
    return table_as_of_load(t["stage_facts"], t["load_log"], load_id)


# --------------------------------------------------------------------------
# changes_between_loads

def changes_between_loads(stage_facts: DataFrame, load_log: DataFrame,
                          load_a: int, load_b: int) -> DataFrame:
    """Fact ids added, removed or updated between the states after loads A and B.

    Both states come from one aggregation per id: the visible row after a
    load is the ``max_by`` of the id's committed rows under the view order,
    counting only rows whose load time is at or before that load's (rows
    outside get a NULL order key, which ``max_by`` skips).  One shuffle by
    id, combined map-side, instead of two top-1 windows and a full join.
    """
    cut_a, cut_b = load_time_of(load_log, load_a), load_time_of(load_log, load_b)
    cuts = [c for c in (cut_a, cut_b) if c is not None]
    if not cuts:
        return stage_facts.sparkSession.createDataFrame(
            [], "id bigint, change string, old_comments string, new_comments string, "
                "old_modified timestamp_ntz, new_modified timestamp_ntz")
    rows = committed_rows(stage_facts, load_log).where(F.col("load_time") <= ts_lit(max(cuts)))
    rank = F.struct("load_time", "_load_id", "_row_id")
    value = F.struct(*FACT_COLUMNS)

    def state(cut):
        if cut is None:
            return F.lit(None).cast("struct<dict1_id:bigint,dict2_id:bigint,comments:string,"
                                    "created:timestamp_ntz,modified:timestamp_ntz>")
        return F.max_by(value, F.when(F.col("load_time") <= ts_lit(cut), rank))

    both = rows.groupBy("id").agg(state(cut_a).alias("a"), state(cut_b).alias("b"))
    a_cols = [F.col(f"a.{c}").alias(f"a_{c}") for c in FACT_COLUMNS]
    b_cols = [F.col(f"b.{c}").alias(f"b_{c}") for c in FACT_COLUMNS]
    flat = both.select("id", F.col("a").isNotNull().alias("in_a"),
                       F.col("b").isNotNull().alias("in_b"), *a_cols, *b_cols)
    change = (F.when(~F.col("in_a") & F.col("in_b"), F.lit("added"))
              .when(F.col("in_a") & ~F.col("in_b"), F.lit("removed"))
              .when(F.col("in_a") & F.col("in_b") & rows_differ("a_", "b_", FACT_COLUMNS),
                    F.lit("updated")))
    return (flat.withColumn("change", change).where(F.col("change").isNotNull())
            .select("id", "change",
                    F.col("a_comments").alias("old_comments"),
                    F.col("b_comments").alias("new_comments"),
                    F.col("a_modified").alias("old_modified"),
                    F.col("b_modified").alias("new_modified")))


def _state_sql(name: str, load_sql: str) -> str:
    return f"""{name} AS (
    SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id
    WHERE l.load_time <= (SELECT load_time FROM loads WHERE load_id = {load_sql})
    QUALIFY row_number() OVER (PARTITION BY s.id
        ORDER BY l.load_time DESC, s._load_id DESC, s._row_id DESC) = 1)"""


CHANGES_MIDDLE_TO_LAST_LOAD_SQL = f"""
WITH {LOADS_CTE},
{_state_sql('sa', MIDDLE_LOAD_SQL)},
{_state_sql('sb', LAST_LOAD_SQL)}
SELECT coalesce(sa.id, sb.id) AS id,
  CASE WHEN sa.id IS NULL THEN 'added' WHEN sb.id IS NULL THEN 'removed' ELSE 'updated' END AS change,
  sa.comments AS old_comments, sb.comments AS new_comments,
  sa.modified AS old_modified, sb.modified AS new_modified
FROM sa FULL OUTER JOIN sb ON sa.id = sb.id
WHERE sa.id IS NULL OR sb.id IS NULL
   OR sa.dict1_id IS DISTINCT FROM sb.dict1_id OR sa.dict2_id IS DISTINCT FROM sb.dict2_id
   OR sa.comments IS DISTINCT FROM sb.comments OR sa.created IS DISTINCT FROM sb.created
   OR sa.modified IS DISTINCT FROM sb.modified
"""


def changes_between_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes from the middle committed load to the last one."""
    t = Tables(spark, tables_dir)
    middle = middle_committed_load(t["load_log"])
    last = last_committed_load(t["load_log"])
    return changes_between_loads(t["stage_facts"], t["load_log"],
                                 middle[0] if middle else -1, last[0] if last else -1)


# --------------------------------------------------------------------------
# fact_audit_trail

def fact_audit_trail(stage_facts: DataFrame, load_log: DataFrame,
                     ids: list[int] | None = None) -> DataFrame:
    """Every staged row of the chosen ids with its load's status and time.

    ``is_current`` marks the row the actual view selects for the id, and exact
    copies of it.  The visible row per id is a ``max_by`` under the view order,
    combined map-side, so an id with a huge history never sits in one task; only
    the row's load, row id and a hash of its values travel to the match;
    rows are then matched to it through the hot-key-splitting lookup join.
    ``ids=None`` audits every id.
    """
    stage = stage_facts if ids is None else stage_facts.where(F.col("id").isin(list(ids)))
    rows = with_load_state(stage, load_log)
    values = [F.col(c) for c in STAGE_FACT_COLUMNS]
    # The hash skips NULLs, so it also takes in which values are NULL.
    whole = F.struct("_load_id", "_row_id", F.xxhash64(*values, *[v.isNull() for v in values]))
    rank = F.struct("load_time", "_load_id", "_row_id")
    chosen = (committed_rows(stage, load_log).groupBy("id")
              .agg(F.max_by(whole, rank).alias("_chosen"))
              .select(F.col("id").alias("_cid"), "_chosen"))
    marked = lookup_join(rows.withColumn("_whole", whole), chosen, "id", "_cid", "left")
    current = (F.col("status") == "committed") & F.coalesce(
        F.col("_whole").eqNullSafe(F.col("_chosen")), F.lit(False))
    return marked.select("id", "_load_id", "_row_id", "modified", "comments", "status",
                         "load_time", current.alias("is_current"))


FACT_AUDIT_TRAIL_SQL = """
WITH st AS (
  SELECT load_id, bool_or(status = 0) AS done,
         max(CASE WHEN status = 0 THEN inserted_at END) AS load_time
  FROM load_log GROUP BY load_id),
r AS (
  SELECT s.*, CASE WHEN st.done THEN 'committed' WHEN st.load_id IS NOT NULL THEN 'started'
                   ELSE 'unknown' END AS status, st.load_time
  FROM stage_facts s LEFT JOIN st ON s._load_id = st.load_id),
cur AS (
  SELECT * FROM r WHERE status = 'committed'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_time DESC, _load_id DESC, _row_id DESC) = 1)
SELECT r.id, r._load_id, r._row_id, r.modified, r.comments, r.status, r.load_time,
  EXISTS (SELECT 1 FROM cur c WHERE c.id = r.id AND r.status = 'committed'
          AND c._load_id = r._load_id AND c._row_id = r._row_id
          AND c.dict1_id IS NOT DISTINCT FROM r.dict1_id AND c.dict2_id IS NOT DISTINCT FROM r.dict2_id
          AND c.comments IS NOT DISTINCT FROM r.comments AND c.created IS NOT DISTINCT FROM r.created
          AND c.modified IS NOT DISTINCT FROM r.modified) AS is_current
FROM r
"""


def fact_audit_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of every staged fact id."""
    t = Tables(spark, tables_dir)
    return fact_audit_trail(t["stage_facts"], t["load_log"])


# --------------------------------------------------------------------------
# history_to_validity_intervals

HISTORY_ORDER = ["load_time", "_load_id", "_row_id"]


def _version_starts(stage_facts: DataFrame, load_log: DataFrame) -> tuple[DataFrame, bool]:
    """Committed rows that start a version (``_first`` marks an id's first row).

    Also returns which plan the neighbour lookups use (see
    ``operators.history``): windows, or positions when an id is hot.
    """
    rows = committed_rows(stage_facts, load_log)
    by_position = bool(hot_keys(rows, "id"))
    return run_starts(rows, ["id"], HISTORY_ORDER, FACT_COLUMNS, by_position), by_position


def history_to_validity_intervals(stage_facts: DataFrame, load_log: DataFrame) -> DataFrame:
    """Each committed version of a fact with the load times it appeared and ended.

    Rows of one id in load order; consecutive rows with equal business
    columns are one version, and a value that returns after a change is a new
    version.  A version ends at the load time of the id's next version.
    """
    starts, by_position = _version_starts(stage_facts, load_log)
    ends = with_neighbours(starts, ["id"], HISTORY_ORDER, ["load_time"], by_position)
    return ends.select("id", *FACT_COLUMNS, F.col("load_time").alias("valid_from"),
                       F.col("_next_load_time").alias("valid_to"))


def versions_opened_per_load(stage_facts: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per committed load: fact versions it made visible, and ids it staged first.

    A load that only re-sends unchanged rows opens nothing and is not listed.
    A monitor of how much each load really changed, next to how much it wrote.
    """
    starts, _ = _version_starts(stage_facts, load_log)
    return starts.groupBy(F.col("_load_id").alias("load_id"), "load_time").agg(
        F.count(F.lit(1)).alias("versions_opened"),
        F.count_if(F.col("_first")).alias("new_keys"))


HISTORY_TO_VALIDITY_INTERVALS_SQL = f"""
WITH {LOADS_CTE},
r AS (SELECT s.*, l.load_time FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
m AS (
  SELECT *, row_number() OVER w AS rn,
    lag(dict1_id) OVER w AS p1, lag(dict2_id) OVER w AS p2, lag(comments) OVER w AS p3,
    lag(created) OVER w AS p4, lag(modified) OVER w AS p5
  FROM r WINDOW w AS (PARTITION BY id ORDER BY load_time, _load_id, _row_id)),
starts AS (
  SELECT * FROM m WHERE rn = 1 OR p1 IS DISTINCT FROM dict1_id OR p2 IS DISTINCT FROM dict2_id
    OR p3 IS DISTINCT FROM comments OR p4 IS DISTINCT FROM created OR p5 IS DISTINCT FROM modified)
SELECT id, dict1_id, dict2_id, comments, created, modified, load_time AS valid_from,
  lead(load_time) OVER (PARTITION BY id ORDER BY load_time, _load_id, _row_id) AS valid_to
FROM starts
"""


def history_to_validity_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history_to_validity_intervals(t["stage_facts"], t["load_log"])


VERSIONS_OPENED_PER_LOAD_SQL = f"""
WITH {LOADS_CTE},
r AS (SELECT s.*, l.load_time FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
m AS (
  SELECT *, row_number() OVER w AS rn,
    lag(dict1_id) OVER w AS p1, lag(dict2_id) OVER w AS p2, lag(comments) OVER w AS p3,
    lag(created) OVER w AS p4, lag(modified) OVER w AS p5
  FROM r WINDOW w AS (PARTITION BY id ORDER BY load_time, _load_id, _row_id)),
starts AS (
  SELECT * FROM m WHERE rn = 1 OR p1 IS DISTINCT FROM dict1_id OR p2 IS DISTINCT FROM dict2_id
    OR p3 IS DISTINCT FROM comments OR p4 IS DISTINCT FROM created OR p5 IS DISTINCT FROM modified)
SELECT _load_id AS load_id, load_time, count(*) AS versions_opened,
       count(*) FILTER (WHERE rn = 1) AS new_keys
FROM starts GROUP BY _load_id, load_time
"""


def versions_opened_per_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return versions_opened_per_load(t["stage_facts"], t["load_log"])


# --------------------------------------------------------------------------
# replay_upserts_in_order

def replay_upserts_in_order(stage_facts: DataFrame, load_log: DataFrame) -> DataFrame:
    """The upserted fact table rebuilt by replaying committed loads in order.

    Loads apply by load time, ties by smaller load id first; within a load
    the row with the greatest ``_row_id`` stands for its id; each step
    replaces or inserts and never deletes.  Replaying upserts one load at a
    time rewrites the table once per load; the same fold is computed in one
    pass as the last write per id under the replay order.
    """
    rows = committed_rows(stage_facts, load_log)
    return latest_per_key(rows, ["id"], view_order()).drop("load_time")


def replay_upserts_in_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay_upserts_in_order(t["stage_facts"], t["load_log"])


# --------------------------------------------------------------------------
# current_facts_enriched, facts_per_dict1, orphan_current_facts

def _actual_dict1(stage_dict1: DataFrame, load_log: DataFrame) -> DataFrame:
    return actual_view(stage_dict1, load_log, ["dict_id"])


def current_facts_enriched(stage_facts: DataFrame, stage_dict1: DataFrame,
                           stage_dict2: DataFrame, load_log: DataFrame) -> DataFrame:
    """Current facts with the current values of both dictionaries (NULL if none)."""
    facts = actual_view(stage_facts, load_log, ["id"]).select(
        "id", "dict1_id", "dict2_id", "comments", "modified")
    d1 = _actual_dict1(stage_dict1, load_log).select(
        F.col("dict_id").alias("d1_key"), F.col("dict_value").alias("dict1_value"))
    d2 = open_versions(stage_dict2).select(
        F.col("dict_id").alias("d2_key"), F.col("dict_value").alias("dict2_value"))
    out = lookup_join(facts, d1, "dict1_id", "d1_key", "left")
    out = lookup_join(out, d2, "dict2_id", "d2_key", "left")
    return out.select("id", "dict1_id", "dict2_id", "comments", "modified",
                      "dict1_value", "dict2_value")


CURRENT_FACTS_ENRICHED_SQL = f"""
WITH f AS ({ACTUAL_FACTS_SQL}), d1 AS ({ACTUAL_DICT1_SQL}), d2 AS ({OPEN_DICT2_SQL})
SELECT f.id, f.dict1_id, f.dict2_id, f.comments, f.modified,
       d1.dict_value AS dict1_value, d2.dict_value AS dict2_value
FROM f LEFT JOIN d1 ON f.dict1_id = d1.dict_id LEFT JOIN d2 ON f.dict2_id = d2.dict_id
"""


def current_facts_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return current_facts_enriched(t["stage_facts"], t["stage_dict1"], t["stage_dict2"],
                                  t["load_log"])


def facts_per_dict1(stage_facts: DataFrame, stage_dict1: DataFrame,
                    load_log: DataFrame) -> DataFrame:
    """Current facts per dict1 entry, with its current value and share of all facts.

    Counting by ``dict1_id`` combines map-side, so a hot entry costs one
    partial count per task.  The per-entry counts (one row per entry) are
    checkpointed, so the total and the join both read them instead of
    recomputing the view.
    """
    facts = actual_view(stage_facts, load_log, ["id"])
    counts = (facts.groupBy("dict1_id").agg(F.count(F.lit(1)).alias("facts"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("facts").alias("n")).first()["n"] or 0
    d1 = _actual_dict1(stage_dict1, load_log).select(
        F.col("dict_id").alias("d1_key"), F.col("dict_value").alias("dict1_value"))
    joined = counts.join(d1, counts["dict1_id"].eqNullSafe(d1["d1_key"]), "left")
    return joined.select("dict1_id", "dict1_value", "facts",
                         (F.col("facts") / F.lit(float(total) if total else None)
                          .cast("double")).alias("share"))


FACTS_PER_DICT1_SQL = f"""
WITH f AS ({ACTUAL_FACTS_SQL}), d1 AS ({ACTUAL_DICT1_SQL}),
c AS (SELECT dict1_id, count(*) AS facts FROM f GROUP BY dict1_id)
SELECT c.dict1_id, d1.dict_value AS dict1_value, c.facts,
       c.facts::DOUBLE / (SELECT count(*) FROM f) AS share
FROM c LEFT JOIN d1 ON c.dict1_id = d1.dict_id
"""


def facts_per_dict1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return facts_per_dict1(t["stage_facts"], t["stage_dict1"], t["load_log"])


def orphan_current_facts(stage_facts: DataFrame, stage_dict1: DataFrame,
                         stage_dict2: DataFrame, load_log: DataFrame) -> DataFrame:
    """Current facts whose references have no current dictionary row in the stage."""
    facts = actual_view(stage_facts, load_log, ["id"]).select("id", "dict1_id", "dict2_id")
    d1 = _actual_dict1(stage_dict1, load_log).select(F.col("dict_id").alias("d1_key"))
    d2 = (stage_dict2.where(F.col("_valid_to").isNull())
          .select(F.col("dict_id").alias("d2_key")).distinct())
    o1 = lookup_join(facts.where(F.col("dict1_id").isNotNull()), d1, "dict1_id", "d1_key",
                     "left_anti").select("id", F.lit("dict1_id").alias("column_name"),
                                         F.col("dict1_id").alias("missing_value"))
    o2 = lookup_join(facts.where(F.col("dict2_id").isNotNull()), d2, "dict2_id", "d2_key",
                     "left_anti").select("id", F.lit("dict2_id").alias("column_name"),
                                         F.col("dict2_id").alias("missing_value"))
    return o1.unionByName(o2)


ORPHAN_CURRENT_FACTS_SQL = f"""
WITH f AS ({ACTUAL_FACTS_SQL}), d1 AS ({ACTUAL_DICT1_SQL})
SELECT id, 'dict1_id' AS column_name, dict1_id AS missing_value FROM f
WHERE dict1_id IS NOT NULL AND dict1_id NOT IN (SELECT dict_id FROM d1 WHERE dict_id IS NOT NULL)
UNION ALL
SELECT id, 'dict2_id', dict2_id FROM f
WHERE dict2_id IS NOT NULL AND dict2_id NOT IN (
  SELECT dict_id FROM stage_dict2 WHERE _valid_to IS NULL AND dict_id IS NOT NULL)
"""


def orphan_current_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_current_facts(t["stage_facts"], t["stage_dict1"], t["stage_dict2"],
                                t["load_log"])


# --------------------------------------------------------------------------
# source_stage_diff

def source_stage_diff(src_facts: DataFrame, stage_facts: DataFrame,
                      load_log: DataFrame) -> DataFrame:
    """Ids missing from the stage state, extra in it, or stale."""
    cols = ["id"] + FACT_COLUMNS
    s = src_facts.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    v = actual_view(stage_facts, load_log, ["id"]).select(
        *[F.col(c).alias(f"v_{c}") for c in cols])
    joined = s.join(v, F.col("s_id") == F.col("v_id"), "full_outer")
    kind = (F.when(F.col("v_id").isNull(), F.lit("missing"))
            .when(F.col("s_id").isNull(), F.lit("extra"))
            .when(rows_differ("s_", "v_", FACT_COLUMNS), F.lit("stale")))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(F.coalesce("s_id", "v_id").alias("id"), "kind",
                    F.col("s_modified").alias("source_modified"),
                    F.col("v_modified").alias("stage_modified")))


SOURCE_STAGE_DIFF_SQL = f"""
WITH v AS ({ACTUAL_FACTS_SQL})
SELECT coalesce(s.id, v.id) AS id,
  CASE WHEN v.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'stale' END AS kind,
  s.modified AS source_modified, v.modified AS stage_modified
FROM src_facts s FULL OUTER JOIN v ON s.id = v.id
WHERE s.id IS NULL OR v.id IS NULL
   OR s.dict1_id IS DISTINCT FROM v.dict1_id OR s.dict2_id IS DISTINCT FROM v.dict2_id
   OR s.comments IS DISTINCT FROM v.comments OR s.created IS DISTINCT FROM v.created
   OR s.modified IS DISTINCT FROM v.modified
"""


def source_stage_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return source_stage_diff(t["src_facts"], t["stage_facts"], t["load_log"])


# --------------------------------------------------------------------------
# facts_with_dict2_as_of, dict2_as_of, snapshot_diff_dict2

def facts_with_dict2_as_of(stage_facts: DataFrame, stage_dict2: DataFrame,
                           load_log: DataFrame) -> DataFrame:
    """Each current fact with the dict2 version valid when the fact last changed.

    An as-of join: equality on the key plus the validity interval, then the
    latest ``_valid_from`` (then greater ``_load_id``, then greater value)
    among matches.
    """
    facts = (actual_view(stage_facts, load_log, ["id"])
             .select("id", "dict2_id", F.coalesce("modified", "created").alias("as_of")))
    hist = stage_dict2.select(F.col("dict_id").alias("h_key"), F.col("dict_value").alias("h_value"),
                              F.col("_valid_from").alias("h_from"), F.col("_valid_to").alias("h_to"),
                              F.col("_load_id").alias("h_load"))

    def valid(lhs, rhs):
        return (rhs["h_from"] <= lhs["as_of"]) & (rhs["h_to"].isNull() | (lhs["as_of"] < rhs["h_to"]))

    joined = lookup_join(facts, hist, "dict2_id", "h_key", "left", extra=valid)
    best = latest_per_key(joined, ["id"], [F.col("h_from").desc_nulls_last(),
                                           F.col("h_load").desc_nulls_last(),
                                           F.col("h_value").desc_nulls_last()])
    return best.select("id", "dict2_id", "as_of", F.col("h_value").alias("dict2_value"))


FACTS_WITH_DICT2_AS_OF_SQL = f"""
WITH f AS (SELECT id, dict2_id, coalesce(modified, created) AS as_of FROM ({ACTUAL_FACTS_SQL}))
SELECT f.id, f.dict2_id, f.as_of, h.dict_value AS dict2_value
FROM f LEFT JOIN stage_dict2 h ON h.dict_id = f.dict2_id AND h._valid_from <= f.as_of
    AND (h._valid_to IS NULL OR f.as_of < h._valid_to)
QUALIFY row_number() OVER (PARTITION BY f.id
    ORDER BY h._valid_from DESC NULLS LAST, h._load_id DESC NULLS LAST,
             h.dict_value DESC NULLS LAST) = 1
"""


def facts_with_dict2_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return facts_with_dict2_as_of(t["stage_facts"], t["stage_dict2"], t["load_log"])


def dict2_as_of(stage_dict2: DataFrame, at) -> DataFrame:
    """Rows of the dict2 history valid at time ``at`` (several per key possible)."""
    t = ts_lit(at)
    return (stage_dict2.where((F.col("_valid_from") <= t)
                              & (F.col("_valid_to").isNull() | (t < F.col("_valid_to"))))
            .select("dict_id", "dict_value", "_valid_from", "_valid_to"))


DICT2_AS_OF_MIDDLE_LOAD_SQL = f"""
WITH {LOADS_CTE},
cut AS (SELECT load_time AS cut_time FROM loads WHERE load_id = {MIDDLE_LOAD_SQL})
SELECT dict_id, dict_value, _valid_from, _valid_to FROM stage_dict2
WHERE _valid_from <= (SELECT cut_time FROM cut)
  AND (_valid_to IS NULL OR (SELECT cut_time FROM cut) < _valid_to)
"""


def dict2_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dict2 state at the completion time of the middle committed load."""
    t = Tables(spark, tables_dir)
    middle = middle_committed_load(t["load_log"])
    return dict2_as_of(t["stage_dict2"], middle[1] if middle else None)


def snapshot_diff_dict2(src_dict2: DataFrame, stage_dict2: DataFrame) -> DataFrame:
    """Keys new, deleted or changed in the dict2 snapshot against its open versions."""
    o = open_versions(stage_dict2).select(F.col("dict_id").alias("o_id"),
                                          F.col("dict_value").alias("old_value"))
    s = src_dict2.select(F.col("dict_id").alias("s_id"), F.col("dict_value").alias("new_value"))
    joined = o.join(s, F.col("o_id") == F.col("s_id"), "full_outer")
    change = (F.when(F.col("o_id").isNull(), F.lit("new"))
              .when(F.col("s_id").isNull(), F.lit("deleted"))
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.coalesce("s_id", "o_id").alias("dict_id"), "change",
                    "old_value", "new_value"))


SNAPSHOT_DIFF_DICT2_SQL = f"""
WITH o AS ({OPEN_DICT2_SQL})
SELECT coalesce(s.dict_id, o.dict_id) AS dict_id,
  CASE WHEN o.dict_id IS NULL THEN 'new' WHEN s.dict_id IS NULL THEN 'deleted' ELSE 'changed' END AS change,
  o.dict_value AS old_value, s.dict_value AS new_value
FROM o FULL OUTER JOIN src_dict2 s ON o.dict_id = s.dict_id
WHERE o.dict_id IS NULL OR s.dict_id IS NULL OR o.dict_value IS DISTINCT FROM s.dict_value
"""


def snapshot_diff_dict2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshot_diff_dict2(t["src_dict2"], t["stage_dict2"])
