"""Constraint checks re-aimed as reports.

The source database declares primary keys, foreign keys and NOT NULL columns;
stage tables and Parquet files enforce none of them.  These jobs report the
violations instead: orphan references, repeated keys, exact duplicate rows and
broken type-2 intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import hot_keys, lookup_join, union_all
from ledgerline.operators.sampling import dense_index
from ledgerline.operators.ledger import committed_rows
from ledgerline.session import fresh_dir
from ledgerline.sources.schemas import STAGE_FACTS
from ledgerline.sources.tables import Tables


# --------------------------------------------------------------------------
# orphan_fact_refs

def orphan_references(facts: DataFrame, refs: list[tuple[str, DataFrame, str]],
                      key: str = "id") -> DataFrame:
    """One row per broken reference: ``(key, column_name, missing_value)``.

    ``refs`` holds ``(fact column, parent table, parent key)``.  NULL
    references are not broken.  Each check is an anti join against the
    parent's keys: broadcast when their count is small, else split so that a
    hot value (one parent referenced by many facts) never sits in one task.
    """
    frames = []
    for column, parent, parent_key in refs:
        keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
        child = facts.where(F.col(column).isNotNull()).select(key, column)
        broken = lookup_join(child, keys, column, "_parent_key", "left_anti")
        frames.append(broken.select(key, F.lit(column).alias("column_name"),
                                    F.col(column).alias("missing_value")))
    return union_all(frames)


def orphan_fact_refs(src_facts: DataFrame, src_dict1: DataFrame,
                     src_dict2: DataFrame) -> DataFrame:
    """Source facts whose dictionary references match no dictionary row."""
    return orphan_references(src_facts, [("dict1_id", src_dict1, "dict_id"),
                                         ("dict2_id", src_dict2, "dict_id")])


ORPHAN_FACT_REFS_SQL = """
SELECT id, 'dict1_id' AS column_name, dict1_id AS missing_value FROM src_facts f
WHERE dict1_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_dict1 d WHERE d.dict_id = f.dict1_id)
UNION ALL
SELECT id, 'dict2_id', dict2_id FROM src_facts f
WHERE dict2_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_dict2 d WHERE d.dict_id = f.dict2_id)
"""


def orphan_fact_refs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_fact_refs(t["src_facts"], t["src_dict1"], t["src_dict2"])


# --------------------------------------------------------------------------
# duplicate_key_report, stage_exact_duplicates

def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part.

    ``row_count`` counts rows with the key; ``distinct_rows`` counts distinct
    full rows among them (NULLs equal).  Rows are first grouped by all their
    columns, then by the key, so both steps combine map-side.
    """
    columns = df.columns
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*key).agg(F.sum("_n").cast("bigint").alias("row_count"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("row_count") > 1) | any_null)


def duplicate_key_report(stage_facts: DataFrame) -> DataFrame:
    """Primary-key violations of ``(_load_id, id)`` in the stage fact table."""
    return duplicate_keys(stage_facts, ["_load_id", "id"]).select(
        "_load_id", "id", "row_count", "distinct_rows")


DUPLICATE_KEY_REPORT_SQL = """
WITH r AS (SELECT _load_id, id, count(*) AS n FROM stage_facts
           GROUP BY _load_id, id, dict1_id, dict2_id, comments, created, modified, _row_id)
SELECT _load_id, id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows FROM r
GROUP BY _load_id, id HAVING sum(n) > 1 OR _load_id IS NULL OR id IS NULL
"""


def duplicate_key_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_report(Tables(spark, tables_dir)["stage_facts"])


def stage_exact_duplicates(stage_facts: DataFrame) -> DataFrame:
    """Full rows written more than once (retried writes), with their copy count."""
    columns = stage_facts.columns
    return (stage_facts.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("_row_id", "id", "_load_id", "copies"))


STAGE_EXACT_DUPLICATES_SQL = f"""
SELECT _row_id, id, _load_id, count(*) AS copies FROM stage_facts
GROUP BY {", ".join(STAGE_FACTS.fieldNames())} HAVING count(*) > 1
"""


def stage_exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_exact_duplicates(Tables(spark, tables_dir)["stage_facts"])


# --------------------------------------------------------------------------
# scd2_integrity_check

def _overlaps_by_sweep(events: DataFrame, key: str) -> DataFrame:
    """Per key, the open intervals at each start, summed (one window per key)."""
    sweep = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    delta = F.when(F.col("kind") == 1, 1).otherwise(-1)
    active = events.withColumn("active", F.coalesce(F.sum(delta).over(sweep), F.lit(0)))
    return (active.where(F.col("kind") == 1).groupBy(key)
            .agg(F.sum("active").cast("bigint").alias("count")))


def _overlaps_by_position(events: DataFrame, key: str) -> DataFrame:
    """The same count from global positions, with no per-key window.

    With events ordered by (key, time, ends first), a start's position among
    all events minus its position among starts is the number of ends before
    it.  Within a key, the pairs that do not overlap are exactly those where
    one interval ends at or before the other starts, counted once at the
    later start; so ``overlaps = C(n, 2) - sum(ends before - ends before the
    key's first start)``.  Positions come from distributed dense indexes and
    the sums combine map-side, so one key's many intervals spread over tasks.
    """
    order = [key, "t", "kind"]
    everything = dense_index(events, order, "_p_all")
    starts = dense_index(everything.where(F.col("kind") == 1), order + ["_p_all"], "_p_start")
    ends_before = F.col("_p_all") - F.col("_p_start")
    per_key = starts.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                      F.sum(ends_before).alias("s"),
                                      F.min(ends_before).alias("m"))
    pairs = F.expr("n * (n - 1) div 2") - (F.col("s") - F.col("n") * F.col("m"))
    return per_key.select(key, pairs.cast("bigint").alias("count"))


def scd2_integrity_check(history: DataFrame, key: str = "dict_id",
                         by_position: bool | None = None) -> DataFrame:
    """Broken intervals of a type-2 history, per key and problem.

    'multiple_open': open rows of a key, when more than one.  'bad_interval':
    rows with ``_valid_to <= _valid_from``.  'overlap': unordered pairs of a
    key's rows whose ``[_valid_from, _valid_to)`` share a point.  Pairs are
    counted without being formed, from start (+1) and end (-1) events with
    ends first at equal times: by a sweep per key, or, when a sample finds a
    hot key, from global positions (see ``_overlaps_by_position``).
    """
    counts = history.groupBy(key).agg(
        F.count_if(F.col("_valid_to").isNull()).alias("open_rows"),
        F.count_if(F.col("_valid_to") <= F.col("_valid_from")).alias("bad_rows"))
    multiple_open = counts.where(F.col("open_rows") > 1).select(
        key, F.lit("multiple_open").alias("problem"), F.col("open_rows").alias("count"))
    bad = counts.where(F.col("bad_rows") > 0).select(
        key, F.lit("bad_interval").alias("problem"), F.col("bad_rows").alias("count"))

    proper = history.where(F.col("_valid_to").isNull() | (F.col("_valid_to") > F.col("_valid_from")))
    starts = proper.select(key, F.col("_valid_from").alias("t"), F.lit(1).alias("kind"))
    ends = (proper.where(F.col("_valid_to").isNotNull())
            .select(key, F.col("_valid_to").alias("t"), F.lit(0).alias("kind")))
    events = starts.unionByName(ends)
    if by_position is None:
        by_position = bool(hot_keys(proper, key))
    found = _overlaps_by_position(events, key) if by_position else _overlaps_by_sweep(events, key)
    overlap = found.where(F.col("count") > 0).select(key, F.lit("overlap").alias("problem"), "count")
    return union_all([multiple_open, overlap, bad])


SCD2_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS rid FROM stage_dict2),
p AS (SELECT * FROM h WHERE _valid_to IS NULL OR _valid_to > _valid_from)
SELECT dict_id, 'multiple_open' AS problem, count(*) AS count FROM stage_dict2
WHERE _valid_to IS NULL GROUP BY dict_id HAVING count(*) > 1
UNION ALL
SELECT a.dict_id, 'overlap', count(*) FROM p a JOIN p b
  ON a.dict_id = b.dict_id AND a.rid < b.rid
 AND (b._valid_to IS NULL OR a._valid_from < b._valid_to)
 AND (a._valid_to IS NULL OR b._valid_from < a._valid_to)
GROUP BY a.dict_id
UNION ALL
SELECT dict_id, 'bad_interval', count(*) FROM stage_dict2
WHERE _valid_to <= _valid_from GROUP BY dict_id
"""


def scd2_integrity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2_integrity_check(Tables(spark, tables_dir)["stage_dict2"])


# --------------------------------------------------------------------------
# validate_stage_facts

def validate_stage_facts(stage_facts: DataFrame, src_dict1: DataFrame, src_dict2: DataFrame,
                         load_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split committed stage fact rows into clean rows and a quarantine.

    Checks, first failing wins: 'null_column' (a NOT NULL column is NULL),
    'orphan_dict1' and 'orphan_dict2' (a reference matches no source
    dictionary row), and 'duplicate' for every copy after the first of a row
    repeated in all columns.  Returns ``(clean, quarantine)``; the quarantine
    has one row per failing stage row with its reason.
    """
    rows = committed_rows(stage_facts, load_log).drop("load_time")
    columns = rows.columns
    k1 = src_dict1.select(F.col("dict_id").alias("_k1")).distinct().withColumn("_has1", F.lit(True))
    k2 = src_dict2.select(F.col("dict_id").alias("_k2")).distinct().withColumn("_has2", F.lit(True))
    flagged = lookup_join(rows, k1, "dict1_id", "_k1", "left")
    flagged = lookup_join(flagged, k2, "dict2_id", "_k2", "left")
    any_null = F.lit(False)
    for c in ["id", "dict1_id", "dict2_id", "comments", "created"]:
        any_null = any_null | F.col(c).isNull()
    reason = (F.when(any_null, F.lit("null_column"))
              .when(F.col("_has1").isNull(), F.lit("orphan_dict1"))
              .when(F.col("_has2").isNull(), F.lit("orphan_dict2")))
    checked = flagged.withColumn("reason", reason)
    failing = checked.where(F.col("reason").isNotNull()).select("_row_id", "id", "_load_id", "reason")
    passing = (checked.where(F.col("reason").isNull()).groupBy(*columns)
               .agg(F.count(F.lit(1)).alias("_copies")))
    clean = passing.select(*columns)
    duplicates = (passing.where(F.col("_copies") > 1)
                  .select("_row_id", "id", "_load_id",
                          F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy"))
                  .select("_row_id", "id", "_load_id", F.lit("duplicate").alias("reason")))
    return clean, failing.unionByName(duplicates)


VALIDATE_STAGE_FACTS_SQL = """
WITH loads AS (SELECT load_id FROM load_log WHERE status = 0 GROUP BY load_id),
r AS (SELECT s.* FROM stage_facts s JOIN loads l ON s._load_id = l.load_id),
f AS (SELECT r.*, CASE
    WHEN id IS NULL OR dict1_id IS NULL OR dict2_id IS NULL OR comments IS NULL OR created IS NULL
      THEN 'null_column'
    WHEN NOT EXISTS (SELECT 1 FROM src_dict1 d WHERE d.dict_id = r.dict1_id) THEN 'orphan_dict1'
    WHEN NOT EXISTS (SELECT 1 FROM src_dict2 d WHERE d.dict_id = r.dict2_id) THEN 'orphan_dict2'
    END AS reason FROM r),
g AS (SELECT *, row_number() OVER (PARTITION BY id, dict1_id, dict2_id, comments, created,
        modified, _load_id, _row_id) AS rn FROM f WHERE reason IS NULL)
SELECT _row_id, id, _load_id, reason FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT _row_id, id, _load_id, 'duplicate' FROM g WHERE rn > 1
"""


def validate_stage_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table and the quarantine to fresh folders; return the quarantine."""
    t = Tables(spark, tables_dir)
    clean, quarantine = validate_stage_facts(t["stage_facts"], t["src_dict1"], t["src_dict2"],
                                             t["load_log"])
    out = fresh_dir(spark, "validated")
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.schema(quarantine.schema).parquet(f"{out}/quarantine")


# --------------------------------------------------------------------------
# generic forms of the constraint checks

def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """NOT NULL violations per column: ``(column_name, null_count)``, zeros included.

    One aggregation pass, then one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def check_primary_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Primary-key violations: key values held by several rows, or with a NULL part."""
    return duplicate_keys(df, key)


def check_foreign_keys(child: DataFrame, parent: DataFrame, column: str, parent_key: str,
                       key: str = "id") -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    return orphan_references(child, [(column, parent, parent_key)], key)
