"""Jobs over a user-written producer's messages (the custom source).

A producer emits JSON messages tagged with the resource (table) they feed.
These jobs pin column types by hints, count NOT NULL violations, find fields
new to a resource's table, and load the three resources as typed tables with
resent copies dropped and bad messages quarantined with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.dataset import StageDataset, TableWrite
from ledgerline.operators.current import latest_per_key
from ledgerline.operators.schema import evolve_schema
from ledgerline.plans.params import next_load
from ledgerline.session import fresh_dir
from ledgerline.sources.feed import (
    RESOURCE_COLUMNS, all_fields, column_names, field_presence, key_check, parse_payload, schema_of,
    typed_field, typed_rows,
)
from ledgerline.sources.tables import Tables, read_table

# Fact columns the source declares NOT NULL.
FACT_NOT_NULL = ["id", "dict1_id", "dict2_id", "comments", "created"]


def _valid_object_sql(resource: str) -> str:
    return f"""p AS (
  SELECT seq, payload, regexp_replace(payload, '^\\s+|\\s+$', '', 'g') AS j FROM raw_feed
  WHERE resource = '{resource}'),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END)"""


def _int_sql(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"OR (json_type(j, '$.{field}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(j, '$.{field}'), '[0-9]+')) "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS BIGINT) END")


def _ts_sql(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS TIMESTAMP) END")


def _str_sql(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') <> 'NULL' "
            f"THEN json_extract_string(j, '$.{field}') END")


def _typed_sql(name: str, dtype: str) -> str:
    return {"bigint": _int_sql, "timestamp_ntz": _ts_sql, "string": _str_sql}[dtype](name)


# --------------------------------------------------------------------------
# apply_type_hints

def apply_type_hints(raw_feed: DataFrame, resource: str = "dict1") -> DataFrame:
    """Each parsable message of a resource, with every hinted field typed.

    The hints pin types that inference cannot find, such as a ``modified``
    that is always NULL; other fields are dropped; unparsable payloads give
    no row, resends give their own rows.
    """
    parsed = parse_payload(raw_feed.where(F.col("resource") == resource)).where("_is_object")
    return typed_rows(parsed, resource, extras=False)


APPLY_TYPE_HINTS_SQL = f"""
WITH {_valid_object_sql('dict1')}
SELECT seq, {_int_sql('dict_id')} AS dict_id, {_str_sql('dict_value')} AS dict_value,
       {_ts_sql('created')} AS created, {_ts_sql('modified')} AS modified
FROM o
"""


def apply_type_hints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_type_hints(read_table(spark, tables_dir, "raw_feed"))


# --------------------------------------------------------------------------
# null_violation_counts

def null_violation_counts(raw_feed: DataFrame, resource: str = "facts",
                          columns: list[str] | None = None) -> DataFrame:
    """NOT NULL violations per declared column over a resource's JSON objects.

    A value violates when absent, JSON null or not convertible to its type;
    resends count.  One aggregation, then one row per column.
    """
    columns = columns or FACT_NOT_NULL
    types = dict(RESOURCE_COLUMNS[resource])
    parsed = parse_payload(raw_feed.where(F.col("resource") == resource)).where("_is_object")
    counts = parsed.agg(*[F.count_if(typed_field(c, types[c]).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


NULL_VIOLATION_COUNTS_SQL = f"""
WITH {_valid_object_sql('facts')}
SELECT 'id' AS column_name, count(*) FILTER (WHERE {_int_sql('id')} IS NULL) AS null_count FROM o
UNION ALL SELECT 'dict1_id', count(*) FILTER (WHERE {_int_sql('dict1_id')} IS NULL) FROM o
UNION ALL SELECT 'dict2_id', count(*) FILTER (WHERE {_int_sql('dict2_id')} IS NULL) FROM o
UNION ALL SELECT 'comments', count(*) FILTER (WHERE {_str_sql('comments')} IS NULL) FROM o
UNION ALL SELECT 'created', count(*) FILTER (WHERE {_ts_sql('created')} IS NULL) FROM o
"""


def null_violation_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_violation_counts(read_table(spark, tables_dir, "raw_feed"))


# --------------------------------------------------------------------------
# feed_schema_evolution

def field_report(raw_feed: DataFrame) -> DataFrame:
    """Per (resource, field) found in a valid message: when it first appeared,
    how often, how often non-null, and whether the table lacks it."""
    presence = field_presence(parse_payload(raw_feed))
    stats = presence.groupBy("resource", "field").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("is_null")).alias("non_null"))
    declared = raw_feed.sparkSession.createDataFrame(
        [(r, c) for r, cols in RESOURCE_COLUMNS.items() for c, _ in cols],
        "d_resource string, d_field string")
    joined = stats.join(F.broadcast(declared), (F.col("resource") == F.col("d_resource"))
                        & (F.col("field") == F.col("d_field")), "left")
    return joined.select("resource", "field", "first_seq", "messages", "non_null",
                         F.col("d_field").isNull().alias("is_new"))


def feed_schema_evolution(raw_feed: DataFrame, ds: StageDataset | None = None,
                          load_id: int | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Report fields new to each resource and, given a dataset, evolve its tables.

    Each resource's table is rebuilt from the rows without new fields plus
    the rows that carry them, the new fields added as nullable text columns;
    earlier rows read NULL there.  See ``column_names`` for odd and clashing names.
    """
    report = field_report(raw_feed)
    if ds is None:
        return report
    new = {}
    for r in report.where("is_new").select("resource", "field").collect():
        new.setdefault(r["resource"], []).append(r["field"])
    writes = []
    parsed = parse_payload(raw_feed).where("_is_object")
    for resource in RESOURCE_COLUMNS:
        table = f"feed_{resource}"
        names = column_names(new.get(resource, []), schema_of(resource, extras=False).fieldNames())
        rows = parsed.where(F.col("resource") == resource)
        carries = F.arrays_overlap(F.map_keys(all_fields()), F.array(*map(F.lit, names)).cast("array<string>"))
        old = typed_rows(rows.where(~carries), resource, extras=False)
        batch = rows.where(carries).select(
            "seq",
            *[typed_field(n, t).cast(t).alias(n) for n, t in RESOURCE_COLUMNS[resource]],
            *[F.try_variant_get(F.try_element_at(all_fields(), F.lit(field)), "$", "string").alias(name)
              for field, name in names.items()])
        evolved = evolve_schema(old, batch)
        ds.schemas[table] = evolved.schema
        folder, n = ds.write_full(table, evolved, load_id, stamp=False)
        writes.append(TableWrite(table, "replace", folder, n, None))
    ds.commit(load_id, at, writes)
    return report


FEED_SCHEMA_EVOLUTION_SQL = """
WITH p AS (SELECT seq, resource, regexp_replace(payload, '^\\s+|\\s+$', '', 'g') AS j FROM raw_feed),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END),
f AS (SELECT seq, resource, unnest(json_keys(j)) AS field, j FROM o),
declared AS (SELECT * FROM (VALUES
  ('dict1', 'dict_id'), ('dict1', 'dict_value'), ('dict1', 'created'), ('dict1', 'modified'),
  ('dict2', 'dict_id'), ('dict2', 'dict_value'),
  ('facts', 'id'), ('facts', 'dict1_id'), ('facts', 'dict2_id'), ('facts', 'comments'),
  ('facts', 'created'), ('facts', 'modified')) t(resource, field))
SELECT f.resource, f.field, min(seq) AS first_seq, count(*) AS messages,
  count(*) FILTER (WHERE json_type(json_extract(j, '$."' || f.field || '"')) <> 'NULL') AS non_null,
  NOT EXISTS (SELECT 1 FROM declared d WHERE d.resource = f.resource AND d.field = f.field) AS is_new
FROM f GROUP BY f.resource, f.field
"""


def feed_dataset(spark: SparkSession, root: str | None = None) -> StageDataset:
    schemas = {f"feed_{r}": schema_of(r) for r in RESOURCE_COLUMNS}
    schemas["feed_quarantine"] = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("resource", T.StringType()),
        T.StructField("reason", T.StringType())])
    return StageDataset(spark, root or fresh_dir(spark, "feed"), schemas, schema_name="feed")


def feed_schema_evolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ds = feed_dataset(spark)
    return feed_schema_evolution(t["raw_feed"], ds, *next_load(t["load_log"]))


# --------------------------------------------------------------------------
# custom_feed_load

def validate_messages(raw_feed: DataFrame) -> DataFrame:
    """Every message with its outcome: 'ok', or 'quarantined' and the first failing check."""
    parsed = parse_payload(raw_feed)
    reason = key_check(F.col("resource"))
    return parsed.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")))


def feed_tables(raw_feed: DataFrame, checked: DataFrame | None = None
                ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed tables of every resource, and the quarantine.

    Valid messages with identical payload text are resends: the smallest
    ``seq`` is kept.  No key deduplication: each table is exactly the batch.
    ``checked`` may pass the already validated messages.
    """
    checked = validate_messages(raw_feed) if checked is None else checked
    valid = checked.where(F.col("outcome") == "ok")
    kept = latest_per_key(valid, ["resource", "payload"], [F.col("seq").asc()])
    tables = {r: typed_rows(kept.where(F.col("resource") == r), r) for r in RESOURCE_COLUMNS}
    quarantine = checked.where(F.col("outcome") != "ok").select("seq", "resource", "reason")
    return tables, quarantine


def custom_feed_load(ds: StageDataset, raw_feed: DataFrame, load_id: int,
                     at: dt.datetime) -> dict[str, TableWrite]:
    """Replace each resource's table and the quarantine, committed together."""
    # Parse and validate once; the four outputs below all read this.
    checked = validate_messages(raw_feed).persist()
    tables, quarantine = feed_tables(raw_feed, checked)
    writes = []
    for resource, df in tables.items():
        folder, n = ds.write_full(f"feed_{resource}", df, load_id, stamp=False)
        writes.append(TableWrite(f"feed_{resource}", "replace", folder, n, None))
    ds.schemas["feed_quarantine"] = quarantine.schema
    folder, n = ds.write_full("feed_quarantine", quarantine, load_id, stamp=False)
    writes.append(TableWrite("feed_quarantine", "replace", folder, n, None))
    ds.commit(load_id, at, writes)
    checked.unpersist()
    return {w.table_name: w for w in writes}


def _feed_facts_sql() -> str:
    cols = ", ".join(f"{_typed_sql(n, t)} AS {n}" for n, t in
                     RESOURCE_COLUMNS["facts"] + [("source_note", "string")])
    return f"""
WITH {_valid_object_sql('facts')},
k AS (SELECT * FROM o WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
      OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+'))),
d AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY payload ORDER BY seq) = 1)
SELECT seq, {cols} FROM d
"""


CUSTOM_FEED_FACTS_SQL = _feed_facts_sql()


def custom_feed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ds = feed_dataset(spark)
    custom_feed_load(ds, t["raw_feed"], *next_load(t["load_log"]))
    return ds.table("feed_facts")


# Outcome of every message, as the validating stream reports it.
FEED_VALIDATION_SQL = """
WITH p AS (SELECT seq, resource, regexp_replace(payload, '^\\s+|\\s+$', '', 'g') AS j FROM raw_feed),
c AS (SELECT seq, resource, j, CASE WHEN resource = 'facts' THEN 'id' ELSE 'dict_id' END AS k,
        CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS is_obj FROM p),
t AS (SELECT *, CASE WHEN is_obj THEN json_type(j, '$.' || k) END AS kt,
        CASE WHEN is_obj THEN json_extract_string(j, '$.' || k) END AS kv FROM c),
r AS (SELECT seq, resource, CASE
        WHEN NOT is_obj THEN 'not_json'
        WHEN kt IS NULL OR kt = 'NULL' THEN 'missing_key'
        WHEN NOT (kt IN ('UBIGINT', 'BIGINT') OR (kt = 'VARCHAR' AND regexp_full_match(kv, '[0-9]+')))
          THEN 'bad_key' END AS reason FROM t)
SELECT seq, resource, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS outcome, reason
FROM r
"""
