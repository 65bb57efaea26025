"""Declared schemas of the source, stage and ledger tables.

Keys are ``bigint``; text is ``string``; every timestamp is zone-less
(``timestamp_ntz``) with microsecond precision.  Reading with a declared schema
keeps an always-NULL column (``modified`` before any update) correctly typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SRC_FACTS = _schema(("id", LONG), ("dict1_id", LONG), ("dict2_id", LONG),
                    ("comments", STR), ("created", TS), ("modified", TS))
SRC_DICT1 = _schema(("dict_id", LONG), ("dict_value", STR), ("created", TS), ("modified", TS))
SRC_DICT2 = _schema(("dict_id", LONG), ("dict_value", STR))

STAGE_FACTS = _schema(*[(f.name, f.dataType) for f in SRC_FACTS.fields],
                      ("_load_id", LONG), ("_row_id", STR))
STAGE_DICT1 = _schema(*[(f.name, f.dataType) for f in SRC_DICT1.fields],
                      ("_load_id", LONG), ("_row_id", STR))
STAGE_DICT2 = _schema(("dict_id", LONG), ("dict_value", STR), ("_load_id", LONG),
                      ("_valid_from", TS), ("_valid_to", TS))

LOAD_LOG = _schema(("load_id", LONG), ("schema_name", STR), ("status", INT),
                   ("inserted_at", TS), ("schema_version_hash", STR))

FACT_UPDATES = _schema(("change_batch", INT), ("id", LONG), ("dict1_id", LONG),
                       ("dict2_id", LONG), ("comments", STR), ("changed_at", TS))
FACT_INSERTS = _schema(("batch_no", INT), ("dict1_id", LONG), ("dict2_id", LONG),
                       ("comments", STR), ("created", TS))
RAW_FEED = _schema(("seq", LONG), ("resource", STR), ("emitted_at", TS), ("payload", STR))

# Every table this package knows, by name.
SCHEMAS: dict[str, T.StructType] = {
    "src_facts": SRC_FACTS,
    "src_dict1": SRC_DICT1,
    "src_dict2": SRC_DICT2,
    "stage_facts": STAGE_FACTS,
    "stage_dict1": STAGE_DICT1,
    "stage_dict2": STAGE_DICT2,
    "load_log": LOAD_LOG,
    "fact_updates": FACT_UPDATES,
    "fact_inserts": FACT_INSERTS,
    "fact_changes": SRC_FACTS,
    "raw_feed": RAW_FEED,
}

# Keys of the source tables (their primary keys in the source database).
KEYS: dict[str, list[str]] = {
    "src_facts": ["id"],
    "src_dict1": ["dict_id"],
    "src_dict2": ["dict_id"],
    "stage_facts": ["id"],
    "stage_dict1": ["dict_id"],
    "stage_dict2": ["dict_id"],
}

# Business columns (everything but the key and lineage columns).
FACT_COLUMNS = ["dict1_id", "dict2_id", "comments", "created", "modified"]
DICT1_COLUMNS = ["dict_value", "created", "modified"]
DICT2_COLUMNS = ["dict_value"]
