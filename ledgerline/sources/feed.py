"""Rows from a user-written producer: one JSON object per message.

Messages arrive as ``(seq, resource, emitted_at, payload)``.  A payload is
parsed once into a VARIANT (JVM-side, no Python per row) and its fields are
read with declared types.  Producers are sloppy: payloads may be wrapped in
white space, cut off, or not objects at all; keys may come as numbers or as
digit strings; fields may be missing, JSON null, or of the wrong type.  A
field that is absent, null or not convertible reads as NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each resource, with their types (the type hints).
RESOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dict1": [("dict_id", "bigint"), ("dict_value", "string"), ("created", "timestamp_ntz"),
              ("modified", "timestamp_ntz")],
    "dict2": [("dict_id", "bigint"), ("dict_value", "string")],
    "facts": [("id", "bigint"), ("dict1_id", "bigint"), ("dict2_id", "bigint"),
              ("comments", "string"), ("created", "timestamp_ntz"), ("modified", "timestamp_ntz")],
}

# Key field of each resource.
RESOURCE_KEYS = {"dict1": "dict_id", "dict2": "dict_id", "facts": "id"}

# Extra fields a resource may carry, read as text.
RESOURCE_EXTRAS = {"facts": [("source_note", "string")]}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def trimmed(payload: Column) -> Column:
    """The payload without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(payload, r"^\s+|\s+$", "")


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_v`` (the parsed payload, NULL if not JSON) and ``_is_object``.

    The JSON parser stops after the first value, so the payload is parsed as the
    first of two array items.  Text after it breaks the array, or moves the
    second item, which holds the payload's hash, from its place.
    """
    text = trimmed(F.col(payload))
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    parsed = df.withColumn("_v", F.when(F.try_variant_get(pair, "$[1]", "string") == mark,
                                        F.variant_get(pair, "$[0]", "variant")))
    return parsed.withColumn(
        "_is_object", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"),
                                 F.lit(False)))


def _field(name: str) -> Column:
    return F.variant_get(F.col("_v"), f"$['{name}']", "variant")


def field_type(name: str) -> Column:
    """The JSON type of a field as Spark names it; NULL when absent, VOID for null."""
    return F.schema_of_variant(_field(name))


def is_integer_type(type_name: Column) -> Column:
    """True for whole-number JSON values (any integer width, or DECIMAL(p,0))."""
    return type_name.isin(*_INTEGER_TYPES) | type_name.rlike(r"^DECIMAL\(\d+,0\)$")


def is_digit_text(name: str) -> Column:
    return (field_type(name) == "STRING") & F.try_variant_get(
        F.col("_v"), f"$['{name}']", "string").rlike(r"^[0-9]+$")


def typed_field(name: str, dtype: str) -> Column:
    """A field read as ``dtype``; NULL when absent, null or not convertible.

    Integers accept whole JSON numbers and strings of decimal digits.  Times
    are ISO-8601 text without zone, read as written.  Strings are decoded.
    """
    path = f"$['{name}']"
    if dtype == "bigint":
        ok = is_integer_type(field_type(name)) | is_digit_text(name)
        return F.when(ok, F.try_variant_get(F.col("_v"), path, "bigint"))
    if dtype == "timestamp_ntz":
        return F.when(field_type(name) == "STRING",
                      F.try_variant_get(F.col("_v"), path, "timestamp_ntz"))
    return F.when(field_type(name) != "VOID", F.try_variant_get(F.col("_v"), path, dtype))


def key_check(resource_col: Column) -> Column:
    """The first failing check of a message, or NULL when it is valid.

    'not_json': the trimmed payload is not a JSON object.  'missing_key': the
    key field (``id`` for facts, ``dict_id`` otherwise) is absent or null.
    'bad_key': the key is neither a whole number nor a string of digits.
    """
    key_type = F.when(resource_col == "facts", field_type("id")).otherwise(field_type("dict_id"))
    key_digits = F.when(resource_col == "facts", is_digit_text("id")).otherwise(
        is_digit_text("dict_id"))
    return (F.when(~F.col("_is_object"), F.lit("not_json"))
            .when(key_type.isNull() | (key_type == "VOID"), F.lit("missing_key"))
            .when(~(is_integer_type(key_type) | key_digits), F.lit("bad_key")))


def typed_rows(parsed: DataFrame, resource: str, extras: bool = True) -> DataFrame:
    """``seq`` plus every declared (and extra) field of a resource, typed."""
    columns = RESOURCE_COLUMNS[resource] + (RESOURCE_EXTRAS.get(resource, []) if extras else [])
    return parsed.select("seq", *[typed_field(n, t).cast(t).alias(n) for n, t in columns])


def all_fields() -> Column:
    """The top-level fields of a parsed payload by name, whatever the names hold."""
    return F.try_variant_get(F.col("_v"), "$", "map<string,variant>")


def column_names(fields: list[str], taken: list[str]) -> dict[str, str]:
    """A column for each new field, under its own name where that is possible.

    Dots and backticks become underscores.  Spark's column names ignore case, so a
    name that differs from an earlier or a ``taken`` one only in case gets a number.
    """
    used, names = {name.lower() for name in taken}, {}
    for field in sorted(fields):
        plain = re.sub("[.`]", "_", field) or "_"
        name, number = plain, 2
        while name.lower() in used:
            name, number = f"{plain}_{number}", number + 1
        used.add(name.lower())
        names[field] = name
    return names


def field_presence(parsed: DataFrame) -> DataFrame:
    """One row per top-level field of each JSON object: ``(seq, resource, field, is_null)``."""
    return (parsed.where("_is_object")
            .select("seq", "resource", F.explode(all_fields()).alias("field", "_value"))
            .select("seq", "resource", "field", F.is_variant_null("_value").alias("is_null")))


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType()}


def schema_of(resource: str, extras: bool = True) -> T.StructType:
    """Declared schema of a resource's typed table, ``seq`` first."""
    columns = [("seq", "bigint")] + RESOURCE_COLUMNS[resource] + (
        RESOURCE_EXTRAS.get(resource, []) if extras else [])
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])
