"""Small column expressions: literals, hashes and comparisons."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | str | None) -> Column:
    """A zone-less timestamp literal, exact to the microsecond.

    Built from text so that no local time zone is applied on the way.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, as bigint (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def seeded_hash(seed: int | str, key: Column) -> Column:
    """A repeatable 32-bit hash of ``key`` for a seed.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an integer.  It
    depends only on the value, never on partitioning, and other SQL engines
    compute the same number.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of the named columns, NULL-aware and order-independent.

    ``to_json`` of a struct keeps each value's position by field name, so
    ``('a', NULL)`` and ``(NULL, 'a')`` differ, unlike a separator join.
    Timestamps are written to the microsecond.
    """
    ordered = sorted(columns)
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in ordered]),
                            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                             "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def rows_differ(left_prefix: str, right_prefix: str, columns: list[str]) -> Column:
    """True when any column differs between two prefixed sides, NULL equal to NULL."""
    return reduce(lambda acc, c: acc | ~F.col(f"{left_prefix}{c}").eqNullSafe(
        F.col(f"{right_prefix}{c}")), columns, F.lit(False))
