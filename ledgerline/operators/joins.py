"""Join helpers that bound what is broadcast and split hot keys.

A side is broadcast only after its row count has been checked against a bound.
When a lookup table is too large to broadcast, keys that hold a large share of
the probing side (for example one dictionary entry referenced by a third of
all facts) are split off: their few lookup rows are broadcast, while the rest
goes through an ordinary shuffle join.  No hot key ever lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a lookup side.  Lookup rows here are a key and a
# few short columns, so this stays well under the default broadcast memory.
MAX_BROADCAST_ROWS = 2_000_000

# A key is hot when it holds more than this share of the probing side's rows.
HOT_KEY_SHARE = 0.01


def _at_most(df: DataFrame, n: int) -> bool:
    """Whether ``df`` has at most ``n`` rows, reading no more than ``n + 1``."""
    return df.limit(n + 1).count() <= n


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if _at_most(df, MAX_BROADCAST_ROWS if max_rows is None else max_rows):
        return F.broadcast(df)
    return df


# Share of rows sampled to find hot keys, and the fewest sampled rows a key
# needs before it is called hot (so small samples do not invent hot keys).
HOT_SAMPLE_FRACTION = 0.01
HOT_MIN_SAMPLED = 50


def hot_keys(df: DataFrame, key: str, share: float | None = None,
             fraction: float | None = None) -> list:
    """Keys estimated to hold more than ``share`` of the rows, from a sample.

    At most ``1 / share`` values come back.  The sample only decides how a
    join is split; every row still goes through one of the two branches, so
    a wrong estimate costs time, never rows.  Counts combine map-side.
    """
    share = HOT_KEY_SHARE if share is None else share
    fraction = HOT_SAMPLE_FRACTION if fraction is None else fraction
    sample = df.select(key).sample(fraction=fraction, seed=17)
    counts = sample.where(F.col(key).isNotNull()).groupBy(key).count()
    total = sample.count()
    threshold = max(HOT_MIN_SAMPLED, int(total * share))
    rows = counts.where(F.col("count") > threshold).select(key).collect()
    return [r[0] for r in rows]


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "left", extra=None,
                max_broadcast_rows: int | None = None,
                hot_share: float | None = None) -> DataFrame:
    """Join ``left`` to a lookup table ``right`` on one key column.

    ``right`` is broadcast when its size is checked to be small.  Otherwise hot
    keys of ``left`` are joined against a broadcast slice of ``right`` and the
    remaining keys by a shuffle join; the two results are unioned.  ``how`` is
    any join type that keeps ``left`` rows independent of each other
    (inner, left, left_semi, left_anti).  ``extra(left, right)`` may add a
    non-equality condition, such as a validity interval.
    """
    def cond(lhs: DataFrame, rhs: DataFrame):
        c = lhs[left_key] == rhs[right_key]
        return c if extra is None else c & extra(lhs, rhs)

    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if _at_most(right, limit):
        small = F.broadcast(right)
        return left.join(small, cond(left, small), how)
    hot = hot_keys(left, left_key, hot_share)
    if not hot:
        return left.join(right, cond(left, right), how)
    is_hot = F.col(left_key).isin(hot)
    hot_left = left.where(is_hot)
    cold_left = left.where(~is_hot | F.col(left_key).isNull())
    hot_right = F.broadcast(right.where(F.col(right_key).isin(hot)))
    cold = cold_left.join(right, cond(cold_left, right), how)
    warm = hot_left.join(hot_right, cond(hot_left, hot_right), how)
    return cold.unionByName(warm)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, allowing columns missing on some sides."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """All ``columns`` equal between two aliased sides, NULL equal to NULL."""
    return reduce(lambda acc, c: acc & left[c].eqNullSafe(right[c]),
                  columns[1:], left[columns[0]].eqNullSafe(right[columns[0]]))
