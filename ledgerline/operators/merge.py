"""Write-side transforms: cursor deltas, upserts, type-2 history, updates, inserts.

All of them are pure DataFrame functions; the load jobs read, call one of
these, write the result to a fresh location and commit a ledger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.core import ts_lit
from ledgerline.operators.current import latest_per_key
from ledgerline.operators.history import with_neighbours
from ledgerline.operators.ledger import committed_rows
from ledgerline.operators.sampling import dense_index


# --------------------------------------------------------------------------
# incremental extraction

def incremental_delta(source: DataFrame, stage: DataFrame, load_log: DataFrame,
                      cursor_value, keys: list[str], cursor: str = "modified") -> DataFrame:
    """Source rows changed since the cursor that no committed load has staged.

    Rows with a NULL cursor are never taken (new rows included).  The bound is
    inclusive, because one update transaction stamps many rows with the same
    value; rows whose ``(key, cursor)`` pair already sits in a committed stage
    row are dropped, so a tie at the boundary is taken once.  With no cursor
    there is no lower bound.  Both sides get the same pushed-down predicate,
    since only stage rows at or above the cursor can match.
    """
    bound = F.col(cursor).isNotNull()
    if cursor_value is not None:
        bound = bound & (F.col(cursor) >= ts_lit(cursor_value))
    rows = source.where(bound)
    staged = (committed_rows(stage.where(bound).select(*keys, cursor, "_load_id"), load_log)
              .select(*keys, cursor).distinct())
    return rows.join(staged, keys + [cursor], "left_anti")


# --------------------------------------------------------------------------
# upsert

def upsert(target: DataFrame, delta: DataFrame, keys: list[str],
           order: list[F.Column] | None = None) -> DataFrame:
    """Replace target rows whose key is in the delta; insert the others.

    Nothing is deleted.  A key repeated in the delta keeps its first row in
    ``order`` (by default the greatest ``modified``).  Untouched target rows
    keep every column, lineage included.
    """
    order = order or [F.col("modified").desc_nulls_last()]
    delta_one = latest_per_key(delta, keys, order)
    kept = target.join(delta_one.select(*keys), keys, "left_anti")
    return kept.unionByName(delta_one, allowMissingColumns=True)


# --------------------------------------------------------------------------
# type-2 history

def scd2_merge(history: DataFrame, snapshot: DataFrame, keys: list[str],
               columns: list[str], at, load_id: int) -> DataFrame:
    """Apply a full snapshot to a type-2 history.

    Open versions (``_valid_to`` NULL) whose key is absent from the snapshot,
    or whose business columns differ from it, close at ``at``.  Each snapshot
    row without an equal open version opens a new version at ``at``.  Closed
    rows never change, so a value that returns opens a third version; loading
    the same snapshot twice changes nothing; an empty snapshot closes all.
    """
    t = ts_lit(at)
    snap = snapshot.select(*keys, *columns).dropDuplicates()
    closed = history.where(F.col("_valid_to").isNotNull())
    open_rows = history.where(F.col("_valid_to").isNull())
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in history.columns])
    s = snap.select(*[F.col(c).alias(f"s_{c}") for c in keys + columns])
    cond = None
    for c in keys + columns:
        part = F.col(f"o_{c}").eqNullSafe(F.col(f"s_{c}")) if c in columns else \
            F.col(f"o_{c}") == F.col(f"s_{c}")
        cond = part if cond is None else cond & part
    joined = o.join(s, cond, "full_outer")
    matched = F.col(f"s_{keys[0]}").isNotNull()
    was_open = F.col(f"o_{keys[0]}").isNotNull()
    still = (joined.where(was_open)
             .select(*[F.col(f"o_{c}").alias(c) for c in history.columns if c != "_valid_to"],
                     F.when(matched, F.lit(None).cast("timestamp_ntz")).otherwise(t)
                     .alias("_valid_to")))
    opened = (joined.where(~was_open)
              .select(*[F.col(f"s_{c}").alias(c) for c in keys + columns],
                      F.lit(int(load_id)).cast("bigint").alias("_load_id"),
                      t.alias("_valid_from"), F.lit(None).cast("timestamp_ntz").alias("_valid_to")))
    return closed.unionByName(still.select(*history.columns)).unionByName(
        opened.select(*history.columns))


def reopen_all(history: DataFrame, snapshot: DataFrame, columns: list[str], at, load_id: int) -> DataFrame:
    """Close every open version at ``at`` and open each snapshot row anew, changed or not.

    The history then shows each delivery in full, and no join is needed.
    """
    opened = snapshot.select(*columns, F.lit(int(load_id)).cast("bigint").alias("_load_id"),
                             ts_lit(at).alias("_valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("_valid_to"))
    closed = history.withColumn("_valid_to", F.coalesce("_valid_to", ts_lit(at)))
    return closed.unionByName(opened.select(*history.columns))


def scd2_adopt(appended: DataFrame, load_log: DataFrame, snapshot: DataFrame,
               keys: list[str], columns: list[str], at, mode: str = "retire") -> DataFrame:
    """First type-2 history for a table filled by appends.

    Committed appended rows (copies of one load counted once) become versions
    ordered by load time, then load id, then row id; each closes at the load
    time of the next.  ``retire`` closes the newest at ``at`` and opens every
    snapshot row; ``rehash`` keeps the newest open when it equals the snapshot
    row, else closes it and opens the snapshot row; keys gone from the
    snapshot close at ``at``.
    """
    if mode not in ("retire", "rehash"):
        raise ValueError(f"unknown mode {mode!r}")
    t = ts_lit(at)
    rows = (committed_rows(appended, load_log)
            .groupBy(*keys, *columns, "_load_id", "load_time")
            .agg(F.min("_row_id").alias("_row_id")))
    versions = (with_neighbours(rows, keys, ["load_time", "_load_id", "_row_id"], ["load_time"])
                .withColumn("_next", F.col("_next_load_time"))
                .withColumn("_is_last", ~F.col("_has_next")))
    snap = snapshot.select(*keys, *columns).dropDuplicates()
    base = versions.select(*keys, *columns, F.col("load_time").alias("_valid_from"),
                           F.col("_next").alias("_valid_to"), "_is_last")
    if mode == "retire":
        hist = base.select(*keys, *columns, "_valid_from",
                           F.when(F.col("_is_last"), t).otherwise(F.col("_valid_to"))
                           .alias("_valid_to"))
        opened = snap.select(*keys, *columns, t.alias("_valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("_valid_to"))
        return hist.unionByName(opened)
    last = base.where("_is_last").select(*[F.col(c).alias(f"l_{c}") for c in keys + columns])
    s = snap.select(*[F.col(c).alias(f"s_{c}") for c in keys + columns])
    key_eq = None
    for k in keys:
        part = F.col(f"l_{k}") == F.col(f"s_{k}")
        key_eq = part if key_eq is None else key_eq & part
    same = F.col(f"l_{keys[0]}").isNotNull() & F.col(f"s_{keys[0]}").isNotNull()
    for c in columns:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"s_{c}"))
    pair = last.join(s, key_eq, "full_outer").withColumn("_same", F.coalesce(same, F.lit(False)))
    keep_open = pair.where(F.col(f"l_{keys[0]}").isNotNull() & F.col("_same")).select(
        *[F.col(f"l_{k}").alias(k) for k in keys], F.lit(True).alias("_keep"))
    hist = (base.join(keep_open, keys, "left")
            .select(*keys, *columns, "_valid_from",
                    F.when(F.col("_is_last") & F.col("_keep").isNull(), t)
                    .otherwise(F.col("_valid_to")).alias("_valid_to")))
    opened = pair.where(F.col(f"s_{keys[0]}").isNotNull() & ~F.col("_same")).select(
        *[F.col(f"s_{c}").alias(c) for c in keys + columns], t.alias("_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("_valid_to"))
    return hist.unionByName(opened)


# --------------------------------------------------------------------------
# source-side updates and inserts

def update_by_key(target: DataFrame, changes: DataFrame, keys: list[str],
                  columns: list[str], touch: str | None = None,
                  touch_value: F.Column | None = None) -> DataFrame:
    """Overwrite ``columns`` of matching target rows; never insert.

    ``changes`` must hold one row per key.  A change sets a column even to
    NULL, so this is a join with ``when(matched, new)``, not ``coalesce``.
    ``touch`` names a column stamped with ``touch_value`` on changed rows.
    """
    c = changes.select(*keys, *[F.col(x).alias(f"_new_{x}") for x in columns],
                       *([touch_value.alias("_touch")] if touch else []),
                       F.lit(True).alias("_hit"))
    joined = target.join(c, keys, "left")
    hit = F.col("_hit").isNotNull()
    out = []
    for name in target.columns:
        if name in columns:
            out.append(F.when(hit, F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name))
        elif touch and name == touch:
            out.append(F.when(hit, F.col("_touch")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def insert_with_defaults(target: DataFrame, rows: DataFrame, key: str,
                         defaults: dict[str, F.Column], order: list[str]) -> DataFrame:
    """New rows with a serial key and column defaults, like a table's DDL.

    Keys continue from the target's greatest key without gaps, assigned in
    ``order`` through a distributed dense index; a column missing from
    ``rows`` or NULL in it takes its default.  Returns the new rows only.
    """
    top = target.agg(F.max(key).alias("m")).first()["m"] or 0
    numbered = dense_index(rows, order, "_idx")
    out = numbered.withColumn(key, F.lit(int(top) + 1) + F.col("_idx")).drop("_idx")
    for name, default in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), default) if name in rows.columns
                             else default)
    return out.select(*target.columns)
