"""The load ledger: which loads completed, and when.

A load is committed when the ledger holds at least one row with its id and
status 0, whatever its dataset name.  Its load time is the latest
``inserted_at`` among those rows.  Rows of loads with only status 1 rows, or
with ids absent from the ledger, are never visible to readers.

The ledger has one row per load and status, so it grows with the number of
loads, not with the data; joins to it broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COMMITTED = 0
STARTED = 1

# Ledgers up to this many loads are snapshotted on the driver and broadcast;
# larger ones are joined as ordinary (shuffled) tables.
MAX_SNAPSHOT_LOADS = 1_000_000

# Up to this many committed loads, readers also filter the stage by the load
# ids themselves, so a table partitioned by ``_load_id`` skips the partitions
# of unfinished loads and Parquet row groups are skipped by statistics.
MAX_PRUNING_IDS = 10_000

_snapshots: dict[tuple[int, str], tuple[DataFrame, DataFrame, list | None]] = {}


def _snapshot(load_log: DataFrame, kind: str, build) -> DataFrame:
    """A small per-load frame of the ledger, computed once per ledger frame.

    The ledger has one row per load and status, so its per-load summary is
    metadata of bounded size: it is read once, checked against
    ``MAX_SNAPSHOT_LOADS`` and returned as a local relation marked for
    broadcast.  Beyond the bound the distributed frame is returned as is.
    """
    return _snapshot_entry(load_log, kind, build)[0]


def _snapshot_entry(load_log: DataFrame, kind: str, build) -> tuple[DataFrame, list | None]:
    """The snapshot frame and, when it is small, its load ids."""
    key = (id(load_log), kind)
    hit = _snapshots.get(key)
    if hit is not None and hit[0] is load_log:
        return hit[1], hit[2]
    frame = build(load_log)
    rows = frame.limit(MAX_SNAPSHOT_LOADS + 1).collect()
    if len(rows) > MAX_SNAPSHOT_LOADS:
        result, ids = frame, None
    else:
        result = F.broadcast(load_log.sparkSession.createDataFrame(rows, frame.schema))
        ids = [r["load_id"] for r in rows]
    if len(_snapshots) > 256:
        _snapshots.clear()
    _snapshots[key] = (load_log, result, ids)
    return result, ids


def committed_loads(load_log: DataFrame) -> DataFrame:
    """``(load_id, load_time)``, one row per committed load."""
    return (load_log.where(F.col("status") == COMMITTED)
            .groupBy("load_id").agg(F.max("inserted_at").alias("load_time")))


def load_states(load_log: DataFrame) -> DataFrame:
    """``(load_id, status, load_time)`` for every load id in the ledger.

    ``status`` is 'committed' when a status 0 row exists, else 'started' when a
    status 1 row does, else 'unknown';
    ``load_time`` is NULL unless committed.
    """
    is_done = F.col("status") == COMMITTED
    return (load_log.groupBy("load_id").agg(
        F.max(is_done.cast("int")).alias("_done"),
        F.max((F.col("status") == STARTED).cast("int")).alias("_begun"),
        F.max(F.when(is_done, F.col("inserted_at"))).alias("load_time"))
        .select("load_id",
                F.when(F.col("_done") == 1, F.lit("committed"))
                .when(F.col("_begun") == 1, F.lit("started"))
                .otherwise(F.lit("unknown")).alias("status"),
                "load_time"))


def committed_rows(stage: DataFrame, load_log: DataFrame,
                   loads: DataFrame | None = None) -> DataFrame:
    """Stage rows written by committed loads, each with its ``load_time``.

    One ledger row per load after grouping, so a load with several status 0
    rows does not multiply stage rows; exact duplicate stage rows stay.
    ``loads`` may pass a narrowed ``committed_loads`` frame instead (the
    caller decides whether it is broadcast).
    """
    if loads is None:
        loads, ids = _snapshot_entry(load_log, "committed", committed_loads)
        if ids is not None and len(ids) <= MAX_PRUNING_IDS:
            stage = stage.where(F.col("_load_id").isin(ids))
    return (stage.join(loads, stage["_load_id"] == loads["load_id"], "inner")
            .drop("load_id"))


def with_load_state(stage: DataFrame, load_log: DataFrame) -> DataFrame:
    """Every stage row with ``status`` ('committed', 'started' or 'unknown')
    and ``load_time`` (NULL unless committed)."""
    states = _snapshot(load_log, "states", load_states)
    return (stage.join(states, stage["_load_id"] == states["load_id"], "left")
            .drop("load_id")
            .withColumn("status", F.coalesce(F.col("status"), F.lit("unknown"))))


def load_time_of(load_log: DataFrame, load_id: int):
    """Load time of a committed load, or None.  Reads one ledger row."""
    row = _snapshot(load_log, "committed", committed_loads).where(
        F.col("load_id") == int(load_id)).first()
    return None if row is None else row["load_time"]


def committed_loads_snapshot(load_log: DataFrame) -> DataFrame:
    """``committed_loads`` as a broadcast-ready snapshot (see ``_snapshot``)."""
    return _snapshot(load_log, "committed", committed_loads)


def load_states_snapshot(load_log: DataFrame) -> DataFrame:
    """``load_states`` as a broadcast-ready snapshot (see ``_snapshot``)."""
    return _snapshot(load_log, "states", load_states)
