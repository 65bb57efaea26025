"""Parameters derived from the ledger, for runs that are not given them.

A scheduled run would pass its own load id (milliseconds since 1970 at load
start) and load time.  When a job runs over a folder of tables without them,
they are derived from the ledger so that the run is repeatable: the next load
id is one above the greatest seen, the next load time one day after the latest
ledger time.  Each helper reads only ledger rows, never table data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ledger import committed_loads


def next_load(load_log: DataFrame) -> tuple[int, dt.datetime]:
    """``(load id, load time)`` for a new load, from one pass over the ledger."""
    row = load_log.agg(F.max("load_id").alias("i"), F.max("inserted_at").alias("t")).first()
    load_id = 1 if row["i"] is None else int(row["i"]) + 1
    at = dt.datetime(1970, 1, 2) if row["t"] is None else row["t"] + dt.timedelta(days=1)
    return load_id, at


def next_load_id(load_log: DataFrame) -> int:
    return next_load(load_log)[0]


def next_load_time(load_log: DataFrame) -> dt.datetime:
    return next_load(load_log)[1]


def committed_in_order(load_log: DataFrame) -> list[tuple[int, dt.datetime]]:
    """Committed ``(load_id, load_time)`` by load time, then load id.

    One row per load: the ledger's size, not the data's.
    """
    rows = committed_loads(load_log).orderBy("load_time", "load_id").collect()
    return [(int(r["load_id"]), r["load_time"]) for r in rows]


def middle_committed_load(load_log: DataFrame) -> tuple[int, dt.datetime] | None:
    """The committed load halfway through completion order (the lower middle)."""
    loads = committed_in_order(load_log)
    return loads[(len(loads) - 1) // 2] if loads else None


def last_committed_load(load_log: DataFrame) -> tuple[int, dt.datetime] | None:
    loads = committed_in_order(load_log)
    return loads[-1] if loads else None


# The same choices in SQL, for reference queries.
LOADS_CTE = ("loads AS (SELECT load_id, max(inserted_at) AS load_time "
             "FROM load_log WHERE status = 0 GROUP BY load_id)")
MIDDLE_LOAD_SQL = ("(SELECT load_id FROM loads ORDER BY load_time, load_id "
                   "LIMIT 1 OFFSET ((SELECT count(*) FROM loads) - 1) // 2)")
LAST_LOAD_SQL = "(SELECT load_id FROM loads ORDER BY load_time DESC, load_id DESC LIMIT 1)"
NEXT_LOAD_ID_SQL = "(SELECT max(load_id) + 1 FROM load_log)"
NEXT_LOAD_TIME_SQL = "(SELECT max(inserted_at) + INTERVAL 1 DAY FROM load_log)"
