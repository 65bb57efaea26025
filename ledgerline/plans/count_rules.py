"""Check the row counts of a stage after an incremental load, by the rule that fits each table.

How many rows a stage table should hold depends on how it is loaded: an append adds
one row for each change, an upsert adds none, and a table without timestamps is
copied in full each time.  A view of the newest row per key always has as many rows
as the source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.dataset import StageDataset
from ledgerline.functions.core import ts_lit
from ledgerline.operators.current import latest_per_key
from ledgerline.operators.joins import union_all
from ledgerline.operators.ledger import committed_rows
from ledgerline.plans.loads import STAGE_KEYS, STAGE_OF, incremental_append
from ledgerline.plans.reports import reconcile_counts, table_counts
from ledgerline.plans.runs import run_load
from ledgerline.spec import TableSpec

MERGE_SPECS = [
    TableSpec("src_facts", "stage_facts", ("id",), "merge", "modified"),
    TableSpec("src_dict1", "stage_dict1", ("dict_id",), "merge", "modified"),
    TableSpec("src_dict2", "stage_dict2", ("dict_id",), "reopen", None, ("dict_value",)),
]

RULE_TEXT = {"equal": "equal", "plus_changed": "source plus changed", "multiple": "multiple of source"}
RULES_AFTER = {
    "append": {"facts": "plus_changed", "dict1": "plus_changed", "dict2": "multiple"},
    "merge": {"facts": "equal", "dict1": "equal", "dict2": "multiple"},
}


def load_changes(ds: StageDataset, sources: dict[str, DataFrame], mode: str, at: dt.datetime) -> None:
    """Load what changed: appended to the stage, or upserted into it under 'merge'."""
    if mode == "append":
        incremental_append(ds, sources, *ds.next_load(at))
    else:
        run_load(ds, sources, MERGE_SPECS, *ds.next_load(at))


def counts_after_load(ds: StageDataset, sources: dict[str, DataFrame], since: dt.datetime,
                      mode: str) -> DataFrame:
    """Expected and actual rows of each stage table and view after one initial and one ``mode`` load.

    ``since`` is the time from which on source rows count as changed between the two
    loads.  A mismatch is a row with ``ok`` false, not an error.
    """
    ledger = ds.ledger()
    source, changed, tables, views = {}, {}, {}, {}
    for src, stage in STAGE_OF.items():
        name = src.removeprefix("src_")
        source[name] = source[f"{name}_a"] = sources[src]
        if "modified" in sources[src].columns:
            changed[name] = sources[src].where(F.col("modified") >= ts_lit(since))
        tables[name] = ds.table(stage)
        views[f"{name}_a"] = latest_per_key(committed_rows(ds.table(stage), ledger), STAGE_KEYS[stage], [
            F.col("load_time").desc(), F.col("_load_id").desc()])
    rules = {**RULES_AFTER[mode], **{view: "equal" for view in views}}
    reports = []
    for rule in sorted(set(rules.values())):
        names = [n for n in rules if rules[n] == rule]
        compared = reconcile_counts(table_counts(source, names), table_counts(tables, names, views), rule,
                                    table_counts(changed) if rule == "plus_changed" else None)
        reports.append(compared.select(F.col("table_name").alias("object_name"), F.lit(
            RULE_TEXT[rule]).alias("rule"), "expected", "actual", "ok"))
    return union_all(reports)
