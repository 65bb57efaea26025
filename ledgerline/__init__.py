"""ledgerline: incremental table loading and current-state queries on Spark.

A source database (a fact table and two dictionaries) is copied into a stage
area by repeated loads.  Every stage row carries the id of the load that wrote
it, and a ledger records which loads completed.  This package extracts (in full
or by cursor), writes (append, replace, upsert, type-2 history), keeps the
ledger, exposes the newest committed row per key, and audits the result, all
as DataFrame / Spark SQL jobs.

Layout:
  functions/  column expressions (hashes, JSON fields, generated text)
  sources/    declared schemas, table readers, JDBC and producer sources
  operators/  reusable DataFrame transforms (ledger, current state, merges, checks)
  plans/      the named jobs built from the operators, each also runnable as
              ``job(spark, tables_dir)`` over a folder of Parquet tables
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
