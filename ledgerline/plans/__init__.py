"""Named jobs built from the operators.

Each job is a pure DataFrame function plus a ``*_job(spark, tables_dir)``
wrapper that reads the tables it needs from a folder of Parquet tables and
derives its parameters from them.  Where a job's result can be stated in SQL,
its module holds that SQL as a constant named for what it computes; the tests
compare the job with it.
"""
