"""Small helpers shared by the text operators: intermediate tables and size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir

# Rows of a side that may be sent to every executor; a larger side is shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    ``compression`` names a Parquet codec other than the session's.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    Pass a saved table, since its rows are counted first.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
