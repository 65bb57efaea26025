"""Generated tables at any scale: dimensions and facts with valid references.

Rows come from ``spark.range`` and column expressions, so generation runs on
the executors and is the same for any partitioning.  Random choices follow
seeded hashes of the row number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.core import seeded_hash, ts_lit
from ledgerline.operators.sampling import assign_foreign_keys, random_text

# Generated comments: 255 random characters, or the MD5 of a random number.
COMMENT_LENGTH = 255


def generate_dimension(spark: SparkSession, n: int, at: dt.datetime | None = None,
                       timestamps: bool = True) -> DataFrame:
    """Rows ``(i, 'Value i')`` for i = 1..n.

    With ``timestamps``, ``created`` is one day before ``at`` and ``modified``
    is NULL (never updated).
    """
    rows = spark.range(1, n + 1).select(
        F.col("id").alias("dict_id"), F.concat(F.lit("Value "), F.col("id")).alias("dict_value"))
    if timestamps:
        at = at or dt.datetime(1970, 1, 2)
        rows = rows.select("*", (ts_lit(at) - F.expr("INTERVAL 1 DAY")).alias("created"),
                           F.lit(None).cast("timestamp_ntz").alias("modified"))
    return rows


def generate_fact(spark: SparkSession, n: int, parents: dict[str, DataFrame], seed: int,
                  at: dt.datetime, text: str = "random") -> DataFrame:
    """``n`` fact rows whose references are drawn uniformly from existing parent keys.

    ``parents`` maps a reference column to a table whose first column holds
    the keys.  ``text`` is 'random' (255 characters) or 'md5' (the MD5 of a
    random number).  ``created`` is ``at``; ``modified`` is NULL.
    """
    rows = spark.range(1, n + 1)
    for column, parent in parents.items():
        rows = assign_foreign_keys(rows.withColumn(column, F.lit(None).cast("bigint")),
                                   parent, column, "id", seed)
    if text == "md5":
        comments = F.md5(seeded_hash(f"{seed}:text", F.col("id")).cast("string"))
    else:
        comments = random_text(f"{seed}:text", F.col("id"), COMMENT_LENGTH)
    return rows.select("id", *parents.keys(), comments.alias("comments"),
                       ts_lit(at).alias("created"), F.lit(None).cast("timestamp_ntz").alias("modified"))
