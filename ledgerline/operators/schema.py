"""Schema pinning and additive schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_hints(df: DataFrame, hints: dict[str, str]) -> DataFrame:
    """Pin column types where inference cannot, such as an always-NULL column.

    Existing columns are cast (``try_cast``: a value that does not convert
    becomes NULL); a hinted column the batch lacks is added as typed NULLs.
    """
    out = df
    for name, dtype in hints.items():
        if name in out.columns:
            out = out.withColumn(name, F.col(name).try_cast(dtype))
        else:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch whose columns may be new: missing columns become nullable.

    Rows of either side read NULL in the other side's new columns; no column
    is removed or retyped (a type clash is an error).
    """
    return target.unionByName(batch, allowMissingColumns=True)
