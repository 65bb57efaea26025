"""Neighbouring rows within a key's ordered history (previous and next row).

Version runs, validity intervals and type-2 adoption all ask, for each row of
a key in order, what the previous and the next row of the same key hold.

Two plans give the same answer:

* ``lag`` / ``lead`` over a window per key: one shuffle, but one task reads a
  key's whole history;
* positions: every row gets its place in the global order of
  ``(key, order...)`` from a distributed dense index (range partitions, so a
  long history spreads over many tasks), and the neighbours are joined on
  position - 1 and position + 1, which are unique integers and cannot skew.

The window plan is used unless a sample finds a key holding a large share of
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import joins
from ledgerline.operators.sampling import dense_index


def _same_key(keys: list[str], prefix: str) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{prefix}{k}").eqNullSafe(F.col(k))
    return cond


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                    by_position: bool | None = None) -> DataFrame:
    """Add ``_prev_<c>`` / ``_next_<c>`` for ``c`` in ``carry``, and
    ``_has_prev`` / ``_has_next``, from the neighbouring rows of the same key.

    ``by_position`` forces a plan; by default positions are used only when a
    hot key is found.
    """
    if by_position is None:
        by_position = len(keys) == 1 and bool(joins.hot_keys(df, keys[0]))
    if not by_position:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull()) \
                .withColumn("_has_next", F.lead(F.lit(1)).over(w).isNotNull())
        for c in carry:
            out = (out.withColumn(f"_prev_{c}", F.lag(c).over(w))
                   .withColumn(f"_next_{c}", F.lead(c).over(w)))
        return out
    indexed = dense_index(df, list(keys) + list(order), "_pos")
    slim = indexed.select("_pos", *keys, *[c for c in carry if c not in keys])
    prev = slim.select((F.col("_pos") + 1).alias("_pos"), F.lit(True).alias("_before"),
                       *[F.col(k).alias(f"_pk_{k}") for k in keys],
                       *[F.col(c).alias(f"_prev_{c}") for c in carry])
    nxt = slim.select((F.col("_pos") - 1).alias("_pos"), F.lit(True).alias("_after"),
                      *[F.col(k).alias(f"_nk_{k}") for k in keys],
                      *[F.col(c).alias(f"_next_{c}") for c in carry])
    out = indexed.join(prev, "_pos", "left").join(nxt, "_pos", "left")
    # The first and last row of all have no neighbour, which a NULL key must not hide.
    out = out.withColumn("_has_prev", F.col("_before").isNotNull() & _same_key(keys, "_pk_")) \
             .withColumn("_has_next", F.col("_after").isNotNull() & _same_key(keys, "_nk_"))
    for c in carry:
        out = (out.withColumn(f"_prev_{c}", F.when(F.col("_has_prev"), F.col(f"_prev_{c}")))
               .withColumn(f"_next_{c}", F.when(F.col("_has_next"), F.col(f"_next_{c}"))))
    return out.drop("_pos", "_before", "_after", *[f"_pk_{k}" for k in keys], *[f"_nk_{k}" for k in keys])


def run_starts(df: DataFrame, keys: list[str], order: list[str], values: list[str],
               by_position: bool | None = None) -> DataFrame:
    """Rows that start a run of equal ``values`` within their key's ordered history.

    Adds ``_first`` (the key's first row).  A value that returns after a
    change starts a new run.
    """
    nb = with_neighbours(df, keys, order, values, by_position)
    changed = ~F.col("_has_prev")
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    helper = ["_has_prev", "_has_next"] + [f"_prev_{c}" for c in values] + \
        [f"_next_{c}" for c in values]
    return (nb.withColumn("_first", ~F.col("_has_prev")).where(changed).drop(*helper))
