"""Exact seeded sampling, dense indexes and random choice of existing keys.

Everything here is repeatable for a seed whatever the partitioning: each row
gets a hash of its key and the seed, and choices follow that hash, never the
order in which rows arrive.  No step collects rows to the driver; the driver
sees at most two histograms of 65,536 counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.core import seeded_hash

# Up to this many rows, a top-n sort (per-task top-n, then one merge) is cheap.
SMALL_SAMPLE = 100_000
_BUCKET_BITS = 16


def project_keys(df: DataFrame, key: str) -> DataFrame:
    """A table's keys, as input to sampling and key assignment (stays distributed)."""
    return df.select(key)


def sample_exact(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, uniformly, by seed.

    Rows are ranked by ``(hash(seed, key), key)`` and the first ``n`` kept.
    Small ``n`` is a top-n sort.  Large ``n`` finds the cut in the hash range
    from two histograms (high and low 16 bits of the 32-bit hash) and keeps
    everything below it with a plain filter, so no task ever holds ``n`` rows.
    """
    if n <= 0:
        return df.where(F.lit(False))
    h = seeded_hash(seed, F.col(key))
    ranked = df.withColumn("_h", h)
    if n <= SMALL_SAMPLE:
        return ranked.orderBy("_h", key).limit(n).drop("_h")
    hi = F.shiftright(F.col("_h"), _BUCKET_BITS)
    counts = sorted((r[0], r[1]) for r in ranked.groupBy(hi.alias("b")).count().collect())
    total = sum(c for _, c in counts)
    if n >= total:
        return df
    before, bucket = 0, None
    for b, c in counts:
        if before + c >= n:
            bucket = b
            break
        before += c
    need = n - before
    inner = (ranked.where(hi == bucket)
             .groupBy(F.col("_h").bitwiseAND((1 << _BUCKET_BITS) - 1).alias("lo")).count().collect())
    before2, cut = 0, None
    for lo, c in sorted((r[0], r[1]) for r in inner):
        if before2 + c >= need:
            cut = (bucket << _BUCKET_BITS) | lo
            break
        before2 += c
    take_at_cut = need - before2
    below = ranked.where(F.col("_h") < F.lit(cut))
    at_cut = ranked.where(F.col("_h") == F.lit(cut)).orderBy(key).limit(take_at_cut)
    return below.unionByName(at_cut).drop("_h")


def dense_index(df: DataFrame, order: list[str], name: str = "_idx") -> DataFrame:
    """Number rows ``0 .. n-1`` in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted within partitions; each row's
    position comes from ``monotonically_increasing_id`` (partition id in the
    high bits), and partition offsets from one count per partition.  Rows
    equal in ``order`` are told apart by their input position, so even a run
    of identical rows splits across ranges.  The numbered rows are
    checkpointed to the shared folder first, so a lost executor cannot
    renumber them.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = list(order) + ["_dx_input"]
    ranged = (df.withColumn("_dx_input", F.monotonically_increasing_id())
              .repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_dx_mid", F.monotonically_increasing_id())
              .withColumn("_dx_part", F.shiftright(F.col("_dx_mid"), 33))
              .withColumn("_dx_pos", F.col("_dx_mid") - F.shiftleft(F.col("_dx_part"), 33))
              .drop("_dx_mid", "_dx_input")
              .checkpoint(eager=True))
    sizes = sorted((r[0], r[1]) for r in ranged.groupBy("_dx_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((int(part), running))
        running += count
    table = spark.createDataFrame(offsets or [(0, 0)], "_dx_part bigint, _dx_offset bigint")
    return (ranged.join(F.broadcast(table), "_dx_part")
            .withColumn(name, F.col("_dx_offset") + F.col("_dx_pos"))
            .drop("_dx_part", "_dx_pos", "_dx_offset"))


def assign_foreign_keys(df: DataFrame, parent_keys: DataFrame, column: str,
                        row_key: str, seed: int | str) -> DataFrame:
    """Give each row a uniformly chosen existing parent key, with replacement.

    Parent keys (gaps allowed) get a dense index; each row picks index
    ``hash(seed, row key) mod n`` and joins to it.  Parents are indexed once,
    so the choice is the same for any partitioning.
    """
    parents = dense_index(parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk"))
                          .where(F.col("_pk").isNotNull()).distinct(), ["_pk"], "_pick")
    n = parents.count()
    if n == 0:
        return df.withColumn(column, F.lit(None).cast("bigint"))
    pick = F.pmod(seeded_hash(f"{seed}:{column}", F.col(row_key)), F.lit(n))
    chosen = df.withColumn("_pick", pick).join(F.broadcast(parents)
                                               if n <= 2_000_000 else parents, "_pick", "left")
    return chosen.drop("_pick", column).withColumnRenamed("_pk", column).select(*df.columns)


# Generated text: characters 65 ('A') to 122 ('z'), 52 letters and 6 marks.
FIRST_CHAR = 65
ALPHABET_SIZE = 58


def random_text(seed: int | str, key: F.Column, length: int) -> F.Column:
    """A repeatable string of ``length`` characters from the 'A'..'z' range."""
    positions = F.sequence(F.lit(1), F.lit(length))
    return F.array_join(F.transform(positions, lambda i: F.char(
        F.lit(FIRST_CHAR) + F.pmod(F.xxhash64(F.lit(str(seed)), key, i), F.lit(ALPHABET_SIZE)))), "")
