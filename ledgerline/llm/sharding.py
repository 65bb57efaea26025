"""Deal records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score for a record's key, and the record goes
to the shard with the greatest one.  The choice depends on the key and the
shards alone, not on other records, their order or their partitions.  A new
shard can only win records for itself, about its share of the weight; a removed
one gives its records to the rest; all others stay where they are.

All of it is column expressions: choosing shards moves no data.  Slots number
the records of a shard without gaps; they are counted in small blocks, so that
no shard is ever sorted in one task, however large it is.

Defined results: records with equal keys share a shard; NULL is a key like any
other; a key may be a column of any simple type and counts by its text, so an
integer keeps its shard when its column widens.  Columns of the input that are
named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

SHARDS = 40
#: Each shard's records are numbered in so many blocks; their offsets are broadcast.
BLOCKS = 2048
#: What a record takes besides its text: its key and length, 8 bytes each.
RECORD_BYTES = 16


def _score(key_hash: Column, shard: int, weight: float) -> Column:
    """The shard's draw for a key: ``-weight / ln(u)`` for an even ``u`` between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key_hash), 11)
    u = (bits.cast("double") + F.lit(0.5)) * F.lit(2.0 ** -53)
    return F.lit(-float(weight)) / F.ln(u)


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, from 0, of the record with these key columns.

    ``weights[i]`` is the share of shard ``i``; a shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    key_hash = F.xxhash64(*[F.col(k).cast("string") for k in keys])
    draws = [F.struct(_score(key_hash, i, w).alias("score"), F.lit(i).alias("shard"))
             for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float]) -> DataFrame:
    """``df`` with each record's ``shard`` and its ``slot`` there, gapless from 0.

    Records are spread evenly over ``BLOCKS`` blocks, also those with equal keys,
    and numbered within their shard and block; a table of block sizes, at most
    ``BLOCKS`` rows for each shard, then gives each block its first slot.  The
    records are written once before they are counted, so that a lost executor
    cannot number them in two ways.
    """
    rows = (df.drop("shard", "slot")
            .withColumn("shard", shard_of(keys, weights))
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(BLOCKS)).cast("int")))
    rows = saved(rows, "shards")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "_block").count()
               .withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    number = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row"))
    return (rows.withColumn("_number", number)
            .join(F.broadcast(offsets), ["shard", "_block"])
            .withColumn("slot", F.col("_offset") + F.col("_number") - 1)
            .select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot"))


def write_shards(df: DataFrame, path: str, records_per_file: int = 100_000) -> None:
    """Write the output of ``with_shards`` to ``path``, one folder for each shard.

    A file holds the records of ``records_per_file`` neighbouring slots in order,
    so that a reader can go on from any slot, and a large shard is written by many tasks.
    """
    part = F.floor(F.col("slot") / records_per_file)
    (df.withColumn("_part", part).repartition("shard", "_part")
     .sortWithinPartitions("shard", "slot").drop("_part")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies among ``SHARDS`` equal shards, and where with one more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       shard_of(["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return with_shards(rows, ["doc_id"], [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
