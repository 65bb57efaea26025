"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are single words, neighbouring pairs and pairs with one word skipped,
each hashed to one of ``2 ** BITS`` weights.  FTRL-proximal keeps a learning rate per
weight and sets weights without enough evidence to exactly zero, so what is sent to
the tasks stays small.

The weights are learned from a sample of the labelled rows, of at most about
``max_rows``: enough to know the words that matter, and the same work however large
the tables are.  All rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.spans import FOLD, blocks, byte_table, chained, mix, runs, span_hashes
from ledgerline.llm.tables import saved

BITS = 18
WORD = byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
ALPHA, BETA, L1, L2 = 0.3, 1.0, 8.0, 0.01


def features(texts: pa.Array):
    """Yield ``(first row, slots, offsets)``: the distinct hashed features of each text."""
    for row, data, offsets in blocks(texts):
        n = len(offsets) - 1
        starts, ends = runs(WORD[data], offsets) if len(data) else (np.zeros(0, int),) * 2
        words = span_hashes(FOLD[data], starts, ends) if len(starts) else np.zeros(0, np.uint64)
        doc = np.searchsorted(offsets, starts, "right") - 1
        found, docs = [words], [doc]
        if len(words) > 1:
            found.append(chained(words, 2))
            docs.append(np.where(doc[1:] == doc[:-1], doc[1:], -1))
        if len(words) > 2:
            found.append(mix(words[:-2] * np.uint64(3) + words[2:]))
            docs.append(np.where(doc[2:] == doc[:-2], doc[2:], -1))
        found, docs = np.concatenate(found), np.concatenate(docs)
        keys = np.unique((docs[docs >= 0].astype(np.uint64) << np.uint64(BITS))
                         | (found[docs >= 0] >> np.uint64(64 - BITS)))
        yield (row, (keys & np.uint64((1 << BITS) - 1)).astype(np.int32),
               np.searchsorted(keys >> np.uint64(BITS), np.arange(n + 1).astype(np.uint64)))


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The FTRL-proximal weights of a state; zero where ``z`` is within the L1 bound."""
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / (
        (BETA + np.sqrt(n)) / ALPHA + L2))


def chance(w: np.ndarray) -> float:
    """The probability for a text with the feature weights ``w``."""
    return float(1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))))


def sampled_labels(labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """``k`` and ``y`` of about ``max_rows`` keys, or of all if there are fewer.

    Keys are chosen by their hash.  One with several labels has the highest.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(
        F.max(F.col(label).cast("double")).alias("y"))
    steps = 1 << 40
    share = min(1.0, max_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("k"), F.lit(steps)) < int(share * steps))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", max_rows: int = 20_000, passes: int = 4) -> np.ndarray:
    """The weights learned from a sample of the rows with a label; the last one is the bias.

    NULL labels and keys are left out; without labels all weights are zero.  A key
    with several texts is learned from one of them.
    """
    size = (1 << BITS) + 1

    def extract(batches):
        for batch in batches:
            for row, slots, offsets in features(batch.column(1)):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), batch.column(2).slice(row, n), pa.ListArray.from_arrays(
                        pa.array(offsets.astype(np.int32)), pa.array(slots))], ["k", "y", "slots"])

    schema = T.StructType([T.StructField("k", docs.schema[key].dataType), T.StructField("y", T.DoubleType()),
                           T.StructField("slots", T.ArrayType(T.IntegerType()))])
    sample = F.broadcast(sampled_labels(labels, key, label, max_rows))  # 16 bytes a row
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(sample, "k").select("k", "t", "y")
    # Mixed by hash, so that a pass meets both labels all along.
    rows = saved(rows.mapInArrow(extract, schema).groupBy("k", "y").agg(F.max("slots").alias("slots"))
                 .repartition(1).sortWithinPartitions(F.xxhash64("k", F.lit(1)), "k"), "toxicity-sample")
    state = np.zeros((2, size))
    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast(state)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            z, n = shared.value.copy()
            for batch in batches:
                y, slots = batch.column("y").to_numpy(), batch.column("slots")
                at, flat = np.asarray(slots.offsets), np.asarray(slots.values)
                for i in range(len(y)):
                    x = np.append(flat[at[i]:at[i + 1]], size - 1)
                    w = weights(z[x], n[x])
                    g = chance(w) - y[i]
                    z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / ALPHA * w
                    n[x] += g * g
            yield pa.record_batch({"state": pa.array([np.stack([z, n]).tobytes()], pa.binary())})

        # The state, 4 MB, comes back to start the next pass; rows stream by.
        trained = rows.coalesce(1).mapInArrow(train, "state binary").collect()
        if trained:
            state = np.frombuffer(trained[0]["state"]).reshape(2, size)
    return weights(*state)


def scored(docs: DataFrame, learned: np.ndarray, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``key`` and ``score`` from 0 to 1 for every row; a text without words has the base rate."""
    used = np.flatnonzero(learned[:-1])
    model = docs.sparkSession.sparkContext.broadcast((used, learned[used], float(learned[-1])))

    def score(batches):
        slots_used, values, bias = model.value
        w = np.zeros(1 << BITS)
        w[slots_used] = values
        for batch in batches:
            for row, slots, offsets in features(batch.column(1)):
                sums = np.append(0, np.cumsum(w[slots]))
                total = sums[offsets[1:]] - sums[offsets[:-1]] + bias
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(total)),
                    pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [key, "score"])

    schema = T.StructType([docs.schema[key], T.StructField("score", T.DoubleType())])
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the keys is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return scored(docs, learn(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
