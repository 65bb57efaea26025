"""Token ids as Parquet files for training: ids by row, metadata readable on its own.

Files follow each other in the order of the documents.  The ids are one list
column with dictionary encoding (two bytes an id before compression); keys and
counts are delta encoded.  Row groups and pages are small enough that the page
index leads a reader to the rows it wants, and a reader of the metadata alone
does not touch the ids.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tokens import encoder, vocabulary_path, with_end
from ledgerline.session import fresh_dir

WRITER_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",  # delta encoding for keys and counts
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      key: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of ``key``.

    A row holds ``key``, ``n_tokens`` (with the end id), ``ids``, the number of
    its file ``part`` and ``start_in_part``.  A NULL or empty text has only the
    end id.  NULL keys come first; rows of one key are ordered by their text.
    """
    vocabulary = vocabulary_path(tokenizer)

    def encode(batches):
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, offsets in encoder(vocabulary).encode(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                n = np.diff(offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(n)), pa.array(n),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                             pa.array(ids.view(np.int32))),
                    pa.array(np.full(len(n), part)), pa.array(done + offsets[:-1])],
                    [key, "n_tokens", "ids", "part", "start_in_part"])
                done += int(offsets[-1])

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("part", T.LongType()),
        T.StructField("start_in_part", T.LongType())])
    rows = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string").alias("_text"))
    tie = F.xxhash64("_text")  # many rows of one key still spread over files
    rows.repartitionByRange(F.col(f"`{key}`"), tie).sortWithinPartitions(f"`{key}`", tie).mapInArrow(
        encode, schema).write.options(**WRITER_OPTIONS).parquet(path)


def read_metadata(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all rows before) and ``n_tokens``, without reading any ids."""
    files = spark.read.parquet(path)
    return _with_start(files, files.select(key, "part", "start_in_part", "n_tokens"))


def _with_start(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add to each row's place in its file the ids of all files before: a row per file."""
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                          .alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn(
        "start", F.col("before") + F.col("start_in_part")).drop("part", "start_in_part", "before")


def read_checksums(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per row ``key``, ``start``, ``n_tokens`` and the CRC-32 of its ids as read from the files.

    The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            at = np.asarray(lists.offsets)
            ids = memoryview(np.ascontiguousarray(np.asarray(lists.values), "<i4")).cast("B")
            crc = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in (key, "part", "start_in_part", "n_tokens")],
                 pa.array(crc, pa.int64())],
                [key, "part", "start_in_part", "n_tokens", "ids_crc32"])

    schema = T.StructType([files.schema[c] for c in (key, "part", "start_in_part", "n_tokens")]
                          + [T.StructField("ids_crc32", T.LongType())])
    rows = files.select(key, "part", "start_in_part", "n_tokens", "ids").mapInArrow(check, schema)
    return _with_start(files, rows).select(key, "start", "n_tokens", "ids_crc32")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum there."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_checksums(spark, path)
