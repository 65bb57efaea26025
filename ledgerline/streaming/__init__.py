"""Structured Streaming versions of the incremental jobs.

Each stream reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint in the shared folder, and writes every micro-batch
with ``foreachBatch`` so that a replayed batch (after a stop or a lost
executor) rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark, schema, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a table: a folder of part files, a pattern, or one file.

    Files added to a folder later are picked up by the next run from the
    checkpoint.  ``max_files`` bounds the files of one micro-batch; by default a
    run takes all that are there.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(where) and files.getFileStatus(where).isFile():
        # A stream reads folders, so a single file is its folder and a name to match.
        reader = reader.option("pathGlobFilter", where.getName())
        path = where.getParent().toString()
    return reader.parquet(path)
