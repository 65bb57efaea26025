"""Validate producer messages as they arrive.

Messages are read as a file stream.  Each micro-batch is checked (see
``sources.feed.key_check``): valid messages go to their resource's typed
table, the rest to a quarantine with the first failing reason, and every
message gets one outcome row.  Outputs of batch ``b`` go to ``batch=b``
folders written in overwrite mode, so a batch replayed after a restart
replaces its own output and every message appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.feed import validate_messages
from ledgerline.session import fresh_dir
from ledgerline.sources.feed import RESOURCE_COLUMNS, schema_of, typed_rows
from ledgerline.sources.schemas import RAW_FEED
from ledgerline.sources.tables import Tables
from ledgerline.streaming import file_stream, run_available

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("resource", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType())])


def stream_feed_validation(spark: SparkSession, feed_path: str, out: str,
                           checkpoint: str) -> DataFrame:
    """Validate every message of the feed; return one outcome row per message."""
    stream = file_stream(spark, RAW_FEED, feed_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_messages(batch).persist()
        part = f"batch={int(batch_id)}"
        checked.select("seq", "resource", "outcome", "reason") \
            .write.mode("overwrite").parquet(f"{out}/outcomes/{part}")
        checked.where(F.col("outcome") != "ok").select("seq", "resource", "reason") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/{part}")
        ok = checked.where(F.col("outcome") == "ok")
        for resource in RESOURCE_COLUMNS:
            typed_rows(ok.where(F.col("resource") == resource), resource) \
                .write.mode("overwrite").parquet(f"{out}/feed_{resource}/{part}")
        checked.unpersist()

    run_available(stream, handle, checkpoint, "feed_validation")
    return (spark.read.schema(OUTCOMES).option("basePath", f"{out}/outcomes")
            .parquet(f"{out}/outcomes").select(*OUTCOMES.fieldNames()))


def typed_table(spark: SparkSession, out: str, resource: str) -> DataFrame:
    """A resource's typed table written by the validating stream."""
    path = f"{out}/feed_{resource}"
    return spark.read.schema(schema_of(resource)).option("basePath", path).parquet(path)


def stream_feed_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = fresh_dir(spark, "stream-feed")
    return stream_feed_validation(spark, t.path("raw_feed"), out, f"{out}/_checkpoint")
