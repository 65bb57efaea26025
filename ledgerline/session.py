"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time (stage timestamps are
# zone-less), adaptive execution for runtime re-planning and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the folder set with
    ``setCheckpointDir``).  Jobs write their fresh table locations and
    streaming checkpoints under it, so that every executor can reach them and
    lineage can be cut with ``checkpoint()``.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return shared_dir(spark)
    if spark.sparkContext.master.startswith("local"):
        # One machine is the whole cluster here, so a scratch folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        return shared_dir(spark)
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs need a shared folder for their "
        "outputs and checkpoints")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Set the checkpoint folder only where the cluster left it unset."""
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined() and not spark.conf.get(
            "spark.checkpoint.dir", None):
        os.makedirs(folder, exist_ok=True)
        spark.sparkContext.setCheckpointDir(folder)
