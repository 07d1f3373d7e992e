"""Continuous archive of session, transaction and lock-wait snapshots into hourly partitions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.tables import stream_table
from fleetscope.streaming.common import run_available

SNAPSHOT_TABLES = ("session_snaps", "trx_snaps", "lock_waits")


def start_snapshot_archive(spark: SparkSession, root: str, name: str, out_root: str, checkpoint_root: str, trigger=None):
    """Start appending table ``name`` under ``root`` to ``<out_root>/<name>``, partitioned by hour.

    No watermark: late rows are archived like any other, so a batch rerun
    can always see them.  The file sink's commit log makes the output
    exactly-once across restarts.
    """
    s = stream_table(spark, root, name).withColumn("hour", F.date_trunc("hour", "snapshot_ts"))
    w = (
        s.writeStream.format("parquet")
        .option("path", os.path.join(out_root, name))
        .option("checkpointLocation", os.path.join(checkpoint_root, name))
        .partitionBy("hour")
        .outputMode("append")
    )
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def archived_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows per table and hour in the archive (read through each sink's commit log)."""
    parts = []
    for name in SNAPSHOT_TABLES:
        df = spark.read.parquet(os.path.join(out_root, name))
        parts.append(df.groupBy("hour").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "hour", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_snapshots(spark: SparkSession, root: str, out_root: str | None = None, checkpoint_root: str | None = None) -> DataFrame:
    """Archive all available snapshot rows (resuming from the checkpoint) and return the counts per table and hour."""
    use_utc(spark)
    base = scratch_path(spark, "stream_snapshots") if out_root is None else None
    out_root = out_root or os.path.join(base, "archive")
    checkpoint_root = checkpoint_root or os.path.join(base or out_root, "_checkpoints")
    for name in SNAPSHOT_TABLES:
        run_available(start_snapshot_archive(spark, root, name, out_root, checkpoint_root))
    return archived_counts(spark, out_root)
