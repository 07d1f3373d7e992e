"""Continuous per-minute disk and CPU maxima per machine and device."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import before_first_colon, join_on, round_half_up
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.result_log import ResultLog, newest_of
from fleetscope.sources.tables import stream_table
from fleetscope.streaming.common import run_available

ROLLUP_METRICS = ["node_disk_iops", "node_disk_io_util", "node_cpu_usage", "node_disk_size"]
KEYS = ["cluster", "host_ip", "device", "minute"]


def minute_maxima(samples: DataFrame) -> DataFrame:
    """Tumbling one-minute maxima per (cluster, host, device); host-wide CPU rows have no device."""
    s = samples.filter(F.col("metric").isin(ROLLUP_METRICS)).select(
        "cluster", before_first_colon("instance").alias("host_ip"), "device", "metric", "mode", "mountpoint", "value", "time"
    )
    g = s.groupBy("cluster", "host_ip", "device", F.window("time", "1 minute")).agg(
        F.max(F.when(F.col("metric") == "node_disk_iops", F.col("value"))).alias("iops_max"),
        F.max(F.when(F.col("metric") == "node_disk_io_util", F.col("value"))).alias("util_max"),
        F.max(F.when((F.col("metric") == "node_cpu_usage") & (F.col("mode") == "idle"), F.col("value"))).alias("idle_max"),
        F.min(F.when((F.col("metric") == "node_disk_size") & F.col("mountpoint").startswith("/"), F.col("mountpoint"))).alias("mount"),
    )
    return g.select("cluster", "host_ip", "device", F.col("window.start").alias("minute"), "iops_max", "util_max", "idle_max", "mount")


def rollup_result(maxima: DataFrame) -> DataFrame:
    """Per-minute rows that have IOPS, idle CPU of the host and an absolute mount point for the device."""
    dev = maxima.filter(F.col("device").isNotNull() & F.col("iops_max").isNotNull()).select(*KEYS, "iops_max", "util_max")
    host = maxima.filter(F.col("device").isNull() & F.col("idle_max").isNotNull()).select("cluster", "host_ip", "minute", "idle_max")
    mounts = maxima.filter(F.col("mount").isNotNull()).groupBy("cluster", "host_ip", "device").agg(F.min("mount").alias("mountpoint"))
    j = join_on(join_on(dev, host, ["cluster", "host_ip", "minute"]), mounts, ["cluster", "host_ip", "device"])
    return j.select(
        *KEYS, round_half_up("iops_max", 2).alias("iops"), round_half_up("util_max", 2).alias("io_util"),
        round_half_up((F.lit(100.0) - F.col("idle_max")) / 100, 2).alias("cpu_busy"),
    )


def start_metric_rollup(spark: SparkSession, root: str, sink: str, checkpoint: str, watermark: str = "2 minutes", trigger=None):
    """Start the rollup stream; updated minutes go to the batch log at ``sink``."""
    s = stream_table(spark, root, "metric_samples").withWatermark("time", watermark)
    q = (
        minute_maxima(s).writeStream.outputMode("update")
        .foreachBatch(ResultLog(sink, newest_of(*KEYS)).write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return q.start()


def stream_metric_rollup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the rollup over all available samples (resuming from its checkpoint) and return the per-minute result."""
    use_utc(spark)
    out_root = out_root or scratch_path(spark, "stream_metric_rollup")
    sink, ckpt = os.path.join(out_root, "minutes"), os.path.join(out_root, "_checkpoint")
    run_available(start_metric_rollup(spark, root, sink, ckpt))
    return rollup_result(ResultLog(sink, newest_of(*KEYS)).latest(spark))
