"""Continuous write-burst detection per mount over sliding hour windows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import join_on, round_half_up
from fleetscope.operators.retention import mounts
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.result_log import ResultLog, newest_of
from fleetscope.sources.tables import read_table, stream_table
from fleetscope.streaming.common import run_available

MKEY = ["cluster", "host", "mount"]
WINDOW_KEYS = [*MKEY, "window_start"]


def mount_totals(metrics: DataFrame, as_of) -> DataFrame:
    return mounts(metrics, as_of).select("cluster", F.col("host_ip").alias("host"), F.col("mountpoint").alias("mount"), "total_bytes")


def window_counts(files: DataFrame, totals: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """Files and bytes per mount and sliding window (epoch-aligned); works on a batch or a stream."""
    j = join_on(files, totals, MKEY)
    g = j.groupBy(*MKEY, "total_bytes", F.window("mtime", size, slide)).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )
    return g.select(*MKEY, "total_bytes", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "files", "bytes")


def burst_result(counts: DataFrame, rate: float = 0.1) -> DataFrame:
    ratio = F.when(F.col("total_bytes") != 0, round_half_up(F.col("bytes") / F.col("total_bytes"), 2))
    return counts.select(
        *MKEY, "window_start", "window_end", "files", F.col("bytes").cast("bigint").alias("bytes"), ratio.alias("ratio"),
        ((F.col("files") >= 2) & F.coalesce(ratio > rate, F.lit(False))).alias("burst"),
    )


def windowed_bursts(files: DataFrame, metrics: DataFrame, as_of, rate: float = 0.1) -> DataFrame:
    """Batch twin of the stream: bursts per mount and sliding hour window over distinct file rows."""
    return burst_result(window_counts(files.distinct(), mount_totals(metrics, as_of)), rate)


def start_growth_burst(spark: SparkSession, root: str, as_of, sink: str, checkpoint: str, watermark: str = "2 minutes", trigger=None):
    totals = mount_totals(read_table(spark, root, "metric_samples"), as_of)
    files = stream_table(spark, root, "archive_files").withWatermark("mtime", watermark).dropDuplicates()
    return (
        window_counts(files, totals).writeStream.outputMode("update")
        .foreachBatch(ResultLog(sink, newest_of(*WINDOW_KEYS)).write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_growth_burst(spark: SparkSession, root: str, as_of, out_root: str | None = None, rate: float = 0.1) -> DataFrame:
    """Run over all available file rows (resuming from the checkpoint) and return bursts per mount and window."""
    use_utc(spark)
    out_root = out_root or scratch_path(spark, "stream_growth_burst")
    sink, ckpt = os.path.join(out_root, "windows"), os.path.join(out_root, "_checkpoint")
    run_available(start_growth_burst(spark, root, as_of, sink, ckpt))
    return burst_result(ResultLog(sink, newest_of(*WINDOW_KEYS)).latest(spark), rate)
