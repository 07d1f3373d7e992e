"""What happened when: a minute-by-minute timeline per cluster, and when disks will be full."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import before_first_colon, distinct_rows, exact_sum

#: Slopes nearer to zero than this, in bytes an hour, count as no change.
STEADY_BYTES_PER_HOUR = 1000


def _minute(ts: str) -> Column:
    return F.date_trunc("minute", F.col(ts)).alias("minute")


def incident_timeline(slow: DataFrame, sessions: DataFrame, waits: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per cluster and minute: slow statements, active sessions, waiting transactions, CPU and disk pressure.

    Sessions and waits are the most in one snapshot of the minute; pressure is
    that of the busiest machine.  Each source shrinks to a row per cluster and
    minute before they meet.  Repeated rows count once.
    """
    seconds = F.when(~F.isnan("query_time"), F.col("query_time"))
    s = distinct_rows(slow.filter(~F.col("is_internal")), wide=("query", "plan")).groupBy("cluster", _minute("time")).agg(
        F.count(F.lit(1)).alias("slow_statements"), exact_sum(seconds).cast("double").alias("slow_seconds"), F.count_if(~F.col("succ")).alias("failed")
    )
    active = distinct_rows(sessions, wide=("info",)).groupBy("cluster", "snapshot_ts").agg(F.count_if(F.col("command") != "Sleep").alias("n"))
    waiting = waits.groupBy("cluster", "snapshot_ts").agg(F.count_distinct("trx_id").alias("n"))
    is_idle, is_io = (F.col("metric") == "node_cpu_usage") & (F.col("mode") == "idle"), F.col("metric") == "node_disk_io_util"
    m = metrics.filter((is_idle | is_io) & F.col("value").isNotNull() & ~F.isnan("value"))
    parts = [
        s,
        active.groupBy("cluster", _minute("snapshot_ts")).agg(F.max("n").alias("active_sessions")),
        waiting.groupBy("cluster", _minute("snapshot_ts")).agg(F.max("n").alias("waiting_transactions")),
        m.groupBy("cluster", _minute("time")).agg(
            (100 - F.min(F.when(is_idle, F.col("value")))).alias("cpu_busy_pct"), F.max(F.when(is_io, F.col("value"))).alias("io_util")
        ),
    ]
    counts = ["slow_statements", "slow_seconds", "failed", "active_sessions", "waiting_transactions"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("cluster", "minute").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], F.max("cpu_busy_pct").alias("cpu_busy_pct"), F.max("io_util").alias("io_util")
    )


def disk_full_forecast(metrics: DataFrame, as_of=None) -> DataFrame:
    """Hours until each mount is full, by the least-squares line through its free space up to ``as_of`` (default: all samples).

    ``hours_left`` counts from the mount's latest sample and is NULL unless free
    space shrinks.  Samples without a finite value are skipped.
    """
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    s = metrics.filter((F.col("metric") == "node_disk_available_size") & finite)
    if as_of is not None:
        s = s.filter(F.col("time") <= F.lit(as_of).cast("timestamp"))
    s = s.distinct().withColumn("hours", F.unix_micros("time") / 3_600_000_000)
    g = s.groupBy("cluster", before_first_colon("instance").alias("host_ip"), "device", "mountpoint").agg(
        F.max_by("value", F.struct("time", -F.col("value"))).alias("free_bytes"),
        F.when(F.min("time") < F.max("time"), F.regr_slope("value", "hours")).alias("slope"),
    )
    g = g.withColumn("slope", F.when(F.abs("slope") <= STEADY_BYTES_PER_HOUR, 0.0).otherwise(F.col("slope")))
    return g.select(
        "cluster", "host_ip", "device", "mountpoint", "free_bytes", F.col("slope").alias("slope_bytes_per_hour"),
        F.when(F.col("slope") < 0, F.col("free_bytes") / -F.col("slope")).alias("hours_left"),
    )
