"""Retention planning for log archives and replication logs.

Works on file manifests (``archive_files``) and mount capacity samples for a
whole fleet.  Plans are tables; nothing is deleted or compressed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import broadcast_if_small, join_on, round_half_up, tso_to_timestamp, whole_seconds_between
from fleetscope.functions.running import running_totals
from fleetscope.operators.hosts import mount_capacity

DAY_S = 86400


def _ts(v):
    return F.lit(v).cast("timestamp")


def mounts(metrics: DataFrame, as_of) -> DataFrame:
    """Mounts at ``as_of``: ``(cluster, host_ip, mountpoint, total_bytes, free_bytes, used_bytes)``."""
    # A mount seen through several device series takes its size from the largest series that
    # reports one and its free space from the largest series that reports free space, so a
    # series missing one of the two samples does not blank out the other.
    pair = F.struct("total_bytes", "available_bytes")
    cap = mount_capacity(metrics, as_of).groupBy("cluster", "host_ip", "mountpoint").agg(
        F.max(F.when(F.col("total_bytes").isNotNull(), pair)).alias("_t"),
        F.max(F.when(F.col("available_bytes").isNotNull(), pair)).alias("_a"),
    )
    return cap.select(
        "cluster", "host_ip", "mountpoint", F.col("_t.total_bytes").alias("total_bytes"),
        F.col("_a.available_bytes").alias("free_bytes"),
        (F.col("_t.total_bytes") - F.col("_a.available_bytes")).alias("used_bytes"),
    )


def mount_alarms(metrics: DataFrame, as_of, rule: str = "archive", pending: float = 0) -> DataFrame:
    """Mounts above the archive rule (used share > 0.8) or the producer rule (share with pending bytes >= 0.7)."""
    m = mounts(metrics, as_of)
    total = F.col("total_bytes")
    if rule == "archive":
        ratio = round_half_up(F.try_divide(F.col("used_bytes"), total), 2)
        alarmed = ratio > 0.8
    elif rule == "producer":
        ratio = round_half_up(F.try_divide(total - F.col("free_bytes") - F.lit(float(pending)), total), 2)
        alarmed = ratio >= 0.7
    else:
        raise ValueError(f"unknown rule {rule!r}")
    m = m.withColumn("used_ratio", F.when(total != 0, ratio))
    return m.filter((total != 0) & alarmed).select("cluster", "host_ip", "mountpoint", "total_bytes", "used_bytes", "used_ratio")


def growth_burst(files: DataFrame, metrics: DataFrame, as_of, rate: float = 0.1, window_minutes: int = 60) -> DataFrame:
    """Mounts where files written in the last hour hold more than ``rate`` of the capacity."""
    t = _ts(as_of)
    f = files.distinct()
    recent = (F.col("mtime") > t - F.expr(f"INTERVAL {int(window_minutes)} MINUTES")) & (F.col("mtime") <= t)
    g = f.groupBy("cluster", "host", "mount").agg(
        F.count_if(recent).alias("recent_files"),
        F.coalesce(F.sum(F.when(recent, F.col("size"))), F.lit(0)).cast("bigint").alias("recent_bytes"),
    )
    m = mounts(metrics, as_of).select("cluster", F.col("host_ip").alias("host"), F.col("mountpoint").alias("mount"), "total_bytes")
    j = join_on(g, m, ["cluster", "host", "mount"])
    ratio = F.when(F.col("total_bytes") != 0, round_half_up(F.col("recent_bytes") / F.col("total_bytes"), 2))
    return j.select(
        "cluster", "host", "mount", "recent_files", "recent_bytes", ratio.alias("recent_ratio"),
        ((F.col("recent_files") >= 2) & F.coalesce(ratio > rate, F.lit(False))).alias("burst"),
    )


def prune_plan(
    files: DataFrame, metrics: DataFrame, as_of, normal: float = 0.7, burst: float = 0.6,
    reach_target: bool = False, file_kind: str = "binlog",
) -> DataFrame:
    """Oldest files to delete on alarmed mounts until usage would fall to the target.

    The running total per mount comes from ``running_totals``: the listing is
    range-partitioned by mount, time and path, so no task holds more than one
    partition's share of a mount's files, however many files one mount or
    one hour has.
    """
    alarmed = mount_alarms(metrics, as_of, "archive").select(
        "cluster", F.col("host_ip").alias("host"), F.col("mountpoint").alias("mount"), "total_bytes", "used_bytes"
    )
    bursts = growth_burst(files, metrics, as_of).filter("burst").select("cluster", "host", "mount").withColumn("_burst", F.lit(True))
    target = join_on(alarmed, bursts, ["cluster", "host", "mount"], "left").withColumn(
        "_target", F.when(F.col("_burst").isNotNull(), F.lit(burst)).otherwise(F.lit(normal))
    ).drop("_burst")
    # one row per alarmed mount: broadcast after a size check, so the listing is
    # filtered and matched where it is read instead of shuffled by mount
    target = broadcast_if_small(target)
    mkey = ["cluster", "host", "mount"]
    f = files.filter((F.col("file_kind") == file_kind) & (F.col("mtime") <= _ts(as_of))).select(*mkey, "path", "size", "mtime").distinct()
    f = join_on(f, target.select(*mkey), mkey, "left_semi")
    f = running_totals(f, mkey, ["mtime", "path"], "size", "_running", "_order_no")
    f = join_on(f, target, mkey)
    running = F.col("_running")
    after = (F.col("used_bytes") - running) / F.col("total_bytes")
    before = (F.col("used_bytes") - running + F.col("size")) / F.col("total_bytes")
    keep = (after >= F.col("_target")) | (F.lit(reach_target) & (before >= F.col("_target")))
    return f.filter(keep).select(
        *mkey, "path", "size", "mtime",
        F.col("_order_no").alias("order_no"),
        after.alias("projected_ratio"),
    )


def prune_preview(plan: DataFrame, metrics: DataFrame, as_of) -> DataFrame:
    """Files and bytes a prune plan frees per mount, and the used share that follows (2 dp)."""
    g = plan.groupBy("cluster", "host", "mount").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("freed_bytes"))
    m = mounts(metrics, as_of).select("cluster", F.col("host_ip").alias("host"), F.col("mountpoint").alias("mount"), "total_bytes", "used_bytes")
    j = join_on(g, m, ["cluster", "host", "mount"], "left")
    return j.select(
        "cluster", "host", "mount", "files", "freed_bytes",
        F.when(F.col("total_bytes") != 0, round_half_up((F.col("used_bytes") - F.col("freed_bytes")) / F.col("total_bytes"), 2)).alias("used_ratio_after"),
    )


def consumer_low_watermark(objects: DataFrame, online_only: bool = True) -> DataFrame:
    """Smallest commit position among a cluster's log consumers, and its wall time (UTC)."""
    d = objects.filter(F.col("kind") == "drainer")
    ok = (F.col("attrs")["state"] == "online") if online_only else F.lit(True)
    ts = F.expr("try_cast(trim(attrs['max_commit_ts']) AS BIGINT)")
    g = d.groupBy("cluster").agg(F.min(F.when(ok, ts)).alias("min_commit_ts"))
    return g.select("cluster", "min_commit_ts", tso_to_timestamp("min_commit_ts").alias("commit_time"))


def duration_text(col) -> F.Column:
    """``3s``, ``52m5s`` or ``1h2m5s``: no padding, leading zero units omitted."""
    s = F.col(col) if isinstance(col, str) else col
    h, m, sec = F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    return (
        F.when(h > 0, F.format_string("%dh%dm%ds", h, m, sec))
        .when(m > 0, F.format_string("%dm%ds", m, sec))
        .otherwise(F.format_string("%ds", sec))
    )


def safe_gc_point(objects: DataFrame, as_of, offset_s: int = 600, check_margin_s: int = 660) -> DataFrame:
    """Log retention each producer can safely use given the consumers' lag, and the check time."""
    w = consumer_low_watermark(objects)
    lag = whole_seconds_between("commit_time", _ts(as_of))
    w = w.withColumn("lag_s", lag).withColumn("_r", F.col("lag_s") + F.lit(offset_s))
    valid = (F.col("_r") >= 0) & (F.col("_r") < DAY_S)
    w = w.withColumn("retention_s", F.when(valid, F.col("_r")).cast("bigint"))
    return w.select(
        "cluster", F.col("lag_s").cast("bigint"), "retention_s",
        F.when(F.col("retention_s").isNotNull(), duration_text("retention_s")).alias("retention_text"),
        (_ts(as_of) - F.make_dt_interval(secs=(F.col("retention_s") + check_margin_s).cast("decimal(18,6)"))).alias("check_time"),
    )


def gc_completion(points: DataFrame, gauges: DataFrame, as_of, window_s: int = 600) -> DataFrame:
    """Whether each producer has collected its logs beyond its check time, by its gauge in the ``window_s`` before ``as_of``.

    ``points``: ``(cluster, host, check_time)``; ``gauges``: ``(cluster, host, time, done_gc_ms)``.
    ``done_until`` is the furthest the gauge got; without a readable gauge it is NULL and ``done`` is false.
    """
    recent = gauges.filter(F.col("time").between(_ts(as_of) - F.make_dt_interval(secs=F.lit(window_s)), _ts(as_of)))
    furthest = recent.groupBy("cluster", "host").agg(F.timestamp_millis(F.max("done_gc_ms")).alias("done_until"))
    j = join_on(points, furthest, ["cluster", "host"], "left")
    return j.select("cluster", "host", "check_time", "done_until", F.coalesce(F.col("done_until") > F.col("check_time"), F.lit(False)).alias("done"))


def archive_lifecycle(files: DataFrame, as_of, gzip_days: int = 1, keep_days: int = 15) -> DataFrame:
    """Keep, compress or delete each archived snapshot log and statistics file by whole days of age."""
    f = files.filter(F.col("file_kind").isin("snapshot_log", "stats")).distinct()
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("mtime"), _ts(as_of)) / F.lit(DAY_S * 1_000_000)).cast("bigint")
    f = f.withColumn("age_days", age)
    action = (
        F.when(F.col("age_days") > keep_days, "delete")
        .when((F.col("file_kind") == "snapshot_log") & ~F.col("path").endswith(".gz") & (F.col("age_days") > gzip_days), "compress")
        .otherwise("keep")
    )
    return f.select("cluster", "host", "path", "age_days", action.alias("action"))


def file_inventory(files: DataFrame, pattern: str) -> DataFrame:
    """Non-empty files whose path matches the regular expression ``pattern`` anywhere."""
    return files.filter((F.col("size") > 0) & F.col("path").rlike(pattern)).select(
        "cluster", "host", "mount", "path", "size", "mtime"
    ).distinct()


def folder_inventory(spark, root: str, pattern: str):
    """Files under ``root`` (recursively) whose path matches ``pattern``: path, size and modification time.

    Uses the ``binaryFile`` source without its ``content`` column, so only
    file metadata is listed, in parallel.  Empty files are not listed.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("mtime")).filter(
        F.col("path").rlike(pattern) & (F.col("size") > 0)
    )
