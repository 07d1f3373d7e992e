"""Host inventory and time-series analyses.

``metric_samples`` is one long table (metric, time, instance, value, labels).
Each analysis filters the metrics it needs first, so the Parquet scan reads
only the wanted row groups and columns, then aggregates per series with
map-side partial aggregation before any shuffle.  Host lookups join small
per-host aggregates of ``fleet_nodes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import before_first_colon, broadcast_if_small, exact_sum, join_on, round_half_up, whole_seconds_between

GIB = float(1 << 30)
MIB = float(1 << 20)
QPS_TYPES = ["Query", "StmtExecute", "StmtPrepare", "StmtFetch", "StmtSendLongData"]


def _ts(v):
    return F.lit(v).cast("timestamp")


def _window(metrics: DataFrame, names, as_of, minutes: int, closed_start: bool = False) -> DataFrame:
    """Samples of ``names`` with time in ``(as_of - minutes, as_of]`` (or ``[...]`` if ``closed_start``)."""
    t = _ts(as_of)
    lo = t - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    names = [names] if isinstance(names, str) else list(names)
    start_ok = (F.col("time") >= lo) if closed_start else (F.col("time") > lo)
    return metrics.filter(F.col("metric").isin(names) & (F.col("time") <= t) & start_ok)


def node_info(nodes: DataFrame, as_of) -> DataFrame:
    """One row per server process: addresses, version, start time and uptime at ``as_of``."""
    return nodes.select(
        "cluster", "role", "instance", "status_address", "version", "git_hash", "start_time",
        whole_seconds_between("start_time", _ts(as_of)).alias("uptime_s"), "server_id",
    )


def _roles_text(nodes: DataFrame) -> DataFrame:
    per_role = nodes.groupBy("cluster", "host_ip", "role").agg(F.count(F.lit(1)).alias("_n"))
    return per_role.groupBy("cluster", "host_ip").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("role", "_n"))),
                lambda s: F.concat(s["role"], F.lit("("), s["_n"].cast("string"), F.lit(")")),
            ),
            ",",
        ).alias("roles"),
        F.sum("_n").alias("node_count"),
    )


def host_roles(nodes: DataFrame) -> DataFrame:
    """Per machine, the number of server processes of each role, e.g. ``pd(1),tikv(2)``."""
    return _roles_text(nodes).select("cluster", "host_ip", "roles", F.col("node_count").cast("bigint"))


def host_names(nodes: DataFrame) -> DataFrame:
    """Smallest known hostname per (cluster, host_ip)."""
    return nodes.groupBy("cluster", "host_ip").agg(F.min("hostname").alias("hostname"))


def host_hardware(nodes: DataFrame) -> DataFrame:
    """Per machine: cores, architecture, memory (GiB, 1 dp), roles and hostname."""
    hw = nodes.groupBy("cluster", "host_ip").agg(
        F.min("hostname").alias("hostname"),
        F.max("cpu_cores").alias("cpu_cores"),
        F.min("cpu_arch").alias("cpu_arch"),
        round_half_up(F.max("memory_bytes") / GIB, 1).alias("memory_gib"),
    )
    return join_on(hw, _roles_text(nodes).select("cluster", "host_ip", "roles"), ["cluster", "host_ip"]).select(
        "cluster", "host_ip", "hostname", "cpu_cores", "cpu_arch", "memory_gib", "roles"
    )


def _latest_value(df: DataFrame, keys) -> DataFrame:
    """Value of the latest sample per series (ties: the larger value)."""
    return df.groupBy(*keys).agg(F.max(F.struct("time", "value")).alias("_l")).select(*keys, F.col("_l.value").alias("value"))


def mount_capacity(metrics: DataFrame, as_of, lookback_minutes: int = 5) -> DataFrame:
    """Latest size and free bytes per (cluster, host_ip, device, mountpoint) at ``as_of``.

    One conditional aggregation reads both disk metrics in a single pass.
    """
    s = _window(metrics, ["node_disk_size", "node_disk_available_size"], as_of, lookback_minutes).filter(F.col("value").isNotNull())
    keys = ["cluster", "instance", "device", "mountpoint"]
    g = s.groupBy(*keys).agg(
        F.max(F.when(F.col("metric") == "node_disk_size", F.struct("time", "value"))).alias("_t"),
        F.max(F.when(F.col("metric") == "node_disk_available_size", F.struct("time", "value"))).alias("_a"),
    )
    return g.select(
        "cluster", before_first_colon("instance").alias("host_ip"), "device", "mountpoint",
        F.col("_t.value").alias("total_bytes"), F.col("_a.value").alias("available_bytes"),
    )


def disk_usage(metrics: DataFrame, nodes: DataFrame, as_of, lookback_minutes: int = 5) -> DataFrame:
    """Size, free space (GiB, 2 dp) and used share per machine, device and mount at ``as_of``."""
    g = join_on(mount_capacity(metrics, as_of, lookback_minutes), host_names(nodes), ["cluster", "host_ip"], "left")
    return g.select(
        "cluster", "host_ip", "hostname", "device", "mountpoint",
        round_half_up(F.col("total_bytes") / GIB, 2).alias("total_gib"),
        round_half_up(F.col("available_bytes") / GIB, 2).alias("available_gib"),
        F.when(F.col("total_bytes") != 0, round_half_up((F.col("total_bytes") - F.col("available_bytes")) / F.col("total_bytes"), 2)).alias("used_ratio"),
    )


def memory_trend(metrics: DataFrame, nodes: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Memory use (0-1, 2 dp) per known machine and sample over the ``days`` before ``as_of``."""
    s = _window(metrics, "node_memory_usage", as_of, days * 24 * 60, closed_start=True).filter(F.col("value").isNotNull())
    s = s.select("cluster", before_first_colon("instance").alias("host_ip"), "time", "value")
    g = s.groupBy("cluster", "host_ip", "time").agg(F.max("value").alias("value"))
    # one name per machine: broadcast after a size check, so the samples are not shuffled again
    g = join_on(g, broadcast_if_small(host_names(nodes)), ["cluster", "host_ip"])
    return g.select("cluster", "host_ip", "hostname", "time", round_half_up(F.col("value") / 100, 2).alias("usage_ratio"))


def cpu_usage(metrics: DataFrame, nodes: DataFrame, as_of, lookback_minutes: int = 5) -> DataFrame:
    """CPU busy percentage per machine at ``as_of`` with the roles of its processes (repeats kept)."""
    s = _window(metrics, "node_cpu_usage", as_of, lookback_minutes).filter((F.col("mode") == "idle") & F.col("value").isNotNull())
    s = s.withColumn("host_ip", before_first_colon("instance"))
    idle = _latest_value(s, ["cluster", "host_ip"])
    roles = nodes.groupBy("cluster", "host_ip").agg(
        F.min("hostname").alias("hostname"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("role", "instance"))), lambda r: r["role"]), ",").alias("role_list"),
    )
    return join_on(idle, roles, ["cluster", "host_ip"]).select(
        "cluster", "host_ip", "hostname", round_half_up(F.lit(100.0) - F.col("value"), 2).alias("busy_pct"), "role_list"
    )


DISK_IO_METRICS = [
    "node_disk_iops", "node_disk_io_util", "node_disk_read_latency", "node_disk_write_latency",
    "node_cpu_usage", "tikv_disk_read_bytes", "tikv_disk_write_bytes",
]


def device_mounts(metrics: DataFrame) -> DataFrame:
    """Mount point of each (cluster, host, device) seen in disk-size samples, absolute paths only."""
    return (
        metrics.filter((F.col("metric") == "node_disk_size") & F.col("mountpoint").startswith("/"))
        .groupBy("cluster", before_first_colon("instance").alias("host_ip"), "device")
        .agg(F.min("mountpoint").alias("mountpoint"))
    )


def disk_io(metrics: DataFrame, nodes: DataFrame, as_of, minutes: int | None = 60) -> DataFrame:
    """Per-minute disk and CPU pressure per machine and device.

    All seven metrics are read in one filtered scan and folded by one
    conditional aggregation per (host, device, minute) and one per (host,
    minute), instead of one scan and join per metric.  ``minutes=None`` takes
    every sample up to ``as_of``.
    """
    if minutes is None:
        s = metrics.filter(F.col("metric").isin(DISK_IO_METRICS) & (F.col("time") <= _ts(as_of)))
    else:
        s = _window(metrics, DISK_IO_METRICS, as_of, minutes)
    return disk_io_from_samples(s, metrics)


def disk_io_from_samples(s: DataFrame, metrics: DataFrame) -> DataFrame:
    s = s.select(
        "cluster", before_first_colon("instance").alias("host_ip"), "device", "metric", "mode", "value",
        F.date_trunc("minute", "time").alias("minute"),
    )
    dev = s.filter(F.col("metric").startswith("node_disk_")).groupBy("cluster", "host_ip", "device", "minute").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(a) for m, a in (
            ("node_disk_iops", "_iops"), ("node_disk_io_util", "_util"),
            ("node_disk_read_latency", "_rlat"), ("node_disk_write_latency", "_wlat"))]
    )
    host = s.filter(~F.col("metric").startswith("node_disk_")).groupBy("cluster", "host_ip", "minute").agg(
        F.max(F.when((F.col("metric") == "node_cpu_usage") & (F.col("mode") == "idle"), F.col("value"))).alias("_idle"),
        F.max(F.when(F.col("metric") == "tikv_disk_read_bytes", F.col("value"))).alias("_rb"),
        F.max(F.when(F.col("metric") == "tikv_disk_write_bytes", F.col("value"))).alias("_wb"),
    )
    j = join_on(dev.filter(F.col("_iops").isNotNull()), host.filter(F.col("_idle").isNotNull()), ["cluster", "host_ip", "minute"])
    # one mount per machine and device: broadcast after a size check, so the minutes stay in place
    j = join_on(j, broadcast_if_small(device_mounts(metrics)), ["cluster", "host_ip", "device"])
    return j.select(
        "cluster", "host_ip", "device", "mountpoint", "minute",
        round_half_up("_iops", 2).alias("iops"),
        round_half_up("_util", 2).alias("io_util"),
        round_half_up("_rlat", 2).alias("read_latency_ms"),
        round_half_up("_wlat", 2).alias("write_latency_ms"),
        round_half_up(F.col("_rb") / MIB, 2).alias("read_mib"),
        round_half_up(F.col("_wb") / MIB, 2).alias("write_mib"),
        F.when(F.col("_iops") != 0, round_half_up((F.col("_rb") + F.col("_wb")) / 1024 / F.col("_iops"), 0)).alias("io_size_kib"),
        round_half_up((F.lit(100.0) - F.col("_idle")) / 100, 2).alias("cpu_busy"),
    )


def cluster_qps(metrics: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Statements per second of each cluster per sample time over the last ``minutes``."""
    s = _window(metrics, "tidb_qps", as_of, minutes).filter(F.col("type").isin(QPS_TYPES)).dropDuplicates()
    return s.groupBy("cluster", "time").agg(round_half_up(exact_sum("value"), 2).alias("qps")).filter(F.col("qps").isNotNull())


def response_time(metrics: DataFrame, as_of, quantile: float = 0.5, minutes: int = 60) -> DataFrame:
    """Mean of the precomputed latency quantile per SQL server and sample time, in ms."""
    s = (
        _window(metrics, "tidb_query_duration", as_of, minutes)
        .filter((F.col("quantile") == F.lit(quantile)) & F.col("value").isNotNull())
        .dropDuplicates()
    )
    return s.groupBy("cluster", "instance", "time").agg(round_half_up(F.avg("value") * 1000, 2).alias("latency_ms"))


def version_check(nodes: DataFrame) -> DataFrame:
    """Per cluster and role: the cluster's versions, the role's builds, and mixed flags."""
    cv = nodes.groupBy("cluster").agg(F.array_sort(F.collect_set("version")).alias("versions"))
    rh = nodes.groupBy("cluster", "role").agg(F.array_sort(F.collect_set("git_hash")).alias("git_hashes"))
    return join_on(rh, cv, ["cluster"]).select(
        "cluster", "role", "versions", "git_hashes",
        (F.size("versions") > 1).alias("mixed_version"), (F.size("git_hashes") > 1).alias("mixed_build"),
    )
