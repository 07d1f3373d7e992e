"""Report tables of the health check, ready for display or export.

Each is a thin, declarative layer over the analyses; sections with different
columns are combined by name so one table can hold several sections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import join_on, kill_sql, round_half_up
from fleetscope.operators import hosts, locks, workload


def host_cpu_report(nodes: DataFrame, metrics: DataFrame, as_of) -> DataFrame:
    """Hardware of each machine beside its current CPU use."""
    hw = hosts.host_hardware(nodes)
    cpu = hosts.cpu_usage(metrics, nodes, as_of).select("cluster", "host_ip", "busy_pct")
    return join_on(hw, cpu, ["cluster", "host_ip"]).select(
        "cluster", "host_ip", "hostname", "cpu_cores", "memory_gib", "roles", "busy_pct"
    )


def disk_report(metrics: DataFrame, nodes: DataFrame, as_of) -> DataFrame:
    """Used share (percent) of data, root and home mounts per machine."""
    d = hosts.disk_usage(metrics, nodes, as_of)
    keep = F.col("mountpoint").startswith("/tidb") | F.col("mountpoint").isin("/", "/home")
    return d.filter(keep).select(
        "cluster", "host_ip", "hostname", "device", "mountpoint", "total_gib", (F.col("used_ratio") * 100).alias("used_pct")
    )


def connection_report(metrics: DataFrame, nodes: DataFrame, cluster_settings: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Connection use per SQL server, raised to the cluster's active session total when that is larger."""
    u = workload.connection_usage(metrics, nodes, cluster_settings, as_of)
    act = workload.latest_snapshot(sessions, as_of).groupBy("cluster").agg(F.count_if(F.col("command") != "Sleep").alias("active"))
    j = join_on(u, act, ["cluster"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    j = j.withColumn("shown", F.greatest(F.col("connections"), F.col("active").cast("double")))
    pct = F.when(F.coalesce(F.col("max_connections"), F.lit(0)) <= 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * F.col("shown") / F.col("max_connections"), 2)
    )
    return j.select("cluster", "instance", "connections", "active", "shown", "max_connections", pct.alias("shown_pct"))


def session_summary(sessions: DataFrame, waits: DataFrame, trx: DataFrame) -> DataFrame:
    """One line per cluster snapshot: active sessions, lock-chain edges and distinct lock-root sessions."""
    snap = ["cluster", "snapshot_ts"]
    act = sessions.groupBy(*snap).agg(F.count_if(F.col("command") != "Sleep").alias("active_sessions"))
    edges = locks.lock_edges(waits, 0).groupBy(*snap).agg(F.count(F.lit(1)).alias("chain_edges"))
    roots = locks.lock_roots(waits, trx).groupBy(*snap).agg(F.count_distinct("session_id").alias("lock_roots"))
    j = join_on(join_on(act, edges, snap, "left"), roots, snap, "left")
    return j.select(
        *snap, "active_sessions",
        F.coalesce("chain_edges", F.lit(0)).cast("bigint").alias("chain_edges"),
        F.coalesce("lock_roots", F.lit(0)).cast("bigint").alias("lock_roots"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def workload_sections(expensive: DataFrame | None = None, top: DataFrame | None = None, slow: DataFrame | None = None) -> DataFrame:
    """Report rows of expensive, top and slow statements with a 16-character digest and a section label."""
    parts = []
    if expensive is not None:
        parts.append(expensive.withColumn("exec_count", F.col("active_count")).withColumn("section", F.lit("expensive")))
    if top is not None:
        parts.append(top.withColumn("section", F.lit("top")))
    if slow is not None:
        parts.append(
            slow.withColumn("first_time", F.date_trunc("second", "first_time"))
            .withColumn("last_time", F.date_trunc("second", "last_time"))
            .withColumn("section", F.lit("slow"))
        )
    out = _union(parts).withColumn("short_digest", F.substring("digest", 1, 16))
    first = ["section", "cluster", "digest", "short_digest", "exec_count"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def lock_sections(chain: DataFrame | None = None, roots: DataFrame | None = None) -> DataFrame:
    """Report rows of lock chains (16-character holder SQL) and lock-root stability (with kill text)."""
    parts = []
    if chain is not None:
        parts.append(chain.withColumn("short_sql", F.substring("holder_sql", 1, 16)).withColumn("section", F.lit("chain")))
    if roots is not None:
        parts.append(roots.withColumn("kill_sql", kill_sql("session_id")).withColumn("section", F.lit("roots")))
    out = _union(parts)
    first = ["section", "cluster", "kill_sql"]
    return out.select(*first, *[c for c in out.columns if c not in first])


SERIES_KEYS = {
    "disk_io": (["host_ip", "device"], "minute"),
    "cluster_qps": ([], "time"),
    "response_time": (["instance"], "time"),
}


def metric_series(df: DataFrame, source: str) -> DataFrame:
    """One time-ordered series per cluster, metric and dimension of a time-series result.

    Every numeric column is unpivoted into ``(metric, value)`` (CPU busy as a
    percentage); points carry time and value together, sorted by time.  A
    series is one machine/device or server over the result's time range.
    """
    dims, tcol = SERIES_KEYS[source]
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer", "float") and f.name not in dims]
    d = df.select("cluster", *dims, F.col(tcol).alias("_time"), *[
        (F.col(c) * 100 if c == "cpu_busy" else F.col(c)).cast("double").alias(c) for c in numeric
    ])
    long = d.unpivot(["cluster", *dims, "_time"], numeric, "metric", "value")
    series = F.concat_ws("|", *[F.col(c).cast("string") for c in dims]) if dims else F.lit("")
    long = long.withColumn("series", series)
    return long.groupBy("cluster", "metric", "series").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_time").alias("time"), F.col("value").alias("value")))).alias("points")
    )
