"""The health check as two jobs: collect every analysis per cluster, then assemble the report.

``health_check_collect`` runs each collector over the whole fleet at once and
stores its result per cluster.  If a collector fails fleet-wide (for example
on one cluster's malformed data), it is rerun cluster by cluster so that the
failure stays confined to the clusters that cause it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import join_on
from fleetscope.operators import catalog, hosts, locks, reports, workload
from fleetscope.session import saved, scratch_path, use_utc
from fleetscope.sources.snapshots import publish_cluster_snapshot, read_cluster_snapshots
from fleetscope.sources.tables import FleetTables

Collector = Callable[[FleetTables, str], DataFrame]


def _day_before(as_of):
    return F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 DAY")


LOG = logging.getLogger(__name__)

COLLECTORS: dict[str, Collector] = {
    "slow_query_digest": lambda t, a: workload.slow_query_digest(t.slow_log, _day_before(a), a),
    "statement_top": lambda t, a: workload.statement_top(t.stmt_history),
    "expensive_sql": lambda t, a: workload.expensive_sql(t.session_snaps, t.stmt_history, a),
    "lock_chain": lambda t, a: locks.lock_chain(t.lock_waits, t.trx_snaps, t.session_snaps, t.stmt_history),
    "lock_root_stability": lambda t, a: locks.lock_root_stability(t.lock_waits, t.trx_snaps, a),
    "node_info": lambda t, a: hosts.node_info(t.fleet_nodes, a),
    "host_hardware": lambda t, a: hosts.host_hardware(t.fleet_nodes),
    "disk_usage": lambda t, a: hosts.disk_usage(t.metric_samples, t.fleet_nodes, a),
    "memory_trend": lambda t, a: hosts.memory_trend(t.metric_samples, t.fleet_nodes, a),
    "cpu_usage": lambda t, a: hosts.cpu_usage(t.metric_samples, t.fleet_nodes, a),
    "disk_io": lambda t, a: hosts.disk_io(t.metric_samples, t.fleet_nodes, a),
    "cluster_qps": lambda t, a: hosts.cluster_qps(t.metric_samples, a),
    "response_time": lambda t, a: hosts.response_time(t.metric_samples, a),
    "connection_usage": lambda t, a: workload.connection_usage(t.metric_samples, t.fleet_nodes, t.cluster_settings, a),
    "large_tables": lambda t, a: catalog.large_tables(t.table_catalog),
}


def _collect_one(spark, root, store, name, fn, as_of, clusters: DataFrame) -> list[str]:
    """Run one collector; returns the clusters it failed for, having logged why.

    The cluster list reaches the driver only when the fleet-wide run fails and
    each cluster is retried on its own.
    """
    try:
        publish_cluster_snapshot(fn(FleetTables(spark, root), as_of), clusters, store, name)
        return []
    except Exception:
        failed = []
        for c in [r.cluster for r in clusters.collect()]:
            try:
                publish_cluster_snapshot(fn(FleetTables(spark, root, clusters=[c]), as_of), [c], store, name)
            except Exception:
                LOG.warning("collector %s failed for cluster %s", name, c, exc_info=True)
                failed.append(c)
        return failed


def health_check_collect(
    spark: SparkSession, root: str, as_of, store: str | None = None, concurrency: int = 5
) -> DataFrame:
    """Run every collector for the fleet under ``root``, store each result per cluster under ``store``.

    Up to ``concurrency`` collectors run at once as separate Spark jobs, so
    small collectors fill the executors that one collector alone would leave
    idle.  Returns ``(cluster, result, rows)``: each stored result's row count
    per cluster of the inventory, 0 included, NULL where the collector failed.
    """
    use_utc(spark)
    store = store or scratch_path(spark, "health_check")
    cluster_df = saved(FleetTables(spark, root).fleet_nodes.select("cluster").distinct())
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        running = {
            name: pool.submit(_collect_one, spark, root, store, name, fn, as_of, cluster_df) for name, fn in COLLECTORS.items()
        }
        failures = {name: f.result() for name, f in running.items()}
    counts = None
    for name in COLLECTORS:
        stored = read_cluster_snapshots(spark, store, name).groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))
        c = join_on(cluster_df, stored, ["cluster"], "left").select(
            "cluster", F.lit(name).alias("result"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
        if failures[name]:
            c = c.withColumn("rows", F.when(~F.col("cluster").isin(failures[name]), F.col("rows")))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _section(df: DataFrame, name: str) -> DataFrame:
    body = [c for c in df.columns if c != "cluster"]
    return df.select(F.lit(name).alias("section"), "cluster", F.to_json(F.struct(*body)).alias("item"))


def collect_connections(spark: SparkSession, root: str, as_of, store: str) -> None:
    """Store the connection counts that the report shows: raised to the cluster's active sessions where those are more."""
    t = FleetTables(spark, root)
    found = reports.connection_report(t.metric_samples, t.fleet_nodes, t.cluster_settings, t.session_snaps, as_of)
    publish_cluster_snapshot(found, None, store, "connection_report")


def collect_metadata_locks(spark: SparkSession, root: str, waits: DataFrame, as_of, store: str) -> None:
    """Store the DDL jobs that wait for metadata locks in each cluster's latest session snapshot; none clears earlier ones."""
    t = FleetTables(spark, root)
    latest = t.session_snaps.filter(F.col("snapshot_ts") <= F.lit(as_of).cast("timestamp")).groupBy("cluster").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    publish_cluster_snapshot(join_on(waits, latest, ["cluster", "snapshot_ts"], "left_semi"), t.fleet_nodes.select("cluster"), store, "metadata_lock_waits")


def health_report(spark: SparkSession, store: str) -> DataFrame:
    """The report sections assembled from stored results, one JSON item per row.

    Sections: nodes, host_cpu, disk, connections, sessions, expensive, top,
    slow, lock_chain, lock_roots, memory, disk_io, qps, response_time, and
    metadata_locks if DDL jobs waited for them.  Active sessions and raised
    connection counts need ``collect_connections``, waiting DDL jobs
    ``collect_metadata_locks``; without them the connections are shown as
    measured and no job is.
    """
    def r(name: str) -> DataFrame:
        return read_cluster_snapshots(spark, store, name)

    hw = r("host_hardware")
    cpu = r("cpu_usage").select("cluster", "host_ip", "busy_pct")
    du = r("disk_usage")
    sessions = r("lock_chain").groupBy("cluster").agg(F.count(F.lit(1)).alias("chain_edges"))
    connections = r("connection_report")
    if "shown" in connections.columns:
        active = connections.groupBy("cluster").agg(F.max("active").alias("active"))
        sessions = join_on(active, sessions, ["cluster"], "full_outer").fillna(0, ["active", "chain_edges"])
    else:
        connections = r("connection_usage")
    ddl = r("metadata_lock_waits")
    if "job_id" in ddl.columns:
        jobs = ddl.groupBy("cluster").agg(F.count_distinct("job_id").alias("ddl_jobs"))
        sessions = join_on(sessions, jobs, ["cluster"], "full_outer").fillna(0)
    sections = [
        _section(r("node_info"), "nodes"),
        _section(join_on(hw, cpu, ["cluster", "host_ip"]).drop("cpu_arch"), "host_cpu"),
        _section(
            du.filter(F.col("mountpoint").startswith("/tidb") | F.col("mountpoint").isin("/", "/home"))
            .select("cluster", "host_ip", "hostname", "device", "mountpoint", "total_gib", (F.col("used_ratio") * 100).alias("used_pct")),
            "disk",
        ),
        _section(connections, "connections"),
        _section(sessions, "sessions"),
        _section(reports.workload_sections(expensive=r("expensive_sql")), "expensive"),
        _section(reports.workload_sections(top=r("statement_top")), "top"),
        _section(reports.workload_sections(slow=r("slow_query_digest")), "slow"),
        _section(reports.lock_sections(chain=r("lock_chain")), "lock_chain"),
        _section(reports.lock_sections(roots=r("lock_root_stability")), "lock_roots"),
        _section(r("memory_trend"), "memory"),
        _section(reports.metric_series(r("disk_io"), "disk_io"), "disk_io"),
        _section(reports.metric_series(r("cluster_qps"), "cluster_qps"), "qps"),
        _section(reports.metric_series(r("response_time"), "response_time"), "response_time"),
    ]
    if "job_id" in ddl.columns:
        sections.append(_section(ddl, "metadata_locks"))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
