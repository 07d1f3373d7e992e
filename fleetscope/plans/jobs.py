"""One runnable job per analysis: ``job(spark, root, **params)``.

Each job reads the fleet tables stored under ``root`` (``<root>/<table>.parquet``)
and applies one operator with its documented defaults.  Point-in-time checks
take ``as_of``; by default it is the end of the archived telemetry window
(``DEFAULT_AS_OF``).  Slow-log rankings span the whole log unless given a range.
Jobs return DataFrames; size checks, checkpoints and stored results may start
Spark jobs while a query is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import catalog, diff, hosts, incidents, locks, placement, replication, reports, retention, storage, trends, workload
from fleetscope.plans import audit, health_check
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources import documents, ingest, listings, snapshot_logs, snapshots
from fleetscope.sources.tables import FleetTables, table_path
from fleetscope.streaming import daily as stream_daily
from fleetscope.streaming import growth as stream_growth
from fleetscope.streaming import lock_stability as stream_locks
from fleetscope.streaming import rollup as stream_rollup
from fleetscope.streaming import snapshots as stream_archive

# End of the archived telemetry window: point-in-time checks are evaluated here.
DEFAULT_AS_OF = "2024-03-15 00:00:00"
# Archived replication-log file names.
DEFAULT_FILE_PATTERN = r"binlog-[0-9]+"


def _t(spark: SparkSession, root: str) -> FleetTables:
    use_utc(spark)
    return FleetTables(spark, root)


# --- workload -----------------------------------------------------------------

def slow_query_digest(spark, root, start=None, end=None, k=35) -> DataFrame:
    return workload.slow_query_digest(_t(spark, root).slow_log, start, end, k)


def slow_query_clients(spark, root, start=None, end=None) -> DataFrame:
    """Slow-log load per (user, client host) of each cluster, with its share of the cluster's slow time."""
    return workload.slow_query_clients(_t(spark, root).slow_log, start, end)


def plan_regressions(spark, root, start=None, end=None, factor=2.0, min_execs=2) -> DataFrame:
    return workload.plan_regressions(_t(spark, root).slow_log, start, end, factor, min_execs)


def statement_top(spark, root, min_latency_ms=50, k=30) -> DataFrame:
    return workload.statement_top(_t(spark, root).stmt_history, min_latency_ms, k)


def active_session_groups(spark, root) -> DataFrame:
    return workload.active_session_groups(_t(spark, root).session_snaps)


def latest_statement_stats(spark, root) -> DataFrame:
    return workload.latest_statement_stats(_t(spark, root).stmt_history)


def expensive_sql(spark, root, as_of=DEFAULT_AS_OF, share_scale=1) -> DataFrame:
    t = _t(spark, root)
    return workload.expensive_sql(t.session_snaps, t.stmt_history, as_of, share_scale)


def active_session_count(spark, root) -> DataFrame:
    t = _t(spark, root)
    return workload.active_session_count(t.session_snaps, t.trx_snaps)


def connection_usage(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return workload.connection_usage(t.metric_samples, t.fleet_nodes, t.cluster_settings, as_of)


def connections_by_instance(spark, root) -> DataFrame:
    t = _t(spark, root)
    return workload.connections_by_instance(t.session_snaps, t.fleet_nodes)


def session_kill_plan(spark, root, as_of=DEFAULT_AS_OF, users=(), ids=(), dbs=(), instances=()) -> DataFrame:
    return workload.session_kill_plan(_t(spark, root).session_snaps, as_of, users, ids, dbs, instances)


def workload_report(spark, root, section=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All three sections (or one) of the workload report."""
    want = {section} if section else {"expensive", "top", "slow"}
    return reports.workload_sections(
        expensive=expensive_sql(spark, root, as_of) if "expensive" in want else None,
        top=statement_top(spark, root) if "top" in want else None,
        slow=slow_query_digest(spark, root, end=as_of) if "slow" in want else None,
    )


# --- locks --------------------------------------------------------------------

def lock_edges(spark, root, max_depth=0) -> DataFrame:
    return locks.lock_edges(_t(spark, root).lock_waits, max_depth)


def lock_chain(spark, root, max_depth=0) -> DataFrame:
    t = _t(spark, root)
    return locks.lock_chain(t.lock_waits, t.trx_snaps, t.session_snaps, t.stmt_history, max_depth)


def lock_roots(spark, root) -> DataFrame:
    t = _t(spark, root)
    return locks.lock_roots(t.lock_waits, t.trx_snaps)


def lock_root_stability(spark, root, as_of=DEFAULT_AS_OF, cycles=3) -> DataFrame:
    t = _t(spark, root)
    return locks.lock_root_stability(t.lock_waits, t.trx_snaps, as_of, cycles)


def lock_report(spark, root, section=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    want = {section} if section else {"chain", "roots"}
    return reports.lock_sections(
        chain=lock_chain(spark, root) if "chain" in want else None,
        roots=lock_root_stability(spark, root, as_of) if "roots" in want else None,
    )


def blocking_statements(spark, root) -> DataFrame:
    """Per cluster, the statements whose transactions hold the locks others wait on."""
    t = _t(spark, root)
    return locks.blocking_statements(t.lock_waits, t.trx_snaps)


def idle_transactions(spark, root, min_open_s=60) -> DataFrame:
    """Idle sessions holding a transaction open for at least ``min_open_s`` seconds, per snapshot."""
    t = _t(spark, root)
    return locks.idle_transactions(t.session_snaps, t.trx_snaps, t.lock_waits, min_open_s)


def session_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.session_summary(t.session_snaps, t.lock_waits, t.trx_snaps)


# --- hosts and time series ----------------------------------------------------

def node_info(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hosts.node_info(_t(spark, root).fleet_nodes, as_of)


def host_roles(spark, root) -> DataFrame:
    return hosts.host_roles(_t(spark, root).fleet_nodes)


def host_hardware(spark, root) -> DataFrame:
    return hosts.host_hardware(_t(spark, root).fleet_nodes)


def disk_usage(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return hosts.disk_usage(t.metric_samples, t.fleet_nodes, as_of)


def memory_trend(spark, root, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    t = _t(spark, root)
    return hosts.memory_trend(t.metric_samples, t.fleet_nodes, as_of, days)


def cpu_usage(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return hosts.cpu_usage(t.metric_samples, t.fleet_nodes, as_of)


def disk_io(spark, root, as_of=DEFAULT_AS_OF, minutes=60) -> DataFrame:
    t = _t(spark, root)
    return hosts.disk_io(t.metric_samples, t.fleet_nodes, as_of, minutes)


def cluster_qps(spark, root, as_of=DEFAULT_AS_OF, minutes=60) -> DataFrame:
    return hosts.cluster_qps(_t(spark, root).metric_samples, as_of, minutes)


def response_time(spark, root, as_of=DEFAULT_AS_OF, quantile=0.5) -> DataFrame:
    return hosts.response_time(_t(spark, root).metric_samples, as_of, quantile)


def version_check(spark, root) -> DataFrame:
    return hosts.version_check(_t(spark, root).fleet_nodes)


def host_cpu_report(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return reports.host_cpu_report(t.fleet_nodes, t.metric_samples, as_of)


def disk_report(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return reports.disk_report(t.metric_samples, t.fleet_nodes, as_of)


def connection_report(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return reports.connection_report(t.metric_samples, t.fleet_nodes, t.cluster_settings, t.session_snaps, as_of)


def metric_series(spark, root, source=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chart series of disk I/O, cluster QPS and response time (or one ``source``)."""
    makers = {
        "disk_io": lambda: disk_io(spark, root, as_of),
        "cluster_qps": lambda: cluster_qps(spark, root, as_of),
        "response_time": lambda: response_time(spark, root, as_of),
    }
    names = [source] if source else list(makers)
    out = None
    for n in names:
        s = reports.metric_series(makers[n](), n)
        out = s if out is None else out.unionByName(s)
    return out


# --- catalog ------------------------------------------------------------------

def settings(spark, root) -> DataFrame:
    return catalog.settings(_t(spark, root).cluster_settings)


def user_privileges(spark, root) -> DataFrame:
    return catalog.user_privileges(_t(spark, root).object_defs)


def large_tables(spark, root, gib=10, rows=5_000_000) -> DataFrame:
    return catalog.large_tables(_t(spark, root).table_catalog, gib, rows)


def index_columns(spark, root) -> DataFrame:
    return catalog.index_columns(_t(spark, root).index_catalog)


def redundant_indexes(spark, root) -> DataFrame:
    return catalog.redundant_indexes(_t(spark, root).index_catalog)


def index_health(spark, root, max_indexes=5, max_columns=5) -> DataFrame:
    return catalog.index_health(_t(spark, root).index_catalog, max_indexes, max_columns)


def tables_without_key(spark, root) -> DataFrame:
    t = _t(spark, root)
    return catalog.tables_without_key(t.table_catalog, t.index_catalog)


def setting_type_profile(spark, root) -> DataFrame:
    return catalog.setting_type_profile(_t(spark, root).cluster_settings)


# --- reconciliation -----------------------------------------------------------

def table_diff(spark, root, schemas=()) -> DataFrame:
    return diff.table_diff(_t(spark, root).table_catalog, schemas)


def index_diff(spark, root, schemas=()) -> DataFrame:
    return diff.index_diff(_t(spark, root).index_catalog, schemas)


def sequence_diff(spark, root) -> DataFrame:
    return diff.sequence_diff(_t(spark, root).object_defs)


def constraint_diff(spark, root) -> DataFrame:
    return diff.constraint_diff(_t(spark, root).index_catalog)


def user_diff(spark, root) -> DataFrame:
    return diff.user_diff(_t(spark, root).object_defs)


def variable_diff(spark, root) -> DataFrame:
    t = _t(spark, root)
    return diff.variable_diff(t.cluster_settings, t.table_catalog)


def binding_diff(spark, root) -> DataFrame:
    return diff.binding_diff(_t(spark, root).object_defs)


def privileged_users(spark, root) -> DataFrame:
    return diff.privileged_users(_t(spark, root).object_defs)


def sequence_sync_plan(spark, root, step=10000, recreate=True) -> DataFrame:
    return diff.sequence_sync_plan(_t(spark, root).object_defs, step, recreate)


def alert_rule_diff(spark, root) -> DataFrame:
    return diff.alert_rule_diff(_t(spark, root).object_defs)


def rule_file_check(spark, root) -> DataFrame:
    return diff.rule_file_check(_t(spark, root).object_defs)


# --- placement ----------------------------------------------------------------

def placement_spread(spark, root) -> DataFrame:
    t = _t(spark, root)
    return placement.placement_spread(t.fleet_nodes, t.cluster_settings)


def placement_balance(spark, root) -> DataFrame:
    return placement.placement_balance(_t(spark, root).fleet_nodes)


def placement_isolation(spark, root) -> DataFrame:
    t = _t(spark, root)
    return placement.placement_isolation(t.fleet_nodes, t.cluster_settings)


def label_coverage(spark, root) -> DataFrame:
    t = _t(spark, root)
    return placement.label_coverage(t.fleet_nodes, t.cluster_settings)


def placement_violations(spark, root) -> DataFrame:
    t = _t(spark, root)
    return placement.placement_violations(t.fleet_nodes, t.cluster_settings)


# --- retention ----------------------------------------------------------------

def mount_alarms(spark, root, as_of=DEFAULT_AS_OF, rule="archive", pending=0) -> DataFrame:
    return retention.mount_alarms(_t(spark, root).metric_samples, as_of, rule, pending)


def growth_burst(spark, root, as_of=DEFAULT_AS_OF, rate=0.1) -> DataFrame:
    t = _t(spark, root)
    return retention.growth_burst(t.archive_files, t.metric_samples, as_of, rate)


def prune_plan(spark, root, as_of=DEFAULT_AS_OF, normal=0.7, burst=0.6, reach_target=False, file_kind="binlog") -> DataFrame:
    t = _t(spark, root)
    return retention.prune_plan(t.archive_files, t.metric_samples, as_of, normal, burst, reach_target, file_kind)


def prune_preview(spark, root, as_of=DEFAULT_AS_OF, **plan_params) -> DataFrame:
    t = _t(spark, root)
    plan = prune_plan(spark, root, as_of, **plan_params)
    return retention.prune_preview(plan, t.metric_samples, as_of)


def consumer_low_watermark(spark, root, online_only=True) -> DataFrame:
    return retention.consumer_low_watermark(_t(spark, root).object_defs, online_only)


def safe_gc_point(spark, root, as_of=DEFAULT_AS_OF, offset_s=600) -> DataFrame:
    return retention.safe_gc_point(_t(spark, root).object_defs, as_of, offset_s)


def archive_lifecycle(spark, root, as_of=DEFAULT_AS_OF, gzip_days=1, keep_days=15) -> DataFrame:
    return retention.archive_lifecycle(_t(spark, root).archive_files, as_of, gzip_days, keep_days)


def file_inventory(spark, root, pattern=DEFAULT_FILE_PATTERN) -> DataFrame:
    return retention.file_inventory(_t(spark, root).archive_files, pattern)


# --- trends -------------------------------------------------------------------

def digest_daily_trend(spark, root) -> DataFrame:
    return trends.digest_daily_trend(_t(spark, root).slow_log)


def slow_query_latency_quantiles(spark, root) -> DataFrame:
    return trends.slow_query_latency_quantiles(_t(spark, root).slow_log)


def distinct_clients_approx(spark, root) -> DataFrame:
    return trends.distinct_clients_approx(_t(spark, root).slow_log)


# --- stored results and ingestion ----------------------------------------------

def _clusters(spark, root) -> list[str]:
    return [r.cluster for r in _t(spark, root).fleet_nodes.select("cluster").distinct().collect()]


def publish_cluster_snapshot(spark, root, store=None) -> DataFrame:
    """Store active session groups per cluster of the inventory and read them back."""
    store = store or scratch_path(spark, "snapshots")
    snapshots.publish_cluster_snapshot(active_session_groups(spark, root), _clusters(spark, root), store, "active_session_groups")
    return snapshots.read_cluster_snapshots(spark, store, "active_session_groups")


def read_cluster_snapshots(spark, root, store=None, name="node_info") -> DataFrame:
    """Read a stored per-cluster result (publishing the node inventory first when no store is given)."""
    if store is None:
        store = scratch_path(spark, "snapshots")
        snapshots.publish_cluster_snapshot(node_info(spark, root), None, store, name)
    return snapshots.read_cluster_snapshots(spark, store, name)


def append_size_history(spark, root, as_of=DEFAULT_AS_OF, store=None) -> DataFrame:
    """Append table sizes at ``as_of`` to a size history and return the history."""
    store = store or scratch_path(spark, "size_history")
    snapshots.append_size_history(_t(spark, root).table_catalog, as_of, store)
    return snapshots.read_size_history(spark, store)


def ingest_slow_log(spark, root, out_root=None) -> DataFrame:
    use_utc(spark)
    return ingest.ingest_slow_log(spark, table_path(root, "slow_log"), out_root or scratch_path(spark, "ingest"))


def ingest_metric_samples(spark, root, out_root=None) -> DataFrame:
    use_utc(spark)
    return ingest.ingest_metric_samples(spark, table_path(root, "metric_samples"), out_root or scratch_path(spark, "ingest"))


def object_diff_check(spark, root, out_root=None) -> DataFrame:
    return audit.object_diff_check(spark, root, out_root)


def health_check_collect(spark, root, as_of=DEFAULT_AS_OF, store=None) -> DataFrame:
    return health_check.health_check_collect(spark, root, as_of, store)


def health_report(spark, root, as_of=DEFAULT_AS_OF, store=None) -> DataFrame:
    """Collect (unless a ``store`` of collected results is given) and assemble the report sections."""
    if store is None:
        store = scratch_path(spark, "health_check")
        health_check.health_check_collect(spark, root, as_of, store)
        health_check.collect_connections(spark, root, as_of, store)
        health_check.collect_metadata_locks(spark, root, metadata_lock_waits(spark, root), as_of, store)
    return health_check.health_report(spark, store)


# --- streams --------------------------------------------------------------------

def stream_snapshots(spark, root, out_root=None) -> DataFrame:
    return stream_archive.stream_snapshots(spark, root, out_root)


def stream_metric_rollup(spark, root, out_root=None) -> DataFrame:
    return stream_rollup.stream_metric_rollup(spark, root, out_root)


def stream_lock_stability(spark, root, out_root=None) -> DataFrame:
    return stream_locks.stream_lock_stability(spark, root, out_root)


def stream_slow_log_daily(spark, root, out_root=None) -> DataFrame:
    """Daily sums of slow statements, kept current from new files of the log."""
    return stream_daily.stream_slow_log_daily(spark, root, out_root)


def stream_growth_burst(spark, root, as_of=DEFAULT_AS_OF, out_root=None) -> DataFrame:
    return stream_growth.stream_growth_burst(spark, root, as_of, out_root)


def lock_wait_components(spark, root) -> DataFrame:
    return locks.lock_wait_components(_t(spark, root).lock_waits)


def lock_hot_tables(spark, root, k=20) -> DataFrame:
    return locks.lock_hot_tables(_t(spark, root).lock_waits, k)


# --- collected documents and operation records -----------------------------------

def _read(spark, root, name) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def snapshot_log_ingest(spark, root) -> DataFrame:
    """Values listed in the hourly snapshot logs, one row each."""
    return snapshot_logs.snapshot_values(_read(spark, root, "raw_docs"))


def deadlock_patterns(spark, root) -> DataFrame:
    """Which statements deadlock with each other, how often and when."""
    return snapshot_logs.deadlock_patterns(_read(spark, root, "raw_docs"))


def collation_audit(spark, root, expected="utf8mb4_bin") -> DataFrame:
    """Text columns whose collation is not the expected one."""
    return catalog.collation_audit(_read(spark, root, "column_catalog"), expected)


def metadata_lock_waits(spark, root) -> DataFrame:
    """DDL jobs that wait for sessions holding metadata locks, with the statements that end either side."""
    return locks.metadata_lock_waits(_metadata_waits(spark, root))


def gc_completion(spark, root, as_of=DEFAULT_AS_OF, window_s=600) -> DataFrame:
    """Whether each log producer has collected its logs up to its cluster's check time."""
    gauges = _read(spark, root, "ops_records").filter("kind = 'gc_gauge'").select(
        "cluster", F.col("instance").alias("host"), F.col("time").cast("timestamp").alias("time"), "done_gc_ms"
    )
    checks = safe_gc_point(spark, root, as_of).select("cluster", "check_time")
    return retention.gc_completion(gauges.select("cluster", "host").distinct().join(checks, "cluster"), gauges, as_of, window_s)


def archive_statistics(spark, root, store=None) -> DataFrame:
    """Export every table's optimizer statistics day by day as compressed JSON, and read the export back."""
    records = _read(spark, root, "ops_records").filter("kind = 'statistics'")
    path = audit.archive_statistics(audit.daily_statistics(records), store or scratch_path(spark, "statistics"))
    return spark.read.schema("cluster string, table_schema string, table_name string, stats string, day date").json(path)


def raw_document_ingest(spark, root) -> DataFrame:
    """Items listed in collected topology, store, region, alert-rule, file-list and transcript documents."""
    return documents.parsed_documents(_read(spark, root, "raw_docs"))


def replication_health(spark, root) -> DataFrame:
    return replication.replication_health(_read(spark, root, "raw_docs"))


# --- storage --------------------------------------------------------------------

def table_region_stats(spark, root) -> DataFrame:
    return storage.table_region_stats(listings.table_regions(_read(spark, root, "storage_listing")))


def table_sst_usage(spark, root) -> DataFrame:
    listing = _read(spark, root, "storage_listing")
    return storage.table_sst_usage(listings.table_regions(listing), listings.region_ssts(listing), listings.sst_files(listing))


def table_sizes(spark, root) -> DataFrame:
    return storage.table_sizes(table_sst_usage(spark, root), listings.cf_totals(_read(spark, root, "storage_listing")))


def compaction_plan(spark, root, tables=()) -> DataFrame:
    """Compaction tasks of the chosen ``(db, table)`` pairs; all tables if none is given."""
    listing = _read(spark, root, "storage_listing")
    return storage.compaction_plan(listings.regions_with_peers(listing), listings.stores(listing), tables)


def compaction_summary(spark, root) -> DataFrame:
    """Compaction attempts and failures per table; repeated rows count once."""
    attempts = _read(spark, root, "ops_records").filter("kind = 'compaction'").distinct()
    return storage.compaction_summary(attempts.withColumnRenamed("db_name", "db"))


# --- incidents ------------------------------------------------------------------

def incident_timeline(spark, root) -> DataFrame:
    t = _t(spark, root)
    return incidents.incident_timeline(t.slow_log, t.session_snaps, t.lock_waits, t.metric_samples)


def disk_full_forecast(spark, root, as_of=None) -> DataFrame:
    return incidents.disk_full_forecast(_t(spark, root).metric_samples, as_of)


def topology_hostnames(spark, root) -> DataFrame:
    """Hostname of every node of each collected topology display, from the transcript current at its time."""
    docs = _read(spark, root, "raw_docs")
    return documents.topology_hostnames(docs.filter("kind = 'topology'"), docs.filter("kind = 'transcript'"))


def _metadata_waits(spark, root) -> DataFrame:
    waits = _read(spark, root, "ops_records").filter("kind = 'mdl_wait'").distinct()
    return waits.select(
        "cluster", F.col("time").cast("timestamp").alias("snapshot_ts"), "job_id", F.col("ddl_db").alias("db_name"),
        F.col("ddl_table").alias("table_name"), "query", "session_id", "txn_start_ts", "sql_digests",
    )


def blocker_impact(spark, root) -> DataFrame:
    """Which sessions to end first: what waits behind each blocking session, and the statements it ran."""
    t = _t(spark, root)
    return locks.blocker_impact(t.lock_waits, t.trx_snaps, _metadata_waits(spark, root), t.stmt_history)


def host_loss_impact(spark, root) -> DataFrame:
    """What each cluster loses if one of its physical hosts fails."""
    listing = _read(spark, root, "storage_listing")
    return placement.host_loss_impact(_t(spark, root).fleet_nodes, listings.voters(listing), listings.stores(listing), listings.table_regions(listing))


def failover_readiness(spark, root, as_of=None) -> DataFrame:
    """What stands between each replica and taking over from its source."""
    t = _t(spark, root)
    return audit.failover_readiness(t.table_catalog, t.index_catalog, t.object_defs, t.cluster_settings, t.fleet_nodes, as_of)
