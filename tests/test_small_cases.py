"""Small hand-built cases for each rule, including NULLs, repeats and edge values.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.operators import catalog, diff, locks, placement, retention, workload
from fleetscope.sources.schemas import INDEX_CATALOG, LOCK_WAITS, OBJECT_DEFS, SESSION_SNAPS, TRX_SNAPS

T0 = dt.datetime(2024, 3, 14, 10, 0)


def _rows(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _waits(spark, pairs, ts=T0, cluster="c"):
    return _rows(spark, LOCK_WAITS, [dict(cluster=cluster, snapshot_ts=ts, trx_id=w, current_holding_trx_id=h, key="k") for w, h in pairs])


def test_lock_edges_chain_and_cycle(spark):
    waits = _waits(spark, [(2, 1), (3, 2), (4, 3), (8, 9), (9, 8), (3, 2)])
    base = {(r.waiter_trx_id, r.holder_trx_id, r.level) for r in locks.lock_edges(waits).collect()}
    assert base == {(2, 1, 0)}
    deep = {(r.waiter_trx_id, r.holder_trx_id, r.level, r.root_holder_trx_id) for r in locks.lock_edges(waits, 5).collect()}
    assert deep == {(2, 1, 0, 1), (3, 2, 1, 1), (4, 3, 2, 1)}


def test_lock_edges_fan_in_keeps_smallest_root(spark):
    waits = _waits(spark, [(5, 1), (5, 2), (6, 5), (7, None)])
    deep = {(r.waiter_trx_id, r.holder_trx_id, r.level, r.root_holder_trx_id) for r in locks.lock_edges(waits, 2).collect()}
    assert deep == {(5, 1, 0, 1), (5, 2, 0, 2), (6, 5, 1, 1)}


def test_lock_root_stability_three_polls(spark):
    ts = [T0 + dt.timedelta(minutes=i) for i in range(3)]
    trx, waits = [], []
    for t, roots in zip(ts, [{1, 2}, {1}, {1, 3}]):
        for r in roots:
            trx.append(dict(cluster="c", snapshot_ts=t, instance="i", id=100 + r, session_id=r, state="Running", all_sql_digests="[]"))
            trx.append(dict(cluster="c", snapshot_ts=t, instance="i", id=200 + r, session_id=50 + r, state="LockWaiting", all_sql_digests="[]"))
            waits.append(dict(cluster="c", snapshot_ts=t, trx_id=200 + r, current_holding_trx_id=100 + r, key="k"))
    got = {(r.session_id, r.in_poll_1, r.in_poll_2, r.in_poll_3, r.status) for r in locks.lock_root_stability(
        _rows(spark, LOCK_WAITS, waits), _rows(spark, TRX_SNAPS, trx), ts[-1]).collect()}
    assert got == {(1, 1, 1, 1, "stable"), (2, 1, 0, 0, "changed"), (3, 0, 0, 1, "changed")}


def test_expensive_share_scale(spark):
    sessions = _rows(spark, SESSION_SNAPS, [
        dict(cluster="c", snapshot_ts=T0, instance="i", id=1, user="u", host="1.1.1.1:1", command="Query", time=5, digest="d1", mem=0, disk=0, state="", info="select\n1"),
        dict(cluster="c", snapshot_ts=T0, instance="i", id=2, user="u", host="1.1.1.1:2", command="Query", time=5, digest="d2", mem=0, disk=0, state="", info="select 2"),
    ])
    hist = spark.createDataFrame(
        [("c", "current", "i", "d1", None, 1000, 99 * 10**9, 1, 1, T0, T0 + dt.timedelta(seconds=10)),
         ("c", "current", "i", "d2", None, 1000, 1 * 10**9, 1, 1, T0, T0)],
        "cluster string, summary_kind string, instance string, digest string, plan_digest string, exec_count bigint, "
        "avg_latency bigint, avg_processed_keys bigint, avg_result_rows bigint, first_seen timestamp, last_seen timestamp",
    )
    one = {r.digest: r for r in workload.expensive_sql(sessions, hist, T0).collect()}
    assert one["d1"].expensive and one["d2"].expensive
    assert one["d1"].share_pct == 99.0 and one["d1"].short_sql == "select 1"
    assert one["d1"].qps == 100.0 and one["d2"].qps is None
    scaled = {r.digest: r.expensive for r in workload.expensive_sql(sessions, hist, T0, share_scale=100).collect()}
    assert scaled == {"d1": True, "d2": False}


def test_keyed_diff_null_equals_null(spark):
    s = spark.createDataFrame([(1, "a", 1), (1, "b", None), (1, "c", 3)], "pair_id bigint, k string, v bigint")
    t = spark.createDataFrame([(1, "b", None), (1, "c", 4), (1, "d", 5)], "pair_id bigint, k string, v bigint")
    got = {(r.k, r.status) for r in diff.keyed_diff(s, t, ["k"], ["v"]).collect()}
    assert got == {("a", "source_only"), ("c", "different"), ("d", "target_only")}
    assert diff.keyed_diff(s, s, ["k"], ["v"]).count() == 0
    swapped = {(r.k, r.status) for r in diff.keyed_diff(t, s, ["k"], ["v"]).collect()}
    assert swapped == {("a", "target_only"), ("c", "different"), ("d", "source_only")}


def _alert(side, name, expr, pos=0, forv="1m"):
    return dict(cluster=side, pair_id=1, side=side, kind="alert_rule", schema_name="tidb.rules.yml", object_name=name,
                attrs={"position": str(pos), "expr": expr, "for": forv}, captured_at=T0)


def test_alert_rule_white_space_only_is_equal(spark):
    objs = _rows(spark, OBJECT_DEFS, [
        _alert("source", "up", "up == 0"), _alert("target", "up", "up==0"),
        _alert("source", "x", "a > 1", 0), _alert("source", "x", "a > 2", 5), _alert("target", "x", "a > 2"),
    ])
    got = {(r.alert, r.status) for r in diff.alert_rule_diff(objs).collect()}
    assert got == {("x", "different")}


def _index(table, key, cols):
    return [dict(cluster="c", pair_id=1, side="source", table_schema="s", table_name=table, key_name=key, seq_in_index=i + 1,
                 column_name=c, non_unique=True, nullable=False, index_type="BTREE") for i, c in enumerate(cols)]


def test_redundant_indexes_first_cover_decides(spark):
    # made-up order table: customer lookups with and without the day, a reordered pair, one index of its own
    spec = {
        "by_customer": ["customer"], "by_customer_day": ["customer", "day"], "by_day_customer": ["day", "customer"],
        "by_customer_day_shop": ["customer", "day", "shop"], "by_status": ["status"], "wide": ["shop", "status", "day", "total", "clerk", "customer"],
    }
    idx = _rows(spark, INDEX_CATALOG, [r for k, v in spec.items() for r in _index("orders", k, v)])
    got = {r.key_name: (r.state, r.covered_by) for r in catalog.redundant_indexes(idx).collect()}
    assert got == {
        "by_customer": ("DUPLICATE_INDEX", "by_customer_day"),
        "by_customer_day": ("SUSPECTED_DUPLICATE_INDEX", "by_day_customer"),
        "by_day_customer": ("SUSPECTED_DUPLICATE_INDEX", "by_customer_day_shop"),
    }
    h = catalog.index_health(idx).first()
    assert (h.index_count, h.duplicate_count, h.suspected_count, h.wide_count) == (6, 1, 2, 1)


def test_prune_plan_keeps_usage_at_target(spark):
    metrics = spark.createDataFrame(
        [("node_disk_size", T0, "c", "h:9100", 1000.0, "sda", "/d"), ("node_disk_available_size", T0, "c", "h:9100", 150.0, "sda", "/d")],
        "metric string, time timestamp, cluster string, instance string, value double, device string, mountpoint string",
    )
    files = spark.createDataFrame(
        [("c", "h", "/d", f"/d/binlog-{i}", 60, T0 - dt.timedelta(days=3, minutes=10 * i), "binlog") for i in range(4)]
        + [("c", "h", "/d", "/d/binlog-0", 60, T0 - dt.timedelta(days=3), "binlog")],
        "cluster string, host string, mount string, path string, size bigint, mtime timestamp, file_kind string",
    )
    plan = retention.prune_plan(files, metrics, T0).orderBy("order_no").collect()
    assert [r.path for r in plan] == ["/d/binlog-3", "/d/binlog-2"]
    assert round(plan[-1].projected_ratio, 2) == 0.73
    reach = retention.prune_plan(files, metrics, T0, reach_target=True).collect()
    assert len(reach) == 3
    prev = retention.prune_preview(retention.prune_plan(files, metrics, T0), metrics, T0).first()
    assert (prev.files, prev.freed_bytes, prev.used_ratio_after) == (2, 120, 0.73)


def test_consumer_watermark_and_retention_text(spark):
    objs = _rows(spark, OBJECT_DEFS, [
        dict(cluster="c", pair_id=1, side="source", kind="drainer", object_name="d1", captured_at=T0,
             attrs={"state": "online", "max_commit_ts": "448576839063961607"}),
        dict(cluster="c", pair_id=1, side="source", kind="drainer", object_name="d2", captured_at=T0,
             attrs={"state": "offline", "max_commit_ts": "1"}),
        dict(cluster="e", pair_id=2, side="source", kind="drainer", object_name="d3", captured_at=T0,
             attrs={"state": "paused", "max_commit_ts": "5"}),
    ])
    w = {r.cluster: r for r in retention.consumer_low_watermark(objs).collect()}
    assert w["c"].min_commit_ts == 448576839063961607
    assert w["c"].commit_time == dt.datetime(2024, 3, 23, 9, 7, 21, 400000)
    assert w["e"].min_commit_ts is None
    as_of = w["c"].commit_time + dt.timedelta(seconds=3125 - 600)
    g = retention.safe_gc_point(objs, as_of).filter(F.col("cluster") == "c").first()
    assert (g.lag_s, g.retention_s, g.retention_text) == (2525, 3125, "52m5s")
    assert g.check_time == as_of - dt.timedelta(seconds=3125 + 660)
    far = retention.safe_gc_point(objs, w["c"].commit_time + dt.timedelta(seconds=85800)).filter(F.col("cluster") == "c").first()
    assert far.retention_s is None and far.check_time is None


def test_archive_lifecycle_boundaries(spark):
    ages = [1.9, 2, 15.9, 16]
    files = spark.createDataFrame(
        [("c", "h", "/m", f"/m/trx_{a}.log", 1, T0 - dt.timedelta(days=a), "snapshot_log") for a in ages],
        "cluster string, host string, mount string, path string, size bigint, mtime timestamp, file_kind string",
    )
    got = [r.action for r in retention.archive_lifecycle(files, T0).orderBy("age_days").collect()]
    assert got == ["keep", "compress", "compress", "delete"]


def test_placement_balance_and_spread(spark):
    nodes = spark.createDataFrame(
        [("c", "tikv", f"kv{i}", h, {}) for i, h in enumerate(["h1", "h1", "h1", "h1", "h2", "h3"])]
        + [("c", "tidb", "db1", "h1", {}), ("c", "tidb", "db2", "h1", {}), ("c", "pd", "pd1", "h2", {})],
        "cluster string, role string, instance string, physical_host string, labels map<string,string>",
    )
    settings = spark.createDataFrame([("c", "pd", None, "replication.max-replicas", "3")], "cluster string, component string, instance string, name string, value string")
    bal = {(r.role, r.physical_host, r.observed, r.limit) for r in placement.placement_balance(nodes).collect()}
    assert bal == {("tikv", "h1", 4, 3), ("tidb", "h1", 2, 2)} - {("tidb", "h1", 2, 2)}
    spread = {(r.role, r.observed, r.limit) for r in placement.placement_spread(nodes, settings).collect()}
    assert spread == {("tidb", 1, 2), ("pd", 1, 3)}


def test_setting_value_classes(spark):
    vals = ["12", "-3", "1.5", "TRUE", "10.0.0.256", "10.0.0.255", "[1,2]", '{"a": 1}', "", " 7 ", "1.2.3"]
    df = spark.createDataFrame([("tidb", "n", v) for v in vals], "component string, name string, value string")
    r = catalog.setting_type_profile(df).first()
    assert (r.integer_count, r.decimal_count, r.boolean_count, r.ip_count, r.list_count, r.dict_count, r.text_count) == (3, 1, 1, 1, 1, 1, 3)


def test_table_size_estimate(spark):
    from fleetscope.operators import storage

    usage = spark.createDataFrame(
        [("c", "d", "t", "all", "n1", f"{i}.sst", s, w) for i, s in enumerate([100, 300, None]) for w in [False]]
        + [("r", "d", "t", "all", "n1", f"{i}.sst", s, True) for i, s in enumerate([100, 300, None])],
        "cluster string, db string, table_name string, scope string, node string, sst_name string, size bigint, write_only boolean",
    )
    totals = spark.createDataFrame([("r", 50, 100, 0, 0)], storage.CF_TOTALS)
    got = {r.cluster: r.estimated_bytes for r in storage.table_sizes(usage, totals).collect()}
    assert got == {"c": 600, "r": 900}


def test_compaction_plan_flags_unknown_store(spark):
    from fleetscope.operators import storage

    regions = spark.createDataFrame(
        [("c", "d", "t", "t", "data", None, 7, 1, "a:1", [(70, 1), (71, 2)]), ("c", "d", "u", "u", "data", None, 8, 1, "a:1", [(80, 1)])],
        storage.REGIONS,
    )
    stores = spark.createDataFrame([("c", 1, "a:1")], storage.STORES)
    plan = storage.compaction_plan(regions, stores, [("d", "t")]).collect()
    assert len(plan) == 4
    assert {(r.peer_id, r.family, r.skipped) for r in plan} == {(70, "default", False), (70, "write", False), (71, "default", True), (71, "write", True)}
    stats = storage.table_region_stats(regions).filter("table_name = 't'").first()
    assert (stats.data_regions, stats.index_regions, stats.total_regions, stats.partitioned, stats.index_count) == (1, 0, 1, False, 0)


def _clock(t: dt.datetime) -> int:
    """64-bit clock value of a UTC time: epoch milliseconds shifted left 18 bits."""
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) << 18


def test_idle_transactions_threshold_state_and_waiters(spark):
    old, young, busy = _clock(T0 - dt.timedelta(seconds=120, milliseconds=500)), _clock(T0 - dt.timedelta(seconds=30)), _clock(T0 - dt.timedelta(minutes=5))
    sessions = _rows(spark, SESSION_SNAPS, [
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=1, user="u", host="10.0.0.1:5000", db="d", command="Sleep", time=100),
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=2, user="u", host="10.0.0.2:5000", db="d", command="Sleep", time=20),
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=3, user="v", host="10.0.0.3:5000", db="d", command="Query", time=300),
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=4, user=None, host="10.0.0.4:5000", db=None, command="Sleep", time=5),
    ])
    trx = _rows(spark, TRX_SNAPS, [
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=old, session_id=1, state="Idle"),
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=old, session_id=1, state="Idle"),  # repeated row
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=young, session_id=2, state="Idle"),
        dict(cluster="c", snapshot_ts=T0, instance="i:4000", id=busy, session_id=3, state="Running"),
    ])
    # two distinct waiters on the old transaction (one repeated), one on an unknown holder
    waits = _waits(spark, [(501, old), (502, old), (501, old), (503, None)])
    rows = locks.idle_transactions(sessions, trx, waits).collect()
    assert [(r.session_id, r.open_s, r.idle_s, r.blocked_waiters, r.client_ip, r.kill_sql) for r in rows] == [
        (1, 120, 100, 2, "10.0.0.1", "KILL TIDB 1;")
    ]
    everyone = {r.session_id: r.blocked_waiters for r in locks.idle_transactions(sessions, trx, waits, min_open_s=0).collect()}
    assert everyone == {1: 2, 2: 0}


def test_slow_query_clients_repeats_nulls_internal_and_share(spark):
    from fleetscope.sources.schemas import SLOW_LOG

    def row(user, host, t, qt, succ=True, internal=False, digest="d1"):
        return dict(cluster="c", instance="i:4000", time=t, user=user, host=host, digest=digest, query="select 1",
                    query_time=qt, succ=succ, is_internal=internal)

    rows = [
        row("a", "10.0.0.1", T0, 1.5),
        row("a", "10.0.0.1", T0, 1.5),  # exact repeat: counts once
        row("a", "10.0.0.1", T0 + dt.timedelta(seconds=1), 0.5, succ=False, digest="d2"),
        row(None, "10.0.0.2", T0, 2.0),
        row("b", "10.0.0.3", T0, 9.0, internal=True),  # internal: skipped
        row("b", "10.0.0.3", T0 + dt.timedelta(days=2), 9.0),  # outside the window
    ]
    slow = _rows(spark, SLOW_LOG, rows)
    out = workload.slow_query_clients(slow, T0 - dt.timedelta(hours=1), T0 + dt.timedelta(hours=1)).collect()
    got = {(r.user, r.host): (r.exec_count, r.fail_count, r.sum_query_time_s, r.distinct_digests, r.time_share_pct) for r in out}
    assert got == {("a", "10.0.0.1"): (2, 1, 2.0, 2, 50.0), (None, "10.0.0.2"): (1, 0, 2.0, 1, 50.0)}


def test_blocking_statements_groups_edges_by_holder_statement(spark):
    trx = _rows(spark, TRX_SNAPS, [
        dict(cluster="c", snapshot_ts=T0, instance="i", id=1, session_id=11, state="Running", current_sql_digest="dA", current_sql_digest_text="update t"),
        dict(cluster="c", snapshot_ts=T0, instance="i", id=2, session_id=12, state="LockWaiting", waiting_start_time=T0 - dt.timedelta(seconds=10, milliseconds=900)),
        dict(cluster="c", snapshot_ts=T0, instance="i", id=3, session_id=13, state="LockWaiting", waiting_start_time=T0 - dt.timedelta(seconds=4)),
        dict(cluster="c", snapshot_ts=T0, instance="i", id=4, session_id=14, state="Idle"),
    ])
    # 2 and 3 wait on 1 (2 on two keys), 3 also waits on idle 4; 5 waits on an unknown holder 9
    waits = _rows(spark, LOCK_WAITS, [
        dict(cluster="c", snapshot_ts=T0, trx_id=2, current_holding_trx_id=1, key="k1"),
        dict(cluster="c", snapshot_ts=T0, trx_id=2, current_holding_trx_id=1, key="k2"),
        dict(cluster="c", snapshot_ts=T0, trx_id=3, current_holding_trx_id=1, key="k1"),
        dict(cluster="c", snapshot_ts=T0, trx_id=3, current_holding_trx_id=4, key="k3"),
        dict(cluster="c", snapshot_ts=T0, trx_id=5, current_holding_trx_id=9, key="k4"),
        dict(cluster="c", snapshot_ts=T0, trx_id=6, current_holding_trx_id=None, key="k5"),
    ])
    got = {r.holder_digest: (r.holder_sql, r.wait_edges, r.waiting_trx, r.snapshots, r.sum_wait_s, r.max_wait_s)
           for r in locks.blocking_statements(waits, trx).collect()}
    assert got == {"dA": ("update t", 2, 2, 1, 14, 10), None: (None, 2, 2, 1, 4, 4)}


def test_null_keys_and_unicode_space_are_no_difference(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "a", "y")], "pair_id long, name string, v string")
    assert diff.keyed_diff(rows, rows, ["name"], ["v"]).count() == 0
    objs = _rows(spark, OBJECT_DEFS, [_alert("source", "up", "up\u00a0== 0"), _alert("target", "up", "up ==\u20030")])
    assert diff.alert_rule_diff(objs).count() == 0


def test_lock_edges_take_the_smallest_root_however_far(spark):
    # made-up waits: 5 waits for 4, which leads to 9 at once and to 1 by way of 3; 6 waits for someone unknown
    pairs = [(5, 4), (4, 9), (4, 3), (3, 1), (6, None), (7, 6)]
    waits = spark.createDataFrame([("c", T0, w, h, "k") for w, h in pairs], "cluster string, snapshot_ts timestamp, trx_id bigint, current_holding_trx_id bigint, key string")
    got = {(r.waiter_trx_id, r.holder_trx_id): (r.level, r.root_holder_trx_id) for r in locks.lock_edges(waits, 3).collect()}
    assert got == {(4, 9): (0, 9), (3, 1): (0, 1), (5, 4): (1, 1), (4, 3): (1, 1)}


def test_gc_completion_needs_a_recent_gauge_beyond_the_check(spark):
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    points = spark.createDataFrame([("c", h, T0 - dt.timedelta(minutes=5)) for h in "abcd"], "cluster string, host string, check_time timestamp")
    gauges = spark.createDataFrame([
        ("c", "a", T0, ms), ("c", "a", T0, None), ("c", "b", T0, ms - 300_000), ("c", "c", T0 - dt.timedelta(hours=1), ms),
    ], "cluster string, host string, time timestamp, done_gc_ms long")
    assert {r.host: r.done for r in retention.gc_completion(points, gauges, T0).collect()} == {"a": True, "b": False, "c": False, "d": False}


def test_metadata_lock_waits_and_collations(spark):
    waits = spark.createDataFrame([("c", T0, 3, "d", "t", "ALTER TABLE t", 8, 1, "[]")], locks.MDL_SCHEMA)
    r = locks.metadata_lock_waits(waits).first()
    assert (r.ddl, r.kill_sql, r.cancel_sql) == ("ALTER TABLE t", "KILL TIDB 8;", "ADMIN CANCEL DDL JOBS 3;")
    columns = [("c", "s", "t", "a", "utf8mb4_bin"), ("c", "s", "t", "b", "latin1_bin"), ("c", "s", "t", "n", None), ("c", "mysql", "t", "b", "latin1_bin")]
    found = catalog.collation_audit(spark.createDataFrame(columns, "cluster string, table_schema string, table_name string, column_name string, collation_name string"))
    assert [r.column_name for r in found.collect()] == ["b"]


def test_slow_log_of_any_year_counts_without_a_range(spark, scratch):
    from fleetscope.sources.schemas import SLOW_LOG

    row = dict(cluster="c", instance="i", time=dt.datetime(2031, 1, 1), collected_at=T0, txn_start_ts=1, host="h", digest="d", query="q", query_time=1.0,
               parse_time=0.0, succ=True, is_internal=False, plan_from_binding=False, total_keys=1, process_keys=1, mem_max=1, disk_max=1)
    slow = _rows(spark, SLOW_LOG, [row])
    assert workload.slow_query_digest(slow).count() == 1
    assert workload.slow_query_digest(slow, end="2030-01-01").count() == 0


def test_stored_cluster_names_stay_text(spark, scratch):
    from fleetscope.sources import snapshots

    snapshots.publish_cluster_snapshot(spark.createDataFrame([("007", 1), ("8", 2)], "cluster string, n int"), None, scratch, "r")
    assert {tuple(r) for r in snapshots.read_cluster_snapshots(spark, scratch, "r").collect()} == {("007", 1), ("8", 2)}
