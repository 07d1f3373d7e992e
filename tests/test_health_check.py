"""The health check: concurrent collection stores the same results as one collector at a time."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fleetscope.plans import health_check
from fleetscope.plans.jobs import DEFAULT_AS_OF


def test_concurrent_collection_matches_sequential(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    runs = {}
    for workers in (1, 5):
        store = os.path.join(scratch, f"health-{workers}")
        counts = sorted(tuple(r) for r in health_check.health_check_collect(spark, root, DEFAULT_AS_OF, store, concurrency=workers).collect())
        report = sorted(tuple(r) for r in health_check.health_report(spark, store).collect())
        runs[workers] = (counts, report)
    assert runs[1] == runs[5]
    counts, report = runs[5]
    clusters = {r.cluster for r in spark.read.parquet(os.path.join(root, "fleet_nodes.parquet")).select("cluster").distinct().collect()}
    assert {c for c, _, _ in counts} == clusters
    assert {name for _, name, _ in counts} == set(health_check.COLLECTORS)
    assert all(rows is not None and rows >= 0 for _, _, rows in counts)
    node_rows = spark.read.parquet(os.path.join(root, "fleet_nodes.parquet")).count()
    assert sum(1 for section, _, _ in report if section == "nodes") == node_rows
    assert spark.createDataFrame(report, "section string, cluster string, item string").filter(F.col("item").isNull()).count() == 0
    # with the sessions collected as well, connections are raised to them
    health_check.collect_connections(spark, root, DEFAULT_AS_OF, store)
    items = [(section, c, json.loads(item)) for section, c, item in health_check.health_report(spark, store).collect()]
    shown = [(c, i) for section, c, i in items if section == "connections"]
    active = {c: i["active"] for section, c, i in items if section == "sessions"}
    snaps = spark.read.parquet(os.path.join(root, "session_snaps.parquet")).filter(F.col("snapshot_ts") <= DEFAULT_AS_OF)
    last = {r.cluster: r.at for r in snaps.groupBy("cluster").agg(F.max("snapshot_ts").alias("at")).collect()}
    count = {c: snaps.filter((F.col("cluster") == c) & (F.col("snapshot_ts") == F.lit(at)) & (F.col("command") != "Sleep")).count() for c, at in last.items()}
    assert shown and all(i["shown"] == max(i["connections"], count.get(c, 0)) for c, i in shown)
    assert all(active[c] == count.get(c, 0) for c, _ in shown)
    # made-up DDL jobs: two wait in the latest snapshot of a cluster, one waited earlier
    c, at = max(last.items())
    schema = "cluster string, snapshot_ts timestamp, job_id long, session_id long"
    waits = spark.createDataFrame([(c, at, 1, 5), (c, at, 1, 6), (c, at, 2, 5), (c, at.replace(year=2023), 3, 5)], schema)
    health_check.collect_metadata_locks(spark, root, waits, DEFAULT_AS_OF, store)
    items = [(section, cluster, json.loads(item)) for section, cluster, item in health_check.health_report(spark, store).collect()]
    assert sorted((cluster, i["job_id"], i["session_id"]) for section, cluster, i in items if section == "metadata_locks") == [(c, 1, 5), (c, 1, 6), (c, 2, 5)]
    assert {cluster: i["ddl_jobs"] for section, cluster, i in items if section == "sessions"} == {cluster: 2 if cluster == c else 0 for cluster in active}
    assert {cluster: i["active"] for section, cluster, i in items if section == "sessions"} == active
