"""Error bounds of the sketch-based queries, and plan properties of every batch job."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from fleetscope.functions import distinct_rows
from fleetscope.plans import jobs
from fleetscope.sources.tables import FleetTables


def test_latency_quantiles_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.digest: r for r in jobs.slow_query_latency_quantiles(spark, root).collect()}
    rows = distinct_rows(FleetTables(spark, root).slow_log.filter(~F.col("is_internal")), ("query", "plan"))
    by_digest = {}
    for r in rows.select("digest", "query_time").collect():
        by_digest.setdefault(r.digest, []).append(r.query_time)
    assert set(got) == set(by_digest)
    for d, values in by_digest.items():
        values.sort()
        n = len(values)
        assert got[d].exec_count == n
        for q, v in ((0.5, got[d].p50_s), (0.95, got[d].p95_s), (0.99, got[d].p99_s)):
            assert v in values
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            err = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert err <= 0.01 * n + 1


def test_distinct_clients_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r.cluster, r.day): r for r in jobs.distinct_clients_approx(spark, root).collect()}
    exact = FleetTables(spark, root).slow_log.groupBy("cluster", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("host").alias("clients"), F.count_distinct("user").alias("users")
    )
    for e in exact.collect():
        g = got[(e.cluster, e.day)]
        assert g.rows == e.rows
        for a, b in ((g.clients, e.clients), (g.users, e.users)):
            assert abs(a - b) <= (1 if b < 20 else 0.05 * b)


BATCH_JOBS = [
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__ and not n.startswith(("stream_", "ingest_", "publish_", "read_", "append_", "health_", "object_diff"))
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slow_log_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.slow_query_digest(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time)" in plan or "PushedFilters: [IsNotNull(is_internal)" in plan or "GreaterThanOrEqual(time" in plan
    top = jobs.statement_top(spark, os.path.join(data_root, "sf0.001"))
    scan = top._jdf.queryExecution().executedPlan().toString()
    assert "query_sample_text" not in scan and "prev_sample_text" not in scan


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_row_bound(spark):
    from fleetscope.functions import broadcast_if_small

    big = spark.range(0, 1000).withColumn("k", F.col("id") % 7)
    side = spark.createDataFrame([(k, f"v{k}") for k in range(7)], "k long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = big.join(broadcast_if_small(side, max_rows=10), "k")
        large = big.join(broadcast_if_small(side, max_rows=3), "k")
        assert "BroadcastHashJoin" in _executed_plan(small)
        assert "BroadcastHashJoin" not in _executed_plan(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scale_settings_keep_chosen_values(spark):
    from fleetscope.session import SCALE_SETTINGS, apply_scale_settings

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(key, "64m")
    try:
        apply_scale_settings(spark)
        assert spark.conf.get(key) == "64m"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == SCALE_SETTINGS["spark.sql.adaptive.skewJoin.enabled"]
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        spark.conf.unset(key)


def _exchange_inputs(df) -> list[str]:
    """The ``Input`` lines of every Exchange in the formatted physical plan."""
    jvm = df.sparkSession._jvm
    text = df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    out = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].startswith("(") and "Exchange" in lines[0] and "Broadcast" not in lines[0]:
            out += [ln for ln in lines if ln.startswith("Input")]
    return out


@pytest.mark.parametrize("name", ["slow_query_digest", "memory_trend", "disk_io", "lock_root_stability", "prune_plan"])
def test_bounded_sides_are_broadcast_when_tables_are_large(spark, data_root, name):
    # with automatic broadcasting off, as for tables far above the threshold, only the
    # size-checked sides (top-k rows, per-machine lookups, polls, alarmed mounts) are broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
        assert "BroadcastHashJoin" in _executed_plan(df)
        if name == "slow_query_digest":
            import re

            text_cols = re.compile(r"\b(query|plan)#\d+")
            assert not any(text_cols.search(line) for line in _exchange_inputs(df))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["redundant_indexes", "index_health"])
def test_index_audits_never_hold_a_catalog_in_memory(spark, data_root, name):
    # a repetitive catalog is a small file with millions of rows: a join would broadcast it by its file size
    assert "Join" not in _executed_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))


def test_jobs_leave_no_cached_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for job in (jobs.slow_query_clients, jobs.disk_io, jobs.lock_wait_components, jobs.blocker_impact, jobs.compaction_plan):
        job(spark, root).collect()
    jobs.lock_edges(spark, root, 2).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
