"""Streams match their batch twins, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetscope.operators import hosts, locks
from fleetscope.plans.jobs import DEFAULT_AS_OF
from fleetscope.sources.tables import TABLES, FleetTables
from fleetscope.streaming import daily, growth, lock_stability, rollup, snapshots
from fleetscope.sources.result_log import ResultLog, newest_of
from tests.conftest import assert_same_rows


def _root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_snapshot_archive_exactly_once_across_restart(spark, data_root, scratch):
    root = _root(data_root)
    first = {(r.table_name, r.hour): r.rows for r in snapshots.stream_snapshots(spark, root, os.path.join(scratch, "a")).collect()}
    again = {(r.table_name, r.hour): r.rows for r in snapshots.stream_snapshots(spark, root, os.path.join(scratch, "a")).collect()}
    assert first == again
    t = FleetTables(spark, root)
    for name in snapshots.SNAPSHOT_TABLES:
        want = {r.hour: r.n for r in getattr(t, name).groupBy(F.date_trunc("hour", "snapshot_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n")).collect()}
        got = {h: n for (tn, h), n in first.items() if tn == name}
        assert got == want


def test_metric_rollup_equals_batch_disk_io(spark, data_root, scratch):
    root = _root(data_root)
    got = rollup.stream_metric_rollup(spark, root, scratch)
    t = FleetTables(spark, root)
    want = hosts.disk_io(t.metric_samples, t.fleet_nodes, DEFAULT_AS_OF, minutes=None).select(
        "cluster", "host_ip", "device", "minute", "iops", "io_util", "cpu_busy"
    )
    assert_same_rows(got.collect(), want.collect(), got.columns)


def test_lock_stability_stream_equals_batch_and_survives_restart(spark, data_root, scratch):
    root = _root(data_root)
    t = FleetTables(spark, root)
    want = locks.lock_root_stability(t.lock_waits, t.trx_snaps, DEFAULT_AS_OF).collect()
    got = lock_stability.stream_lock_stability(spark, root, scratch).collect()
    assert_same_rows(got, want, "stability")
    again = lock_stability.stream_lock_stability(spark, root, scratch).collect()
    assert_same_rows(again, want, "stability after restart")


def test_lock_stability_keeps_to_its_watermark_and_stores_only_the_last_polls(spark, scratch):
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")

    def add(name, rows):  # made-up snapshots, one file each
        schema = TABLES[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))

    def wait(ts, waiter, holder):
        add("lock_waits", [{"cluster": "c", "snapshot_ts": ts, "trx_id": waiter, "current_holding_trx_id": holder}] * 2)

    def result():
        return {tuple(r)[1:] for r in lock_stability.stream_lock_stability(spark, root, out).collect()}

    at = [dt.datetime(2024, 3, 14, 10, m) for m in (0, 5, 10, 19, 20)]
    for ts in at:
        add("trx_snaps", [{"cluster": "c", "snapshot_ts": ts, "id": i, "session_id": 100 + i} for i in (1, 2, 3)])
        wait(ts, 2, 1)
    assert result() == {(101, 1, 1, 1, "stable")}
    wait(at[2], 1, 3)  # ten minutes late: changes nothing
    assert result() == {(101, 1, 1, 1, "stable")}
    wait(at[3], 1, 3)  # one minute late: in the last poll but one, 1 was waiting for 3
    assert result() == {(101, 1, 0, 1, "changed"), (103, 0, 1, 0, "changed")}
    polls = os.path.join(out, "_checkpoint_polls")
    newest = max(int(name.partition("=")[2]) for name in os.listdir(polls))
    assert {r.snapshot_ts for r in spark.read.parquet(os.path.join(polls, f"batch_id={newest}")).collect()} == set(at[2:])


def test_result_log_is_read_from_few_folders_and_survives_stops(spark, scratch):
    path, want = os.path.join(scratch, "log"), {}
    log = ResultLog(path, newest_of("k"), merge=3)
    for i in range(40):
        rows = [(f"k{i % 7}", i), (None if i % 5 else "always", i), (f"k{i % 7}", i + 1000)]
        for k, _ in rows:
            want[k] = sorted(v for x, v in rows if x == k)
        batch = spark.createDataFrame(rows, "k string, v int").coalesce(1)
        log.write(batch, i)
        if i % 4 == 0:  # stopped before the stream noted the batch, and run again by a new one
            log = ResultLog(path, newest_of("k"), merge=3)
            log.write(batch, i)
    # a merge that was stopped midway has no mark, and its parts still count
    spark.createDataFrame([("k1", -1, 99)], "k string, v int, _number long").coalesce(1).write.parquet(os.path.join(path, "results=36-44"))
    os.remove(os.path.join(path, "results=36-44", "_SUCCESS"))
    got = {}
    for r in ResultLog(path, newest_of("k")).latest(spark).collect():
        got.setdefault(r.k, []).append(r.v)
    assert {k: sorted(v) for k, v in got.items()} == want
    assert log.folders(spark) == [(0, 26), (27, 35), (36, 38), (39, 39)]


def test_growth_burst_stream_equals_batch_and_survives_restart(spark, data_root, scratch):
    root = _root(data_root)
    t = FleetTables(spark, root)
    want = growth.windowed_bursts(t.archive_files, t.metric_samples, DEFAULT_AS_OF).collect()
    got = growth.stream_growth_burst(spark, root, DEFAULT_AS_OF, scratch).collect()
    assert len(got) > 0
    assert_same_rows(got, want, "bursts")
    again = growth.stream_growth_burst(spark, root, DEFAULT_AS_OF, scratch).collect()
    assert_same_rows(again, want, "bursts after restart")


def test_daily_summary_is_the_same_for_every_order_and_restart(spark, data_root, scratch):
    log = FleetTables(spark, _root(data_root)).slow_log.sample(0.3, seed=1)
    want = daily.stream_slow_log_daily(spark, _write(log.coalesce(1), os.path.join(scratch, "whole"))).collect()
    source, out = os.path.join(scratch, "parts"), os.path.join(scratch, "out")
    # parts that cut across all days; the first one arrives again at the end, row by row the same
    for i in (3, 0, 2, 1, 3):
        _write(log.filter(F.pmod(F.hash("time", "query"), F.lit(4)) == i).coalesce(1), source)
        got = daily.stream_slow_log_daily(spark, source, out)
    assert_same_rows(got.collect(), want, "daily summary")
    assert sum(r.exec_count for r in want) == log.filter("not is_internal").distinct().count()


def _write(log, root):
    log.write.mode("append").parquet(os.path.join(root, "slow_log.parquet"))
    return root
