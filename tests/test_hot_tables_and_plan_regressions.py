"""Hand-built cases for the hot-table report and plan-regression detection, checked against brute force.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

from fleetscope.operators import locks, workload
from fleetscope.sources.schemas import LOCK_WAITS, SLOW_LOG

T0 = dt.datetime(2024, 3, 14, 10, 0)


def _rows(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _table_key(table_id: int, kind: str = "72", rest: str = "8000000000000001") -> str:
    return "74" + format((table_id + (1 << 63)) % (1 << 64), "016X") + "5F" + kind + rest


def test_key_decoding(spark):
    keys = [_table_key(182), _table_key(7, "69"), _table_key(-5), _table_key(182).lower(), "6D44420000", None]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    tid, kind = locks.key_table("key")
    got = [(r.t, r.k) for r in df.select(tid.alias("t"), kind.alias("k")).collect()]
    assert got == [(182, "row"), (7, "index"), (-5, "row"), (182, "row"), (None, "other"), (None, "other")]


def test_hot_tables_against_brute_force(spark):
    ts = [T0 + dt.timedelta(minutes=i) for i in range(3)]
    raw = []
    for i, (t, table, kind) in enumerate(itertools.product(ts, [1, 2, 3], ["72", "69"])):
        for waiter in range(table + (i % 2)):
            raw.append(dict(cluster="c", snapshot_ts=t, trx_id=1000 * table + waiter, current_holding_trx_id=1,
                            key=_table_key(table, kind, format(waiter, "016X"))))
    raw.append(dict(cluster="c", snapshot_ts=ts[0], trx_id=9, current_holding_trx_id=None, key="zz-not-a-table-key"))
    raw.append(dict(cluster="d", snapshot_ts=ts[0], trx_id=9, current_holding_trx_id=3, key=_table_key(2)))
    raw += raw[:4]  # exact repeats count once
    got = {(r.cluster, r.rank): r.asDict() for r in locks.lock_hot_tables(_rows(spark, LOCK_WAITS, raw), k=3).collect()}

    seen = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in raw}
    rows = [dict(r) for r in seen]
    tid, kind = locks.key_table("key")
    decoded = {r.key: (r.t, r.k) for r in spark.createDataFrame([(r["key"],) for r in rows], "key string").select(
        "key", tid.alias("t"), kind.alias("k")).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[(r["cluster"], decoded[r["key"]][0])].append(r)
    want = {}
    for cluster in {c for c, _ in groups}:
        ranked = sorted((t for c, t in groups if c == cluster), key=lambda t: (-len(groups[(cluster, t)]), t is None, t or 0))
        for rank, t in enumerate(ranked[:3], 1):
            g = groups[(cluster, t)]
            per_snap = defaultdict(set)
            for r in g:
                per_snap[r["snapshot_ts"]].add(r["trx_id"])
            want[(cluster, rank)] = dict(
                cluster=cluster, rank=rank, table_id=t, waits=len(g),
                row_key_waits=sum(decoded[r["key"]][1] == "row" for r in g),
                index_key_waits=sum(decoded[r["key"]][1] == "index" for r in g),
                keys=len({r["key"] for r in g}), waiting_trx=len({r["trx_id"] for r in g}),
                snapshots=len(per_snap), peak_waiting_trx=max(len(v) for v in per_snap.values()),
                first_seen=min(per_snap), last_seen=max(per_snap),
            )
    assert got == want


def _slow(cluster, digest, plan, secs, minute, internal=False):
    return dict(cluster=cluster, instance="i:4000", time=T0 + dt.timedelta(minutes=minute), digest=digest, plan_digest=plan,
                query="select 1", plan="p", query_time=secs, succ=True, is_internal=internal)


def test_plan_regressions(spark):
    rows = [
        # d1: plan b is 3x slower than plan a and ran last
        _slow("c", "d1", "a", 1.0, 0), _slow("c", "d1", "a", 1.0, 1), _slow("c", "d1", "b", 3.0, 2), _slow("c", "d1", "b", 3.0, 3),
        # d1's exact repeat counts once; a single execution of plan z is noise
        _slow("c", "d1", "b", 3.0, 3), _slow("c", "d1", "z", 99.0, 4),
        # d2: 1.5x only
        _slow("c", "d2", "a", 2.0, 0), _slow("c", "d2", "a", 2.0, 1), _slow("c", "d2", "b", 3.0, 2), _slow("c", "d2", "b", 3.0, 3),
        # d3: slow plan seen first, fast plan last; NULL plan digests and internal rows are ignored
        _slow("c", "d3", "b", 0.5, 0), _slow("c", "d3", "b", 0.5, 1), _slow("c", "d3", "a", 0.1, 2), _slow("c", "d3", "a", 0.1, 3),
        _slow("c", "d3", None, 50.0, 4), _slow("c", "d3", None, 50.0, 5), _slow("c", "d3", "q", 50.0, 6, True),
        _slow("c", "d3", "q", 50.0, 7, True),
    ]
    got = {r.digest: r for r in workload.plan_regressions(
        _rows(spark, SLOW_LOG, rows), "2024-03-01", "2024-03-15", factor=2.0, min_execs=2).collect()}
    assert set(got) == {"d1", "d3"}
    d1, d3 = got["d1"], got["d3"]
    assert (d1.plans, d1.best_plan_digest, d1.best_mean_s, d1.best_execs) == (2, "a", 1.0, 2)
    assert (d1.worst_plan_digest, d1.worst_mean_s, d1.worst_execs, d1.slowdown) == ("b", 3.0, 2, 3.0)
    assert (d1.latest_plan_digest, d1.latest_is_worst) == ("b", True)
    assert (d3.best_plan_digest, d3.worst_plan_digest, d3.slowdown, d3.latest_plan_digest, d3.latest_is_worst) == ("a", "b", 5.0, "a", False)
