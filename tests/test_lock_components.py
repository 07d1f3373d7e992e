"""Wait-graph components against a brute-force computation over the same edges."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from fleetscope.operators import locks
from fleetscope.operators.wait_graphs import wait_components
from fleetscope.sources.tables import FleetTables


def brute_force(edges):
    """Components, cycles and deepest chains by plain graph search, per snapshot."""
    by_snap = defaultdict(set)
    for c, ts, w, h in edges:
        by_snap[(c, ts)].add((w, h))
    out = set()
    for (c, ts), es in by_snap.items():
        adj, out_n = defaultdict(set), defaultdict(set)
        for w, h in es:
            adj[w].add(h)
            adj[h].add(w)
            out_n[w].add(h)
        seen = set()
        for start in sorted(adj):
            if start in seen:
                continue
            comp, stack = set(), [start]
            while stack:
                v = stack.pop()
                if v not in comp:
                    comp.add(v)
                    stack.extend(adj[v] - comp)
            seen |= comp
            roots = {v for v in comp if not out_n[v]}

            def resolved(v, trail):
                return v not in trail and all(resolved(h, trail | {v}) for h in out_n[v])

            def longest(v, trail):  # transactions behind v on a way that visits none twice
                return max((1 + longest(w, trail | {w}) for w in comp - trail if v in out_n[w]), default=0)

            cyc = not all(resolved(v, frozenset()) for v in comp)
            md = max((longest(r, {r}) for r in roots), default=None)
            n_edges = sum(1 for w, h in es if w in comp)
            out.add((c, ts, min(comp), len(comp), n_edges, len(roots), cyc, md))
    return out


def test_components_match_brute_force(spark, data_root):
    waits = FleetTables(spark, os.path.join(data_root, "sf0.01")).lock_waits
    edges = [tuple(r) for r in locks.wait_edges(waits).collect()]
    want = brute_force(edges)
    assert {tuple(r) for r in locks.lock_wait_components(waits).collect()} == want
    # larger snapshots by joins, the others in one piece
    sizes = sorted(len([e for e in edges if e[:2] == s]) for s in {e[:2] for e in edges})
    assert {tuple(r) for r in locks.lock_wait_components(waits, sizes[-3]).collect()} == want


def test_small_graph(spark):
    t = dt.datetime(2024, 3, 14, 10, 0)
    # made-up edges: a chain 4->3->2->1 with fan-in 5->2, a two-way cycle 8<->9 fed by 7, and an unknown holder
    pairs = [(2, 1), (3, 2), (4, 3), (5, 2), (8, 9), (9, 8), (7, 8), (6, None)]
    waits = spark.createDataFrame([("c", t, w, h, "k") for w, h in pairs], "cluster string, snapshot_ts timestamp, trx_id bigint, current_holding_trx_id bigint, key string")
    got = {(r.component_id, r.trx_count, r.edge_count, r.root_count, r.has_cycle, r.max_depth) for r in locks.lock_wait_components(waits).collect()}
    assert got == {(1, 5, 4, 1, False, 3), (7, 3, 3, 0, True, None)}


def test_chains_through_a_cycle(spark):
    t = dt.datetime(2024, 3, 14, 10, 0)
    # made-up edges: 2 and 3 wait for each other, 3 also for root 1; 4 and 5 queue behind 2
    pairs = [(2, 3), (3, 2), (3, 1), (4, 2), (5, 4)]
    waits = spark.createDataFrame([("c", t, w, h, "k") for w, h in pairs], "cluster string, snapshot_ts timestamp, trx_id bigint, current_holding_trx_id bigint, key string")
    r = locks.lock_wait_components(waits).first()
    assert (r.component_id, r.has_cycle, r.max_depth) == (1, True, 4)


def test_densely_linked_cycle(spark):
    t = dt.datetime(2024, 3, 14, 10, 0)
    # made-up edges: 2 to 13 all wait for each other, which makes over a thousand million ways, and 2 also for root 1
    pairs = [(w, h) for w in range(2, 14) for h in range(2, 14) if w != h] + [(2, 1)]
    waits = spark.createDataFrame([("c", t, w, h, "k") for w, h in pairs], "cluster string, snapshot_ts timestamp, trx_id bigint, current_holding_trx_id bigint, key string")
    r = locks.lock_wait_components(waits).first()
    assert (r.trx_count, r.has_cycle, r.max_depth) == (13, True, 12)


def test_random_graphs_match_brute_force():
    rng = random.Random(5)
    for n in range(300):
        size = rng.randint(2, 8)
        edges = {(rng.randint(1, size), rng.randint(1, size)) for _ in range(rng.randint(1, 11))}
        want = {c[2:] for c in brute_force([("c", 0, w, h) for w, h in edges])}
        assert set(wait_components(edges)) == want, edges


def test_only_cycles_are_searched_way_by_way():
    # made-up edges: a ladder of 30 layers, where each transaction waits for both of the next layer, behind a cycle of two before a root
    ladder = [(10 * i + a, 10 * i + 10 + b) for i in range(1, 30) for a in (1, 2) for b in (1, 2)]
    edges = [*ladder, (301, 401), (302, 401), (401, 402), (402, 401), (402, 500)]
    assert wait_components(edges) == [(11, 63, len(edges), 1, True, 32)]
    # a chain of 5,000 waiters, and a ring of 300 with one way out
    assert wait_components([(i, i + 1) for i in range(5000)]) == [(0, 5001, 5000, 1, False, 5000)]
    ring = [(i, (i + 1) % 300) for i in range(300)] + [(7, 1000)]
    assert wait_components(ring) == [(0, 301, 301, 1, True, 300)]
    # 25 transactions that all wait for each other
    assert wait_components([(w, h) for w in range(25) for h in range(25) if w != h] + [(3, 99)]) == [(0, 26, 601, 1, True, 25)]
