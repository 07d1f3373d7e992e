"""Storage analyses over the storage listing, recomputed in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from fleetscope.plans import jobs


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def listed(root):
    """Distinct rows of the listing by kind."""
    rows = duckdb.connect().execute(f"SELECT DISTINCT * FROM '{root}/storage_listing.parquet'")
    names = [d[0] for d in rows.description]
    by_kind = defaultdict(list)
    for r in rows.fetchall():
        row = dict(zip(names, r, strict=True))
        by_kind[row["kind"]].append(row)
    return by_kind


def _table(r):
    return r["cluster"], r["db_name"], r["table_name"]


def test_table_sizes(spark, root, listed):
    address = {(r["cluster"], r["store_id"]): r["address"] for r in listed["store"]}
    size = {(r["cluster"], r["node"], r["file_name"]): r["size"] for r in listed["node_file"]}
    files, totals = defaultdict(set), Counter()
    for r in listed["region_file"]:
        files[r["cluster"], r["region_id"], r["node"]].add((r["file_name"], r["cf"] == ""))
    for r in listed["cf_total"]:
        totals[r["cluster"], r["cf"], "bytes"] += r["size"]
        totals[r["cluster"], r["cf"], "files"] += r["file_count"]
    used = defaultdict(set)
    for r in listed["table_region"]:
        node = address.get((r["cluster"], r["on_store_id"]))
        for scope in ("index" if r["index_name"] else "data", "all"):
            used[(*_table(r), scope)] |= {(node, *f) for f in files[r["cluster"], r["region_id"], node]}
    want = {}
    for key, found in used.items():
        if not found:
            continue
        names = {(node, name) for node, name, _ in found}
        known = [size[key[0], *f] for f in names if (key[0], *f) in size]
        estimate = sum(known) * len(names) / len(known) if known else 0.0
        if any(write_only for _, _, write_only in found):
            for unit in ("bytes", "files"):
                default, write = totals[key[0], "default", unit], totals[key[0], "write", unit]
                if default and write:
                    estimate *= (default + write) / write
                    break
        want[key] = math.floor(estimate)
    got = {(r.cluster, r.db, r.table_name, r.scope): r.estimated_bytes for r in jobs.table_sizes(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1 for k in want)


def test_region_stats(spark, root, listed):
    data, index, parts = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in listed["table_region"]:
        (index if r["index_name"] else data)[_table(r)].add(r["region_id"])
        parts[_table(r)].add(r["partition_name"])
    got = {(r.cluster, r.db, r.table_name): (r.data_regions, r.index_regions, r.total_regions, r.partitioned) for r in jobs.table_region_stats(spark, root).collect()}
    assert got == {k: (len(data[k]), len(index[k]), len(data[k] | index[k]), len(parts[k]) > 1) for k in parts}


def test_compaction_plan_and_summary(spark, root, listed):
    stores = {(r["cluster"], r["store_id"]) for r in listed["store"]}
    peers = defaultdict(set)
    for r in listed["peer"]:
        if r["role"] != 1:
            peers[r["cluster"], r["region_id"]].add((r["peer_id"], r["on_store_id"]))
    want = {
        (*_table(r), r["region_id"], peer, family, (r["cluster"], store) not in stores)
        for r in listed["table_region"] for peer, store in peers[r["cluster"], r["region_id"]] for family in ("default", "write")
    }
    got = [(r.cluster, r.db, r.table_name, r.region_id, r.peer_id, r.family, r.skipped) for r in jobs.compaction_plan(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[-1] for r in want)
    sql = f"""SELECT cluster, db_name, table_name, count(*), count(*) FILTER (WHERE exit_code <> 0)
      FROM (SELECT DISTINCT * FROM '{root}/ops_records.parquet' WHERE kind = 'compaction') GROUP BY ALL"""
    assert {tuple(r) for r in jobs.compaction_summary(spark, root).collect()} == set(duckdb.connect().execute(sql).fetchall())


def test_statistics_are_archived_by_day(spark, root):
    got = {(r.cluster, r.table_schema, r.table_name, r.day): r.stats for r in jobs.archive_statistics(spark, root).collect()}
    sql = f"""SELECT cluster, db_name, table_name, time::DATE, arg_max(stats, (time, stats)) FROM '{root}/ops_records.parquet'
      WHERE kind = 'statistics' AND stats IS NOT NULL
        AND lower(db_name) NOT IN ('mysql', 'information_schema', 'performance_schema', 'metrics_schema', 'test') GROUP BY ALL"""
    assert got == {tuple(r[:4]): r[4] for r in duckdb.connect().execute(sql).fetchall()}
