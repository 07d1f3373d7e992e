"""Results of the whole replica audit and of chart series, by hand."""

from __future__ import annotations

import datetime as dt
import os

from fleetscope.operators.reports import metric_series
from fleetscope.plans import audit, jobs
from fleetscope.sources.schemas import TABLES
from fleetscope.sources.snapshots import read_partitions

T0 = dt.datetime(2024, 3, 14, 10)


def test_series_are_sorted_and_keep_nulls(spark):
    rows = [("c", "h1", "sda", T0 + dt.timedelta(minutes=m), iops, 0.5, cpu) for m, iops, cpu in ((2, 3.0, 0.25), (0, 1.0, None), (1, None, 0.5))]
    rows.append(("c", "h2", "sda", T0, 9.0, 0.0, 1.0))
    df = spark.createDataFrame(rows, "cluster string, host_ip string, device string, minute timestamp, iops double, io_util double, cpu_busy double")
    got = {(r.metric, r.series): [(p.time.minute, p.value) for p in r.points] for r in metric_series(df.repartition(3), "disk_io").collect()}
    assert got[("iops", "h1|sda")] == [(0, 1.0), (1, None), (2, 3.0)]
    assert got[("cpu_busy", "h1|sda")] == [(0, None), (1, 50.0), (2, 25.0)]
    assert got[("iops", "h2|sda")] == [(0, 9.0)] and len(got) == 6


def test_a_new_audit_replaces_a_pairs_findings(spark, scratch):
    # made-up catalogs: the first pair misses a table on its replica, which later arrives
    def table(pair, side, name, **more):
        row = {"cluster": f"p{pair}-{side}", "pair_id": pair, "side": side, "table_schema": "shop", "table_name": name, "table_type": "BASE TABLE"} | more
        return tuple(row.get(f.name) for f in TABLES["table_catalog"])

    def index(pair, side, name):
        row = {"cluster": f"p{pair}-{side}", "pair_id": pair, "side": side, "table_schema": "shop", "table_name": name, "key_name": "PRIMARY", "seq_in_index": 1, "column_name": "id", "non_unique": False, "nullable": False}
        return tuple(row.get(f.name) for f in TABLES["index_catalog"])

    def findings(tables):
        objects, settings = (spark.createDataFrame([], TABLES[n]) for n in ("object_defs", "cluster_settings"))
        keys = [index(*t) for t in tables if t[2] != "bare"]
        frames = spark.createDataFrame([table(*t) for t in tables], TABLES["table_catalog"]), spark.createDataFrame(keys, TABLES["index_catalog"])
        found = audit.object_findings(*frames, objects, settings)
        audit.publish_findings(found, frames[0], scratch)
        return {tuple(r) for r in read_partitions(spark, scratch, "object_findings", "pair_id", column_type="bigint").select("pair_id", "kind", "object", "status").collect()}

    first = [(1, "source", "a"), (1, "source", "b"), (1, "target", "a"), (2, "source", "bare"), (2, "target", "bare")]
    keyless = {(2, "nokey", "shop.bare", "nokey_source"), (2, "nokey", "shop.bare", "nokey_target")}
    missing = {(1, "table", "shop.b", "source_only"), (1, "index", "shop.b.PRIMARY", "source_only"), (1, "constraint", "shop.b.PRIMARY", "source_only")}
    assert findings(first) == keyless | missing
    assert findings([(1, side, name) for side in ("source", "target") for name in "ab"]) == keyless  # the other pair keeps its findings


def test_audit_counts_as_the_parts_do(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    counts = {r.kind: r["count"] for r in jobs.object_diff_check(spark, root).groupBy("kind").count().collect()}
    for kind in ("table", "index", "sequence", "constraint", "user", "variable", "binding"):
        assert counts.get(kind, 0) == getattr(jobs, f"{kind}_diff")(spark, root).count()
    assert counts["nokey"] == jobs.tables_without_key(spark, root).count()
