"""Replication health from status documents; all documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
from fleetscope.plans import jobs

SCHEMA = "doc_id long, cluster string, kind string, source string, collected_at timestamp, body string"


def member(state, ts):
    return {"host": "10.0.0.1:8250", "state": state, "maxCommitTS": ts}


def test_collected_documents_are_parsed_or_named(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    items = jobs.raw_document_ingest(spark, root).collect()
    docs = [r for r in spark.read.parquet(f"{root}/raw_docs.parquet").collect()]
    regions, damaged = set(), set()
    for d in docs:
        if d.kind not in ("stores", "regions"):
            continue
        try:
            tables = json.loads(d.body)
        except ValueError:
            damaged.add((d.cluster, d.source))
            continue
        if d.kind == "regions":
            for t in tables if isinstance(tables, list) else [tables]:
                listed = [*t["record_regions"], *(r for i in t["indices"] for r in i["regions"])]
                regions |= {(d.cluster, *d.source.split("/")[2:4], r["region_id"]) for r in listed}
    parsed = [(r.kind, r.cluster, json.loads(r.item)) for r in items]
    assert {(c, i["path"]) for kind, c, i in parsed if kind == "unreadable"} == damaged != set()
    assert {(c, i["db"], i["table_name"], i["region_id"]) for kind, c, i in parsed if kind == "regions"} == regions
    nodes = sum(int(line.split()[-1]) for d in docs if d.kind == "topology" for line in d.body.splitlines() if line.startswith("Total nodes:"))
    assert sum(kind == "topology" for kind, _, _ in parsed) == nodes
