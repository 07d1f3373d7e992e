"""Stored results: per-cluster replacement, tolerant reads, idempotent history and ingestion."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetscope.sources import ingest, snapshots
from fleetscope.sources.schemas import METRIC_SAMPLES
from fleetscope.sources.tables import table_path

SCHEMA = "cluster string, n bigint, note string"


def test_publish_replaces_only_collected_clusters(spark, scratch):
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z")], SCHEMA)
    snapshots.publish_cluster_snapshot(first, ["a", "b", "c"], scratch, "r")
    second = spark.createDataFrame([("a", 10, None), ("c", 99, "ignored: not collected")], SCHEMA)
    snapshots.publish_cluster_snapshot(second, ["a", "b"], scratch, "r")
    got = sorted(tuple(r) for r in snapshots.read_cluster_snapshots(spark, scratch, "r").collect())
    # a replaced, b cleared by its empty result, c untouched; NULL stays NULL
    assert got == [("a", 10, None), ("c", 3, "z")]


def test_a_result_counts_once_it_is_complete(spark, scratch):
    def stored():
        return sorted(tuple(r) for r in snapshots.read_cluster_snapshots(spark, scratch, "r").collect())

    def publish(n, cluster):
        snapshots.publish_cluster_snapshot(spark.createDataFrame([(cluster, n, None)], SCHEMA), [cluster], scratch, "r")

    publish(1, "007")
    before = snapshots.read_cluster_snapshots(spark, scratch, "r")
    publish(2, "007")
    assert before.collect()[0].n == 1  # a reader that had begun keeps what it saw
    os.remove(os.path.join(scratch, "r", "results=1-1", "_SUCCESS"))  # as if the writer had stopped midway
    assert stored() == [("007", 1, None)]
    for n in range(3, 16):  # the stopped result is written over, and ten results are merged
        publish(n, "007" if n % 2 else "b")
    assert stored() == [("007", 15, None), ("b", 14, None)]


def test_missing_table_reads_empty(spark, scratch):
    df = snapshots.read_cluster_snapshots(spark, scratch, "absent")
    assert df.count() == 0 and df.columns == ["cluster"]


def test_size_history_is_idempotent_per_as_of(spark, scratch):
    tables = spark.createDataFrame(
        [("c1", "s", "t", 1536 * 1024 * 1024, 0), ("c1", "s", "u", None, 512)],
        "cluster string, table_schema string, table_name string, data_length bigint, index_length bigint",
    )
    for as_of in ("2024-03-14 00:00:00", "2024-03-15 00:00:00", "2024-03-15 00:00:00"):
        snapshots.append_size_history(tables, as_of, scratch)
    h = snapshots.read_size_history(spark, scratch)
    assert h.count() == 4
    texts = {r.total_text for r in h.collect()}
    assert texts == {"1.50 GB", "512.00 B"}


def test_ingest_slow_log_quarantines_and_deduplicates(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "odd"), "slow_log")
    out = ingest.ingest_slow_log(spark, src, scratch)
    raw = spark.read.parquet(src)
    good = raw.filter(
        F.col("cluster").isNotNull() & F.col("time").isNotNull() & F.col("digest").rlike(ingest.DIGEST_RE)
        & ~F.isnan("query_time") & (F.col("query_time") >= 0)
    )
    n = out.count()
    assert n == good.dropDuplicates().count()
    assert out.filter(F.col("day") != F.to_date("time")).count() == 0
    rerun = ingest.ingest_slow_log(spark, src, scratch)
    assert rerun.count() == n
    q = ingest.read_quarantine(spark, scratch, "slow_log")
    assert q.count() == raw.count() - good.count()


def test_ingest_metric_samples_drops_null_values(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "odd"), "metric_samples")
    out = ingest.ingest_metric_samples(spark, src, scratch)
    assert out.columns == ["metric", "day", "time", "cluster", "instance", "value", "device", "mountpoint", "fstype", "mode", "type", "quantile"]
    raw = spark.read.parquet(src)
    assert out.filter(F.col("value").isNull()).count() == 0
    assert out.count() == raw.filter(F.col("value").isNotNull() & ~F.isnan("value")).dropDuplicates().count()
    assert isinstance(out.first().day, dt.date)


def test_only_new_files_are_loaded(spark, scratch):
    # made-up samples; the metric's name is a number, which must stay text
    def add(name, *values):
        rows = [("007", dt.datetime(2024, 3, 1, 5, 0, 0, v), float(v)) for v in values]
        df = spark.createDataFrame(rows, "metric string, time timestamp, value double").withColumn("cluster", F.lit("c"))
        df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in METRIC_SAMPLES]).coalesce(1).write.parquet(
            os.path.join(scratch, "in", name)
        )

    def load():
        return sorted((r.metric, r.value) for r in ingest.ingest_metric_samples(spark, os.path.join(scratch, "in", "*"), os.path.join(scratch, "out")).collect())

    add("a", 1, 2, 2)
    assert load() == [("007", 1.0), ("007", 2.0)]
    add("b", 2, 3)
    assert load() == load() == [("007", 1.0), ("007", 2.0), ("007", 3.0)]
    stored = spark.read.parquet(os.path.join(scratch, "out", "metric_samples"))
    assert {(r.load, r.value) for r in stored.collect()} == {(0, 1.0), (0, 2.0), (1, 3.0)}
