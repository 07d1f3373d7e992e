"""Whole replica audit: every catalog difference and keyless table of each pair in one findings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import join_on
from fleetscope.operators import catalog, diff, placement, retention
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.snapshots import publish_partitions, read_partitions
from fleetscope.sources.tables import FleetTables


def _finding(df: DataFrame, kind: str, keys) -> DataFrame:
    return df.select("pair_id", F.lit(kind).alias("kind"), F.concat_ws(".", *[F.col(k) for k in keys]).alias("object"), "status")


def object_findings(tables: DataFrame, indexes: DataFrame, objects: DataFrame, cluster_settings: DataFrame) -> DataFrame:
    """All differences (default parameters) plus each side's keyless tables, as ``(pair_id, kind, object, status)``."""
    parts = [
        _finding(diff.table_diff(tables), "table", ["table_schema", "table_name"]),
        _finding(diff.index_diff(indexes), "index", ["table_schema", "table_name", "key_name"]),
        _finding(diff.sequence_diff(objects), "sequence", ["schema_name", "object_name"]),
        _finding(diff.constraint_diff(indexes), "constraint", ["table_schema", "table_name", "key_name"]),
        _finding(diff.user_diff(objects), "user", ["user", "host"]),
        _finding(diff.variable_diff(cluster_settings, tables), "variable", ["name"]),
        _finding(diff.binding_diff(objects), "binding", ["original_sql"]),
    ]
    nokey = join_on(catalog.tables_without_key(tables, indexes), diff.cluster_pairs(tables), ["cluster"]).withColumn(
        "status", F.concat(F.lit("nokey_"), F.col("side"))
    )
    parts.append(_finding(nokey, "nokey", ["table_schema", "table_name"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def publish_findings(findings: DataFrame, pairs: DataFrame, root: str, name: str = "object_findings") -> str:
    """Store findings partitioned by pair, replacing each audited pair's previous findings."""
    return publish_partitions(findings, root, name, "pair_id", pairs.select("pair_id").distinct())


def object_diff_check(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Audit every pair under ``root``, store the findings under ``out_root`` and return them as stored."""
    use_utc(spark)
    t = FleetTables(spark, root)
    tables = t.table_catalog
    findings = object_findings(tables, t.index_catalog, t.object_defs, t.cluster_settings)
    out_root = out_root or scratch_path(spark, "object_diff_check")
    publish_findings(findings, tables, out_root)
    return read_partitions(spark, out_root, "object_findings", "pair_id", column_type="bigint").select("pair_id", "kind", "object", "status")


def failover_readiness(tables: DataFrame, indexes: DataFrame, objects: DataFrame, cluster_settings: DataFrame, nodes: DataFrame, as_of=None) -> DataFrame:
    """What stands between each replica and taking over from its source, one row per pair.

    Counts catalog and alert-rule differences and the replica's placement
    findings, and compares versions and capacity; ``lag_s`` is how far the log
    consumers of the source were behind at ``as_of`` (default: when the objects
    were last captured).  Versions and capacity are NULL if either side has no
    known node.
    """
    as_of = as_of or objects.agg(F.max("captured_at")).first()[0]

    def cluster_of(side: str):
        return F.min(F.when(F.col("side") == side, F.col("cluster"))).alias(side)

    def per(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    machines = nodes.groupBy("cluster", "host_ip").agg(F.max("cpu_cores").alias("cores"), F.max("memory_bytes").alias("memory"))
    capacity = join_on(
        machines.groupBy("cluster").agg(F.sum("cores").alias("cores"), F.sum("memory").alias("memory")),
        nodes.groupBy("cluster").agg(F.array_sort(F.collect_set("version")).alias("versions")), ["cluster"],
    )
    out = tables.groupBy("pair_id").agg(cluster_of("source"), cluster_of("target"))
    findings = object_findings(tables, indexes, objects, cluster_settings).filter("kind <> 'nokey'")
    parts = [
        (per(findings, "pair_id", "differences"), "pair_id"),
        (per(diff.alert_rule_diff(objects), "pair_id", "alert_differences"), "pair_id"),
        (per(placement.placement_violations(nodes, cluster_settings), "cluster", "placement_findings").withColumnRenamed("cluster", "target"), "target"),
        (retention.safe_gc_point(objects, as_of).select(F.col("cluster").alias("source"), "lag_s"), "source"),
        *[(capacity.select(F.col("cluster").alias(side), *[F.col(c).alias(f"_{side}_{c}") for c in ("cores", "memory", "versions")]), side) for side in ("source", "target")],
    ]
    for part, key in parts:
        out = join_on(out, part, [key], "left")

    def percent(what: str):
        return F.try_divide(100.0 * F.col(f"_target_{what}"), F.col(f"_source_{what}")).alias(f"{what}_pct")

    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("differences", "alert_differences", "placement_findings")]
    return out.select(
        "pair_id", "source", "target", *counts, "lag_s", (F.col("_source_versions") == F.col("_target_versions")).alias("same_versions"), percent("cores"), percent("memory"),
    )


STATS_EXCLUDED = ["mysql", "information_schema", "performance_schema", "metrics_schema", "test"]


def daily_statistics(records: DataFrame) -> DataFrame:
    """The last statistics captured of each table on each day, outside excluded schemas; failed captures (NULL) are skipped.

    ``records`` have ``cluster, db_name, table_name, time, stats``.
    """
    r = records.filter(~F.lower("db_name").isin(STATS_EXCLUDED) & F.col("stats").isNotNull())
    return r.groupBy("cluster", F.col("db_name").alias("table_schema"), "table_name", F.to_date("time").alias("day")).agg(
        F.max_by("stats", F.struct("time", "stats")).alias("stats")
    )


def archive_statistics(stats: DataFrame, root: str, name: str = "statistics") -> str:
    """Write statistics as gzip-compressed JSON under ``<root>/<name>/day=<day>``, replacing the days they are of."""
    path = os.path.join(root, name)
    (
        stats.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
        .partitionBy("day").json(path)
    )
    return path
