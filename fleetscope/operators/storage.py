"""Storage accounting of tables over regions, replicas and storage files.

Inputs (declared below) come from the storage layer's region listings:
a table's data and index key ranges (regions) with their leader and peers,
the storage files each region's leader reports, the files' sizes where known,
and per-cluster column-family totals.  Regions can share files and a table's
data and index can share regions, so every count is over distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.functions import broadcast_if_small, join_on
from fleetscope.functions.columns import BROADCAST_MAX_ROWS

REGIONS = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("cluster", "string"), ("db", "string"), ("table_name", "string"), ("partition_name", "string"),
        ("kind", "string"), ("index_name", "string"), ("region_id", "long"), ("leader_store_id", "long"),
        ("leader_node", "string"),
        ("peers", {"type": "array", "containsNull": True, "elementType": {"type": "struct", "fields": [
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "store_id", "type": "long", "nullable": True, "metadata": {}}]}}),
    ]
]})
STORES = "cluster string, store_id bigint, address string"
REGION_SSTS = "cluster string, region_id bigint, node string, sst_name string, write_only boolean"
SST_FILES = "cluster string, node string, sst_name string, size bigint"
CF_TOTALS = "cluster string, default_bytes bigint, write_bytes bigint, default_files bigint, write_files bigint"
COMPACTION_RESULTS = "cluster string, db string, table_name string, region_id bigint, address string, family string, exit_code int"

TKEY = ["cluster", "db", "table_name"]
FAMILIES = ["default", "write"]


def table_region_stats(regions: DataFrame) -> DataFrame:
    """Distinct data, index and total regions per table; partitioned if it has more than one partition.

    ``index_count`` is the number of (partition, index) entries over the
    number of partitions, rounded down; 0 for a table with no partition.
    """
    g = regions.groupBy(*TKEY).agg(
        F.count_distinct(F.when(F.col("kind") == "data", F.col("region_id"))).alias("data_regions"),
        F.count_distinct(F.when(F.col("kind") == "index", F.col("region_id"))).alias("index_regions"),
        F.count_distinct("region_id").alias("total_regions"),
        F.count_distinct("partition_name").alias("_parts"),
        F.count_distinct(F.when(F.col("kind") == "index", F.struct("partition_name", "index_name"))).alias("_idx"),
    )
    return g.select(
        *TKEY, "data_regions", "index_regions", "total_regions", (F.col("_parts") > 1).alias("partitioned"),
        F.when(F.col("_parts") > 0, F.floor(F.col("_idx") / F.col("_parts"))).otherwise(0).cast("bigint").alias("index_count"),
    )


def table_sst_usage(regions: DataFrame, region_ssts: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct storage files on each table's region leaders, per scope (data, index, all), with size or NULL.

    A file shared by several regions counts once per table and scope; a file
    shared by two tables counts in full for each.  The region-to-file join
    keys on ``(cluster, region_id)``; duplicates are removed before sizes are
    attached.
    """
    r = regions.select(*TKEY, "kind", "region_id", F.col("leader_node").alias("node"))
    r = r.withColumn("scope", F.explode(F.array(F.col("kind"), F.lit("all")))).drop("kind").distinct()
    used = join_on(r, region_ssts.select("cluster", "region_id", "node", "sst_name", "write_only"), ["cluster", "region_id", "node"])
    used = used.groupBy(*TKEY, "scope", "node", "sst_name").agg(F.bool_or("write_only").alias("write_only"))
    sizes = files.groupBy("cluster", "node", "sst_name").agg(F.max("size").alias("size"))
    return join_on(used, sizes, ["cluster", "node", "sst_name"], "left").select(*TKEY, "scope", "node", "sst_name", "size", "write_only")


def table_sizes(usage: DataFrame, cf_totals: DataFrame) -> DataFrame:
    """Estimated bytes per table and scope from partly sized file sets.

    Known bytes are scaled by files / sized files (0 when no file has a size).
    Where the files report only the ``write`` column family, the estimate is
    scaled by (default + write) / write, by bytes when both totals are
    non-zero, else by file counts when both are.  Truncated to an integer.
    """
    g = usage.groupBy(*TKEY, "scope").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("size").alias("sized_files"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("known_bytes"),
        F.bool_or("write_only").alias("write_only"),
    )
    g = join_on(g, broadcast_if_small(cf_totals), ["cluster"], "left")
    base = F.when(F.col("sized_files") > 0, F.col("known_bytes").cast("double") * F.col("files") / F.col("sized_files")).otherwise(0.0)
    by_bytes = (F.col("default_bytes") != 0) & (F.col("write_bytes") != 0)
    by_files = (F.col("default_files") != 0) & (F.col("write_files") != 0)
    factor = (
        F.when(~F.coalesce("write_only", F.lit(False)), F.lit(1.0))
        .when(by_bytes, (F.col("default_bytes") + F.col("write_bytes")).cast("double") / F.col("write_bytes"))
        .when(by_files, (F.col("default_files") + F.col("write_files")).cast("double") / F.col("write_files"))
        .otherwise(F.lit(1.0))
    )
    return g.select(
        *TKEY, "scope", "files", "sized_files", F.col("known_bytes").cast("bigint").alias("known_bytes"),
        F.coalesce("write_only", F.lit(False)).alias("write_only"),
        F.floor(base * factor).cast("bigint").alias("estimated_bytes"),
    )


def compaction_plan(regions: DataFrame, stores: DataFrame, tables: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One compaction task per distinct region, peer and column family of the chosen tables.

    ``tables`` lists ``(db, table_name)``; empty means every table.  Peers on
    stores missing from the store list are kept and flagged ``skipped``.
    Nothing is executed; ``command`` is the task's text.
    """
    r = regions
    if tables:
        wanted = r.sparkSession.createDataFrame(list(tables), "db string, table_name string")
        wanted = F.broadcast(wanted) if len(tables) <= BROADCAST_MAX_ROWS else wanted
        r = join_on(r, wanted, ["db", "table_name"], "left_semi")
    peers = r.select(*TKEY, "region_id", F.explode("peers").alias("p")).select(
        *TKEY, "region_id", F.col("p.id").alias("peer_id"), F.col("p.store_id").alias("store_id")
    ).distinct()
    j = join_on(peers, stores.select("cluster", "store_id", "address"), ["cluster", "store_id"], "left")
    j = j.withColumn("family", F.explode(F.array(*[F.lit(f) for f in FAMILIES])))
    return j.select(
        *TKEY, "region_id", "peer_id", "store_id", "address", "family",
        F.col("address").isNull().alias("skipped"),
        F.when(F.col("address").isNotNull(), F.format_string(
            "compact --host %s --region %d --db kv --column-family %s", F.col("address"), F.col("region_id"), F.col("family")
        )).alias("command"),
    )


def compaction_summary(results: DataFrame) -> DataFrame:
    """Compaction attempts and failures (non-zero exit) per table."""
    return results.groupBy(*TKEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("exit_code") != 0).alias("failures")
    )
