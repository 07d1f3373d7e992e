"""Inputs of the storage analyses, read from one listing with a ``kind`` of row per thing listed.

The listing has regions of tables (``table_region``), replicas of regions
(``peer``), files of regions (``region_file``), files with their size
(``node_file``), totals per column family (``cf_total``) and stores
(``store``).  Filters on ``kind`` reach the scan.  Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import broadcast_if_small, join_on
from fleetscope.sources.documents import LEARNER_ROLE


def stores(listing: DataFrame) -> DataFrame:
    """``cluster, store_id, address``; a store listed twice keeps its smallest address."""
    return listing.filter("kind = 'store'").groupBy("cluster", "store_id").agg(F.min("address").alias("address"))


def table_regions(listing: DataFrame) -> DataFrame:
    """Data and index regions of each table with their leader's store and address (NULL if the store is not listed)."""
    r = listing.filter("kind = 'table_region'").select(
        "cluster", F.col("db_name").alias("db"), "table_name", "partition_name",
        F.when(F.col("index_name") == "", "data").otherwise("index").alias("kind"),
        F.when(F.col("index_name") != "", F.col("index_name")).alias("index_name"),
        "region_id", F.col("on_store_id").alias("leader_store_id"),
    ).distinct()
    leaders = stores(listing).select("cluster", F.col("store_id").alias("leader_store_id"), F.col("address").alias("leader_node"))
    return join_on(r, broadcast_if_small(leaders), ["cluster", "leader_store_id"], "left")


def voters(listing: DataFrame) -> DataFrame:
    """Replicas that count for a region's majority: all but columnar learners."""
    voting = F.coalesce("role", F.lit(0)) != LEARNER_ROLE
    return listing.filter("kind = 'peer'").filter(voting).select("cluster", "region_id", "peer_id", "on_store_id").distinct()


def regions_with_peers(listing: DataFrame) -> DataFrame:
    """``table_regions`` with each region's replicas as ``peers``; columnar learners are left out."""
    peers = voters(listing).groupBy("cluster", "region_id").agg(
        F.collect_set(F.struct(F.col("peer_id").alias("id"), F.col("on_store_id").alias("store_id"))).alias("peers")
    )
    return join_on(table_regions(listing), peers, ["cluster", "region_id"], "left")


def region_ssts(listing: DataFrame) -> DataFrame:
    """Files that each region's leader reports; ``write_only`` where it names no column family."""
    return listing.filter("kind = 'region_file'").select(
        "cluster", "region_id", "node", F.col("file_name").alias("sst_name"), (F.col("cf") == "").alias("write_only")
    ).distinct()


def sst_files(listing: DataFrame) -> DataFrame:
    """Size of each file that exists on a node."""
    return listing.filter("kind = 'node_file'").select("cluster", "node", F.col("file_name").alias("sst_name"), "size")


def cf_totals(listing: DataFrame) -> DataFrame:
    """Bytes and files of the ``default`` and ``write`` column families per cluster, over its nodes."""
    t = listing.filter("kind = 'cf_total'").groupBy("cluster", "node", "cf").agg(F.max("size").alias("size"), F.max("file_count").alias("file_count"))

    def total(cf: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("cf") == cf, F.col(column))), F.lit(0)).cast("bigint")

    return t.groupBy("cluster").agg(
        total("default", "size").alias("default_bytes"), total("write", "size").alias("write_bytes"),
        total("default", "file_count").alias("default_files"), total("write", "file_count").alias("write_files"),
    )
