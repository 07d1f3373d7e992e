"""Replica placement checks over the server inventory and the placement settings.

Hosts are physical hosts (several VMs can share one).  Only roles present in
a cluster are checked.  Every rule is a per-cluster aggregation; the policy is
one row per cluster joined to the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import broadcast_if_small, join_on
from fleetscope.operators.catalog import settings

# Minimum distinct hosts per role; storage nodes use the replica count instead.
SPREAD_LIMITS = {"tidb": 2, "pd": 3}
DEFAULT_MAX_REPLICAS = 3


def placement_policy(cluster_settings: DataFrame) -> DataFrame:
    """Per cluster: ``max_replicas``, ``location_labels`` (trimmed, empties dropped) and ``isolation_level``."""
    st = settings(cluster_settings).filter(F.col("component") == "pd")
    g = st.groupBy("cluster").agg(
        F.min(F.when(F.col("name") == "replication.max-replicas", F.expr("try_cast(trim(value) AS BIGINT)"))).alias("max_replicas"),
        F.min(F.when(F.col("name") == "replication.location-labels", F.col("value"))).alias("_labels"),
        F.min(F.when(F.col("name") == "replication.isolation-level", F.trim(F.col("value")))).alias("isolation_level"),
    )
    labels = F.filter(F.transform(F.split(F.coalesce("_labels", F.lit("")), ","), lambda x: F.trim(x)), lambda x: x != "")
    return g.select("cluster", "max_replicas", labels.alias("location_labels"), "isolation_level")


def _with_policy(nodes: DataFrame, cluster_settings: DataFrame) -> DataFrame:
    clusters = nodes.select("cluster").distinct()
    pol = join_on(clusters, placement_policy(cluster_settings), ["cluster"], "left")
    return pol.select(
        "cluster",
        F.coalesce("max_replicas", F.lit(DEFAULT_MAX_REPLICAS)).alias("max_replicas"),
        F.coalesce("location_labels", F.array().cast("array<string>")).alias("location_labels"),
        "isolation_level",
    )


def placement_spread(nodes: DataFrame, cluster_settings: DataFrame) -> DataFrame:
    """Roles whose processes sit on too few distinct physical hosts."""
    g = nodes.filter(F.col("role").isin("tidb", "pd", "tikv")).groupBy("cluster", "role").agg(
        F.count_distinct("physical_host").alias("observed")
    )
    g = join_on(g, _with_policy(nodes, cluster_settings), ["cluster"], "left")
    limit = F.when(F.col("role") == "tidb", SPREAD_LIMITS["tidb"]).when(F.col("role") == "pd", SPREAD_LIMITS["pd"]).otherwise(F.col("max_replicas"))
    g = g.withColumn("limit", limit.cast("bigint"))
    return g.filter(F.col("observed") < F.col("limit")).select("cluster", "role", "observed", "limit")


def placement_balance(nodes: DataFrame) -> DataFrame:
    """Physical hosts carrying more processes of a role than an even spread allows."""
    n = nodes.filter(F.col("role").isin("tidb", "tikv", "pd") & F.col("physical_host").isNotNull())
    per_host = n.groupBy("cluster", "role", "physical_host").agg(F.count(F.lit(1)).alias("observed"))
    per_role = per_host.groupBy("cluster", "role").agg(
        F.sum("observed").alias("_procs"), F.count(F.lit(1)).alias("_hosts")
    )
    limit = F.when(F.col("role") == "pd", F.lit(1)).otherwise(F.floor(F.col("_procs") / F.col("_hosts")) + 1)
    j = join_on(per_host, per_role.withColumn("limit", limit.cast("bigint")), ["cluster", "role"])
    return j.filter(F.col("observed") > F.col("limit")).select("cluster", "role", "physical_host", "observed", "limit")


def placement_isolation(nodes: DataFrame, cluster_settings: DataFrame) -> DataFrame:
    """Storage nodes whose labels fail to isolate replicas by host or location.

    Rules, checked in order per cluster with a non-empty isolation level:
    ``unlabelled_shared_host`` (a node without the level label shares its host
    with another storage node), ``level_not_location_label`` (the level is not
    a location label) and ``host_label_conflict`` (nodes on one host disagree on
    the label values from the first label down to the level).
    """
    kv = nodes.filter(F.col("role") == "tikv").select("cluster", "instance", "physical_host", "labels")
    pol = _with_policy(nodes, cluster_settings).filter(F.col("isolation_level").isNotNull() & (F.col("isolation_level") != ""))
    j = join_on(kv, pol, ["cluster"])
    j = j.withColumn("_has_level", F.map_contains_key("labels", F.col("isolation_level")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("cluster", "physical_host"))
    j = j.withColumn("_shared", F.when(F.col("physical_host").isNotNull(), shared > 1).otherwise(F.lit(False)))
    flags = j.groupBy("cluster").agg(F.bool_or(~F.col("_has_level")).alias("_lacking"))
    j = join_on(j, flags, ["cluster"])
    r1 = j.filter(F.col("_lacking") & ~F.col("_has_level") & F.col("_shared")).select(
        "cluster", F.lit("unlabelled_shared_host").alias("rule"), "physical_host", "instance"
    )
    in_labels = F.array_contains("location_labels", F.col("isolation_level"))
    r2 = (
        j.filter(~F.col("_lacking") & ~in_labels)
        .select("cluster").distinct()
        .select("cluster", F.lit("level_not_location_label").alias("rule"),
                F.lit(None).cast("string").alias("physical_host"), F.lit(None).cast("string").alias("instance"))
    )
    depth = F.array_position("location_labels", F.col("isolation_level"))
    path = F.transform(F.slice("location_labels", 1, depth.cast("int")), lambda l: F.col("labels")[l])
    r3 = (
        j.filter(~F.col("_lacking") & in_labels & F.col("physical_host").isNotNull())
        .withColumn("_path", path)
        .groupBy("cluster", "physical_host")
        .agg(F.count_distinct(F.to_json("_path")).alias("_variants"))
        .filter(F.col("_variants") > 1)
        .select("cluster", F.lit("host_label_conflict").alias("rule"), "physical_host", F.lit(None).cast("string").alias("instance"))
    )
    return r1.unionByName(r2).unionByName(r3)


def label_coverage(nodes: DataFrame, cluster_settings: DataFrame) -> DataFrame:
    """One row per storage node and required location label missing from its label map."""
    kv = nodes.filter(F.col("role") == "tikv").select("cluster", "instance", "labels")
    j = join_on(kv, _with_policy(nodes, cluster_settings), ["cluster"])
    return j.select(
        "cluster", "instance",
        F.explode(F.array_except(F.array_distinct("location_labels"), F.map_keys("labels"))).alias("missing_label"),
    )


def placement_violations(nodes: DataFrame, cluster_settings: DataFrame) -> DataFrame:
    """Every placement finding of the fleet as ``(cluster, role, rule, host, observed, limit)``."""
    nul_s = F.lit(None).cast("string")
    nul_l = F.lit(None).cast("bigint")
    spread = placement_spread(nodes, cluster_settings).select("cluster", "role", F.lit("spread").alias("rule"), nul_s.alias("host"), "observed", "limit")
    bal = placement_balance(nodes).select("cluster", "role", F.lit("balance").alias("rule"), F.col("physical_host").alias("host"), "observed", "limit")
    iso = placement_isolation(nodes, cluster_settings).select("cluster", F.lit("tikv").alias("role"), "rule", F.col("physical_host").alias("host"), nul_l.alias("observed"), nul_l.alias("limit"))
    lab = label_coverage(nodes, cluster_settings).select(
        "cluster", F.lit("tikv").alias("role"), F.concat(F.lit("label:"), F.col("missing_label")).alias("rule"),
        F.col("instance").alias("host"), nul_l.alias("observed"), nul_l.alias("limit"),
    )
    return spread.unionByName(bal).unionByName(iso).unionByName(lab)


def host_loss_impact(nodes: DataFrame, voters: DataFrame, stores: DataFrame, table_regions: DataFrame) -> DataFrame:
    """What each cluster loses if one of its physical hosts fails: SQL servers, its coordinators' majority, regions and tables.

    ``voters`` are the replicas that count for a majority (``cluster, region_id,
    peer_id, on_store_id``), ``stores`` have the address of each store, which is a
    node's instance.  A region, or the coordinators, are lost if at most half
    survive.  Replicas on unknown stores or nodes, and nodes without a known
    physical host, survive every failure.
    """
    n = nodes.select("cluster", "instance", "role", "physical_host").distinct()
    role = {r: F.count_if(F.col("role") == r) for r in ("tidb", "pd")}
    on_host = n.filter(F.col("physical_host").isNotNull()).groupBy("cluster", "physical_host").agg(role["tidb"].alias("_sql"), role["pd"].alias("_pd"))
    in_all = n.groupBy("cluster").agg(role["tidb"].alias("_all_sql"), role["pd"].alias("_all_pd"))

    # one row per store: small beside the replicas
    homes = join_on(stores.withColumnRenamed("address", "instance"), n.filter(F.col("physical_host").isNotNull()), ["cluster", "instance"])
    homes = broadcast_if_small(homes.select("cluster", F.col("store_id").alias("on_store_id"), "physical_host").distinct())
    voters = join_on(voters.distinct(), homes, ["cluster", "on_store_id"], "left")
    per_host = voters.groupBy("cluster", "region_id", "physical_host").agg(F.count(F.lit(1)).alias("_n"))
    held = per_host.groupBy("cluster", "region_id").agg(F.sum("_n").alias("_voters"), F.collect_list(F.struct("physical_host", "_n")).alias("_hosts"))
    lost = held.select("cluster", "region_id", "_voters", F.inline("_hosts")).filter(
        F.col("physical_host").isNotNull() & ((F.col("_voters") - F.col("_n")) * 2 <= F.col("_voters"))
    )
    regions = lost.groupBy("cluster", "physical_host").agg(F.count(F.lit(1)).alias("_regions"))
    named = table_regions.select("cluster", "region_id", F.concat_ws(".", "db", "table_name").alias("_table")).distinct()
    tables = join_on(lost, named, ["cluster", "region_id"]).groupBy("cluster", "physical_host").agg(F.array_sort(F.collect_set("_table")).alias("_tables"))

    out = join_on(on_host, in_all, ["cluster"])
    for part in (regions, tables):
        out = join_on(out, part, ["cluster", "physical_host"], "left")
    left_pd = F.col("_all_pd") - F.col("_pd")
    return out.select(
        "cluster", "physical_host", (F.col("_all_sql") - F.col("_sql")).alias("sql_servers_left"),
        ((F.col("_pd") > 0) & (left_pd * 2 <= F.col("_all_pd"))).alias("coordinators_lost"),
        F.coalesce("_regions", F.lit(0)).cast("bigint").alias("regions_lost"), F.coalesce("_tables", F.array().cast("array<string>")).alias("tables_lost"),
    )
