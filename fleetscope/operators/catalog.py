"""Catalog audits: settings, privileges, table sizes, index redundancy and missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import join_on, round_half_up

GIB = float(1 << 30)

# System schemas that index audits skip (compared exactly).
SYSTEM_SCHEMAS = ["mysql", "INFORMATION_SCHEMA", "PERFORMANCE_SCHEMA"]
# Schemas the missing-key audit skips (compared case-insensitively).
NOKEY_EXCLUDED = ["mysql", "information_schema", "performance_schema", "metrics_schema", "test"]

REPLICA_WRITER_PRIVILEGE = "RESTRICTED_REPLICA_WRITER_ADMIN"


def settings(cluster_settings: DataFrame) -> DataFrame:
    """One value per (cluster, component, name).

    Cluster-wide rows are taken as given; per-instance configuration takes the
    value of the smallest instance (NULL first), then the smallest value.
    """
    return (
        cluster_settings.groupBy("cluster", "component", "name")
        .agg(F.min(F.struct("instance", "value")).alias("_m"))
        .select("cluster", "component", "name", F.col("_m.value").alias("value"))
    )


def collation_audit(columns: DataFrame, expected: str = "utf8mb4_bin") -> DataFrame:
    """Columns outside the system schemas whose non-NULL collation differs from ``expected``.

    ``columns`` has ``cluster, table_schema, table_name, column_name, collation_name``.
    """
    return columns.filter(
        ~F.col("table_schema").isin(SYSTEM_SCHEMAS)
        & F.col("collation_name").isNotNull()
        & (F.col("collation_name") != expected)
    ).select("cluster", "table_schema", "table_name", "column_name", "collation_name")


def parsed_grants(col="attrs") -> F.Column:
    """The ``grants`` JSON array of a user's attributes; empty when missing or not an array."""
    c = F.col(col)["grants"]
    return F.coalesce(F.from_json(c, "array<string>"), F.array().cast("array<string>"))


def user_rows(objects: DataFrame) -> DataFrame:
    """User objects with parsed grants: ``(cluster, pair_id, side, user, host, auth, grants, captured_at)``."""
    return objects.filter(F.col("kind") == "user").select(
        "cluster", "pair_id", "side",
        F.col("attrs")["user"].alias("user"), F.col("attrs")["host"].alias("host"),
        F.col("attrs")["authentication_string"].alias("authentication_string"),
        parsed_grants().alias("grants"), "captured_at",
    )


def user_privileges(objects: DataFrame) -> DataFrame:
    """Sorted grants of each non-anonymous user and host per cluster (latest capture wins)."""
    u = user_rows(objects).filter(F.col("user").isNotNull() & (F.col("user") != ""))
    g = u.groupBy("cluster", "user", "host").agg(F.max(F.struct("captured_at", F.array_sort("grants").alias("g"))).alias("_m"))
    return g.select("cluster", "user", "host", F.col("_m.g").alias("grants"))


def large_tables(tables: DataFrame, gib: float = 10, rows: int = 5_000_000) -> DataFrame:
    """Base tables above ``gib`` of data plus index, or any object above ``rows`` rows."""
    size = (F.coalesce("data_length", F.lit(0)) + F.coalesce("index_length", F.lit(0))).cast("double") / GIB
    keep = ((F.col("table_type") == "BASE TABLE") & (size > gib)) | (F.col("table_rows") > rows)
    return tables.filter(keep).select(
        "cluster", "table_schema", "table_name", "table_type", "table_rows", round_half_up(size, 2).alias("size_gib")
    ).dropDuplicates(["cluster", "table_schema", "table_name"])


def index_columns(indexes: DataFrame, keep=("cluster",)) -> DataFrame:
    """Column list of each index in key order, outside the system schemas.

    ``keep`` names extra columns constant per cluster (``pair_id``, ``side``)
    to carry along.
    """
    keys = [*keep, "table_schema", "table_name", "key_name"]
    rows = indexes.filter(~F.col("table_schema").isin(SYSTEM_SCHEMAS))
    return index_lists(rows, keys)


def index_lists(rows: DataFrame, keys) -> DataFrame:
    g = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("seq_in_index", "column_name", "non_unique"))).alias("_c"),
        F.bool_or("nullable").alias("any_nullable"),
    )
    return g.select(
        *keys,
        F.transform("_c", lambda s: s["column_name"]).alias("columns"),
        F.col("_c")[0]["non_unique"].alias("non_unique"),
        "any_nullable",
    )


def index_covers(indexes: DataFrame) -> DataFrame:
    """Every index with the ``_cover`` (key name, leading columns) that makes it redundant; NULL without one.

    Indexes are ordered by the length of their joined column text, then name.
    Each index gives one row per prefix of itself, and those with the same set
    of columns on one table come together in that order: the row after a whole
    index is then the first later index that begins with its columns.  No join
    is needed, so nothing has to fit in memory however large the catalog is.
    """
    tkey = ["cluster", "table_schema", "table_name"]
    ic = index_columns(indexes).select(*tkey, "key_name", "columns", F.length(F.array_join("columns", ",")).alias("_len"))
    prefixes = ic.select("*", F.explode(F.sequence(F.lit(1), F.size("columns"))).alias("_n"))
    prefixes = prefixes.withColumn("_prefix", F.slice("columns", 1, F.col("_n")))
    alike = Window.partitionBy(*tkey, F.array_sort("_prefix")).orderBy("_len", "key_name")
    following = F.lead(F.struct("key_name", F.col("_prefix").alias("columns"))).over(alike)
    return prefixes.withColumn("_cover", following).filter(F.col("_n") == F.size("columns")).select(*tkey, "key_name", "columns", "_cover")


def _cover_state() -> F.Column:
    """``DUPLICATE_INDEX`` when the cover begins with exactly the index's columns, else ``SUSPECTED_DUPLICATE_INDEX``; NULL without a cover."""
    exact = F.col("_cover.columns") == F.col("columns")
    return F.when(exact, "DUPLICATE_INDEX").when(F.col("_cover").isNotNull(), "SUSPECTED_DUPLICATE_INDEX")


def redundant_indexes(indexes: DataFrame) -> DataFrame:
    """Indexes covered by a later, at least as long index of the same table; the first such index decides."""
    found = index_covers(indexes).filter(F.col("_cover").isNotNull())
    return found.select(
        "cluster", "table_schema", "table_name", "key_name", "columns", _cover_state().alias("state"), F.col("_cover.key_name").alias("covered_by")
    )


def index_health(indexes: DataFrame, max_indexes: int = 5, max_columns: int = 5) -> DataFrame:
    """Per table: index count and whether it exceeds ``max_indexes``; duplicate, suspected and wide counts."""
    tkey = ["cluster", "table_schema", "table_name"]
    found = index_covers(indexes).withColumn("_state", _cover_state())
    return found.groupBy(*tkey).agg(
        F.count(F.lit(1)).alias("index_count"),
        (F.count(F.lit(1)) > max_indexes).alias("too_many"),
        F.count_if(F.col("_state") == "DUPLICATE_INDEX").alias("duplicate_count"),
        F.count_if(F.col("_state") == "SUSPECTED_DUPLICATE_INDEX").alias("suspected_count"),
        F.count_if(F.size("columns") > max_columns).alias("wide_count"),
    )


def keyed_tables(indexes: DataFrame) -> DataFrame:
    """Tables that have a unique index made only of non-nullable columns."""
    g = indexes.groupBy("cluster", "table_schema", "table_name", "key_name").agg(
        F.bool_and(~F.col("non_unique")).alias("_u"), F.bool_and(~F.col("nullable")).alias("_nn")
    )
    return g.filter(F.col("_u") & F.col("_nn")).select("cluster", "table_schema", "table_name").distinct()


def tables_without_key(tables: DataFrame, indexes: DataFrame) -> DataFrame:
    """Base tables outside system and test schemas with no usable unique key, and their count per cluster."""
    tkey = ["cluster", "table_schema", "table_name"]
    base = tables.filter(
        (F.col("table_type") == "BASE TABLE") & ~F.lower(F.col("table_schema")).isin(NOKEY_EXCLUDED)
    ).select(*tkey).distinct()
    nokey = join_on(base, keyed_tables(indexes), tkey, "left_anti")
    counts = nokey.groupBy("cluster").agg(F.count(F.lit(1)).alias("nokey_count"))
    return join_on(nokey, counts, ["cluster"]).select(*tkey, "nokey_count")


INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[0-9]+\.[0-9]+$"
IP_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IP_RE = rf"^{IP_OCTET}\.{IP_OCTET}\.{IP_OCTET}\.{IP_OCTET}$"


def value_kind(col="value") -> F.Column:
    """Class of a setting's text: integer, decimal, boolean, ip, list, dict or text (first that fits)."""
    v = F.trim(F.col(col))
    return (
        F.when(v.rlike(INTEGER_RE), "integer")
        .when(v.rlike(DECIMAL_RE), "decimal")
        .when(F.lower(v).isin("true", "false"), "boolean")
        .when(v.rlike(IP_RE), "ip")
        .when(F.json_array_length(v).isNotNull(), "list")
        .when(F.json_object_keys(v).isNotNull(), "dict")
        .otherwise("text")
    )


def setting_type_profile(cluster_settings: DataFrame) -> DataFrame:
    """Per component and setting name across the fleet, how many values fall in each class."""
    kinds = ["integer", "decimal", "boolean", "ip", "list", "dict", "text"]
    k = cluster_settings.select("component", "name", value_kind().alias("_k"))
    return k.groupBy("component", "name").agg(
        *[F.count_if(F.col("_k") == x).alias(f"{x}_count") for x in kinds]
    )
