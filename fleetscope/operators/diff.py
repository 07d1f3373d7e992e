"""Reconciliation of a source cluster against its replica.

Every diff normalises both sides to ``(pair_id, key..., compared...)`` and
calls :func:`keyed_diff`, one full outer equi-join on ``pair_id`` plus the key
per object kind.  Equal rows are omitted and NULL equals NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import join_on
from fleetscope.operators.catalog import REPLICA_WRITER_PRIVILEGE, index_lists, settings, user_rows

INT64_MAX = 9223372036854775807

# Global variables compared between a source and its replica.
COMPARED_VARIABLES = [
    "wait_timeout", "interactive_timeout", "time_zone", "sql_mode",
    "tidb_mem_oom_action", "tidb_mem_quota_analyze", "tidb_mem_quota_query",
    "tidb_enable_tmp_storage_on_oom", "tidb_distsql_scan_concurrency", "tidb_analyze_version",
    "tidb_cost_model_version", "tidb_enable_rate_limit_action", "tidb_txn_mode",
    "tidb_enable_auto_analyze", "tidb_auto_analyze_ratio", "tidb_auto_analyze_start_time",
    "tidb_auto_analyze_end_time", "tidb_analyze_skip_column_types",
]
# Configuration key of the SQL layer compared between a source and its replica.
COMPARED_CONFIG_KEY = "new_collations_enabled_on_first_bootstrap"

# Alert rule files expected on both sides of a pair.
RULE_FILES = [f"{n}.rules.yml" for n in ("tikv", "tidb", "blacker", "ticdc", "pd", "node", "tiflash")]


def keyed_diff(src: DataFrame, tgt: DataFrame, keys: Sequence[str], compare: Sequence[str], group: Sequence[str] = ("pair_id",)) -> DataFrame:
    """Compare two keyed tables: ``source_only``, ``target_only`` or ``different`` per key.

    Output: ``group..., keys..., status, source_<c>, target_<c>`` for each
    compared column.  Keys must be unique per side; a NULL key equals a NULL key.
    """
    allk = [*group, *keys]
    s = src.select(*allk, *[F.col(c).alias(f"source_{c}") for c in compare]).withColumn("_in_s", F.lit(True))
    t = tgt.select(*allk, *[F.col(c).alias(f"target_{c}") for c in compare]).withColumn("_in_t", F.lit(True))
    j = join_on(s, t, allk, "full_outer", null_safe=allk)
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"source_{c}").eqNullSafe(F.col(f"target_{c}"))
    status = (
        F.when(F.col("_in_t").isNull(), "source_only")
        .when(F.col("_in_s").isNull(), "target_only")
        .when(~same, "different")
    )
    out = j.withColumn("status", status).filter(F.col("status").isNotNull())
    cols = [*allk, "status"]
    for c in compare:
        cols += [f"source_{c}", f"target_{c}"]
    return out.select(*cols)


def _sides(df: DataFrame):
    return df.filter(F.col("side") == "source"), df.filter(F.col("side") == "target")


def _one_per_key(df: DataFrame, keys, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order`` columns win, then the greatest values."""
    m = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_m")
    return df.groupBy(*keys).agg(m).select(*keys, *[F.col(f"_m.{c}").alias(c) for c in values])


def table_diff(tables: DataFrame, schemas: Sequence[str] = ()) -> DataFrame:
    """Tables missing on one side or differing in table type or primary-key kind."""
    rows = tables
    if schemas:
        rows = rows.filter(F.col("table_schema").isin(list(schemas)) & (F.col("table_type") == "BASE TABLE"))
    keys = ["table_schema", "table_name"]
    one = _one_per_key(rows, ["pair_id", "side", *keys], ["create_time"], ["table_type", "pk_type"])
    s, t = _sides(one)
    return keyed_diff(s, t, keys, ["table_type", "pk_type"])


def index_diff(indexes: DataFrame, schemas: Sequence[str] = ()) -> DataFrame:
    """Indexes missing on one side or with different ordered columns."""
    rows = indexes.filter(F.col("table_schema").isin(list(schemas))) if schemas else indexes
    keys = ["table_schema", "table_name", "key_name"]
    lists = index_lists(rows, ["pair_id", "side", *keys])
    s, t = _sides(lists)
    return keyed_diff(s, t, keys, ["columns"])


def _attr_int(name: str, default=None) -> F.Column:
    v = F.expr(f"try_cast(trim(attrs['{name}']) AS BIGINT)")
    return v if default is None else F.coalesce(v, F.lit(default).cast("bigint"))


def sequence_rows(objects: DataFrame) -> DataFrame:
    """Sequences with their attributes as integers and the documented defaults applied."""
    return objects.filter(F.col("kind") == "sequence").select(
        "cluster", "pair_id", "side", "schema_name", "object_name", "captured_at",
        _attr_int("cycle", 0).alias("cycle"), _attr_int("increment", 1).alias("increment"),
        _attr_int("max_value", INT64_MAX).alias("max_value"), _attr_int("min_value", 1).alias("min_value"),
        _attr_int("start").alias("start"), _attr_int("cache").alias("cache"),
        _attr_int("cache_value").alias("cache_value"), _attr_int("current_value").alias("current_value"),
        F.col("attrs")["comment"].alias("comment"),
    )


def sequence_diff(objects: DataFrame) -> DataFrame:
    """Sequences missing on one side or with different cycle, increment and bounds."""
    keys = ["schema_name", "object_name"]
    comp = ["increment", "min_value", "max_value", "cycle"]
    one = _one_per_key(sequence_rows(objects), ["pair_id", "side", *keys], ["captured_at"], comp)
    s, t = _sides(one)
    return keyed_diff(s, t, keys, comp)


def constraint_diff(indexes: DataFrame) -> DataFrame:
    """Primary and unique constraints missing on one side or of a different type."""
    keys = ["table_schema", "table_name", "key_name"]
    g = indexes.groupBy("pair_id", "side", *keys).agg(F.bool_and(~F.col("non_unique")).alias("_u"))
    c = g.filter("_u").withColumn("type", F.when(F.col("key_name") == "PRIMARY", "PRIMARY KEY").otherwise("UNIQUE"))
    s, t = _sides(c)
    return keyed_diff(s, t, keys, ["type"])


def _user_facts(objects: DataFrame) -> DataFrame:
    u = user_rows(objects).select(
        "pair_id", "side", "user", "host", "captured_at", "authentication_string",
        F.md5(F.array_join(F.array_sort("grants"), ";")).alias("grants_md5"),
        F.exists("grants", lambda g: g.contains(REPLICA_WRITER_PRIVILEGE)).alias("privileged"),
    )
    return _one_per_key(u, ["pair_id", "side", "user", "host"], ["captured_at"], ["authentication_string", "grants_md5", "privileged"])


def user_diff(objects: DataFrame) -> DataFrame:
    """Users missing on one side or differing in password hash, grants or replica-writer privilege."""
    s, t = _sides(_user_facts(objects))
    d = keyed_diff(s, t, ["user", "host"], ["authentication_string", "grants_md5", "privileged"])
    return d.select(
        "pair_id", "user", "host", "status", "source_grants_md5", "target_grants_md5",
        "source_privileged", "target_privileged",
        F.when(F.col("status") == "different", ~F.col("source_authentication_string").eqNullSafe(F.col("target_authentication_string"))).alias("password_differs"),
    )


def cluster_pairs(tables: DataFrame) -> DataFrame:
    """``(cluster, pair_id, side)`` of every catalogued cluster."""
    return tables.select("cluster", "pair_id", "side").distinct()


def variable_diff(cluster_settings: DataFrame, tables: DataFrame, names: Sequence[str] = tuple(COMPARED_VARIABLES), config_key: str = COMPARED_CONFIG_KEY) -> DataFrame:
    """Differences in an allow-list of global variables and one SQL-layer configuration key."""
    st = settings(cluster_settings)
    wanted = st.filter(
        ((F.col("component") == "global") & F.col("name").isin(list(names)))
        | ((F.col("component") == "tidb") & (F.col("name") == config_key))
    ).select("cluster", "name", "value")
    v = join_on(wanted, cluster_pairs(tables), ["cluster"])
    s, t = _sides(v)
    return keyed_diff(s, t, ["name"], ["value"])


def binding_diff(objects: DataFrame) -> DataFrame:
    """Enabled plan bindings (outside ``mysql``) missing on one side or bound to different SQL."""
    b = objects.filter(
        (F.col("kind") == "binding")
        & (F.col("attrs")["status"] == "enabled")
        & ~F.coalesce(F.col("attrs")["default_db"] == "mysql", F.lit(False))
    ).select("pair_id", "side", F.col("attrs")["original_sql"].alias("original_sql"), F.col("attrs")["bind_sql"].alias("bind_sql"))
    one = b.groupBy("pair_id", "side", "original_sql").agg(F.max("bind_sql").alias("bind_sql"))
    s, t = _sides(one)
    return keyed_diff(s, t, ["original_sql"], ["bind_sql"])


def privileged_users(objects: DataFrame, privilege: str = REPLICA_WRITER_PRIVILEGE) -> DataFrame:
    """Users on each side holding a grant that names ``privilege``."""
    u = user_rows(objects).filter(F.exists("grants", lambda g: g.contains(privilege)))
    return u.select("pair_id", "side", "user", "host").distinct()


def _q(name: F.Column) -> F.Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def sequence_sync_plan(objects: DataFrame, step: int = 10000, recreate: bool = True) -> DataFrame:
    """Statements that move target sequences ahead of the source's current values.

    ``setval`` when the target has the sequence; otherwise a create (after a
    drop if ``recreate``) with the source's definition starting at the next
    value.  ``exceeds_max`` flags a next value beyond the maximum.
    """
    seq = sequence_rows(objects)
    keys = ["pair_id", "schema_name", "object_name"]
    src = _one_per_key(
        seq.filter(F.col("side") == "source"), keys, ["captured_at"],
        ["increment", "min_value", "max_value", "cycle", "cache", "cache_value", "current_value", "comment"],
    )
    tgt = seq.filter(F.col("side") == "target").select(*keys).distinct().withColumn("_has", F.lit(True))
    j = join_on(src, tgt, keys, "left")
    nxt = F.try_add(F.col("current_value"), F.lit(step).cast("bigint"))
    j = j.withColumn("next_value", nxt)
    name = F.concat(_q(F.col("schema_name")), F.lit("."), _q(F.col("object_name")))
    cache = F.when(F.col("cache") == 1, F.concat(F.lit("CACHE "), F.coalesce(F.col("cache_value"), F.lit(1000)).cast("string"))).otherwise(F.lit("NOCACHE"))
    comment = F.replace(F.coalesce(F.col("comment"), F.lit("")), F.lit("'"), F.lit("''"))
    create = F.concat_ws(
        " ",
        F.lit("CREATE SEQUENCE"), name,
        F.concat(F.lit("START WITH "), F.col("next_value").cast("string")),
        F.concat(F.lit("MINVALUE "), F.col("min_value").cast("string")),
        F.concat(F.lit("MAXVALUE "), F.col("max_value").cast("string")),
        F.concat(F.lit("INCREMENT BY "), F.col("increment").cast("string")),
        cache,
        F.when(F.col("cycle") != 0, F.lit("CYCLE")).otherwise(F.lit("NOCYCLE")),
        F.concat(F.lit("COMMENT='"), comment, F.lit("';")),
    )
    if recreate:
        create = F.concat(F.lit("DROP SEQUENCE IF EXISTS "), name, F.lit("; "), create)
    setval = F.concat(F.lit("SELECT SETVAL("), name, F.lit(", "), F.col("next_value").cast("string"), F.lit(");"))
    has = F.col("_has").isNotNull()
    return j.select(
        *keys,
        F.when(has, "setval").otherwise("create").alias("action"),
        "next_value",
        (F.col("next_value") > F.col("max_value")).alias("exceeds_max"),
        F.when(has, setval).otherwise(create).alias("ddl"),
    )


def alert_rules(objects: DataFrame) -> DataFrame:
    """Alert rules as ``(pair_id, side, file, alert, position, expr, for)``."""
    return objects.filter(F.col("kind") == "alert_rule").select(
        "pair_id", "side", F.col("schema_name").alias("file"), F.col("object_name").alias("alert"),
        F.expr("try_cast(trim(attrs['position']) AS BIGINT)").alias("position"),
        F.col("attrs")["expr"].alias("expr"), F.col("attrs")["for"].alias("for"),
    )


def alert_rule_diff(objects: DataFrame) -> DataFrame:
    """Alert rules missing on one side or differing in pending duration or (white space aside) expression."""
    r = alert_rules(objects)
    keys = ["pair_id", "side", "file", "alert"]
    first = r.groupBy(*keys).agg(F.min(F.struct("position", "expr", "for")).alias("_m")).select(
        *keys, F.col("_m.expr").alias("expr"), F.col("_m.for").alias("for")
    ).withColumn("_expr_ns", F.regexp_replace("expr", r"(?U)\s+", ""))
    s, t = _sides(first)
    d = keyed_diff(s, t, ["file", "alert"], ["_expr_ns", "for", "expr"])
    in_both = F.col("status") == "different"
    real = ~F.col("source__expr_ns").eqNullSafe(F.col("target__expr_ns")) | ~F.col("source_for").eqNullSafe(F.col("target_for"))
    return d.filter(~in_both | real).select(
        "pair_id", "file", "alert", "status", "source_expr", "target_expr", "source_for", "target_for"
    )


def rule_file_check(objects: DataFrame, files: Sequence[str] = tuple(RULE_FILES)) -> DataFrame:
    """Expected rule files present on only one side of a pair."""
    f = alert_rules(objects).filter(F.col("file").isin(list(files))).select("pair_id", "side", "file").distinct()
    s, t = _sides(f)
    d = keyed_diff(s, t, ["file"], [])
    return d.select("pair_id", "file", F.when(F.col("status") == "source_only", "source").otherwise("target").alias("present_on"))
