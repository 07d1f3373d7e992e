"""Workload analyses: slow statements, statement summaries and live sessions.

Inputs are the ``slow_log``, ``stmt_history`` and ``session_snaps`` tables
(see ``fleetscope.sources.schemas``).  Every grouping keys on ``cluster``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import (
    before_last_colon,
    broadcast_if_small,
    distinct_rows,
    exact_sum,
    join_on,
    kill_sql,
    latest_per,
    one_line,
    round_half_up,
    whole_seconds_between,
)
from fleetscope.session import saved

MIB = float(1 << 20)


def in_range(start=None, end=None) -> Column:
    """Whether ``time`` is in ``[start, end]``; a bound that is None is open."""
    since = F.lit(True) if start is None else F.col("time") >= F.lit(start).cast("timestamp")
    return since if end is None else since & (F.col("time") <= F.lit(end).cast("timestamp"))


def slow_query_digest(slow: DataFrame, start=None, end=None, k: int = 35) -> DataFrame:
    """Top ``k`` statement groups per cluster by total slow-log time in ``[start, end]``.

    Internal statements are skipped and exact repeated rows count once.  A
    group is ``(cluster, digest, plan_digest)`` with a NULL plan digest as its
    own group.  Two passes keep statement text out of the heavy work: pass one
    de-duplicates and aggregates narrow columns (partial aggregation absorbs a
    hot digest before the shuffle); pass two fetches the sample text only for
    the winning groups' latest rows.
    """
    rows = slow.filter(
        in_range(start, end)
        & ~F.col("is_internal")
    )
    keys = ["cluster", "digest", "plan_digest"]
    narrow = distinct_rows(rows, wide=("query", "plan"))
    agg = narrow.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("exec_count"),
        F.count_if(F.col("succ")).alias("succ_count"),
        round_half_up(exact_sum("query_time"), 4).alias("sum_query_time_s"),
        round_half_up(F.avg("query_time"), 4).alias("avg_query_time_s"),
        F.sum("total_keys").alias("sum_total_keys"),
        F.avg("total_keys").alias("avg_total_keys"),
        F.sum("process_keys").alias("sum_process_keys"),
        F.avg("process_keys").alias("avg_process_keys"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        round_half_up(F.max("mem_max") / MIB, 4).alias("max_mem_mib"),
        round_half_up(F.max("disk_max") / MIB, 4).alias("max_disk_mib"),
        F.avg("result_rows").alias("avg_result_rows"),
        F.max("result_rows").alias("max_result_rows"),
        F.count_if(F.col("plan_from_binding")).alias("binding_count"),
    )
    w = Window.partitionBy("cluster").orderBy(
        F.col("sum_query_time_s").desc(), F.col("digest").asc_nulls_first(), F.col("plan_digest").asc_nulls_first()
    )
    top = agg.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")

    # Pass two: the winners' latest rows, text included.  The top-k table holds
    # at most k rows per cluster, so after a row-count check it is broadcast and
    # the text-bearing log rows are matched where they are read, never shuffled.
    top = broadcast_if_small(top)
    cand = rows.select(*[F.col(c).alias(f"_c_{c}") for c in keys], F.col("time").alias("_c_time"), "query", "plan")
    on = F.col("_c_time") == F.col("last_time")
    for c in keys:
        on = on & F.col(f"_c_{c}").eqNullSafe(F.col(c))
    stats = list(top.columns)
    out = (
        top.join(cand, on)
        .groupBy(*stats)
        .agg(F.min(F.struct("query", "plan")).alias("_s"))
        .select(*stats, F.col("_s.query").alias("sample_query"), F.col("_s.plan").alias("sample_plan"))
    )
    return out


def slow_query_clients(slow: DataFrame, start=None, end=None) -> DataFrame:
    """Slow-log load per client: which (user, client host) sends each cluster's slow statements in ``[start, end]``.

    Internal statements are skipped and exact repeated rows count once, as in
    the digest ranking.  Per client: executions, failures, total, mean and
    peak time, distinct statement digests, first and last time, and the
    client's share (0-100, 2 dp) of the cluster's total slow time.  NULL
    users form their own client.  The per-client aggregate combines
    map-side, so a client or cluster holding most rows is absorbed before the
    shuffle; the cluster totals (one row per cluster) are broadcast after a
    size check, so no task gathers a cluster's clients.
    """
    rows = slow.filter(
        in_range(start, end)
        & ~F.col("is_internal")
    )
    narrow = distinct_rows(rows, wide=("query", "plan"))
    per_client = saved(narrow.groupBy("cluster", "user", "host").agg(
        F.count(F.lit(1)).alias("exec_count"),
        F.count_if(~F.col("succ")).alias("fail_count"),
        exact_sum("query_time").alias("_sum"),
        round_half_up(F.avg("query_time"), 4).alias("avg_query_time_s"),
        F.max("query_time").alias("max_query_time_s"),
        F.count_distinct("digest").alias("distinct_digests"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ))
    totals = broadcast_if_small(per_client.groupBy("cluster").agg(F.sum("_sum").alias("_total")))
    j = per_client.join(totals, "cluster")
    share = F.when(
        F.col("_total") != 0,
        round_half_up(F.lit(100.0) * F.col("_sum").cast("double") / F.col("_total").cast("double"), 2),
    )
    return j.select(
        "cluster", "user", "host", "exec_count", "fail_count",
        round_half_up("_sum", 4).alias("sum_query_time_s"), "avg_query_time_s", "max_query_time_s",
        "distinct_digests", share.alias("time_share_pct"), "first_time", "last_time",
    )


def plan_regressions(slow: DataFrame, start=None, end=None, factor: float = 2.0, min_execs: int = 2) -> DataFrame:
    """Statements whose slowest execution plan is at least ``factor`` times slower than their fastest.

    Over distinct non-internal slow-log rows in ``[start, end]`` with a known
    plan digest, each ``(cluster, digest, plan_digest)`` plan gets its
    executions and mean time (exact sum over executions, 6 dp half-up); plans
    with fewer than ``min_execs`` executions are left out as noise.  A digest
    with two or more such plans is reported when
    ``slowdown = round(worst mean / best mean, 2) >= factor``.  Ties pick the
    smallest plan digest as best and the largest as worst.  ``latest_plan_digest``
    is the plan of the digest's last execution, so ``latest_is_worst`` marks
    statements currently running their slow plan.  Both aggregations combine
    map-side, so a digest holding a large share of the rows stays spread out.
    """
    rows = slow.filter(
        in_range(start, end)
        & ~F.col("is_internal")
        & F.col("plan_digest").isNotNull()
    )
    plans = distinct_rows(rows, wide=("query", "plan")).groupBy("cluster", "digest", "plan_digest").agg(
        F.count(F.lit(1)).alias("execs"),
        (exact_sum("query_time") / F.count(F.lit(1))).alias("_mean"),
        F.max("time").alias("_last"),
    ).filter(F.col("execs") >= min_execs)
    plans = plans.withColumn("mean_s", round_half_up("_mean", 6))
    per = plans.groupBy("cluster", "digest").agg(
        F.count(F.lit(1)).alias("plans"),
        F.min(F.struct("mean_s", "plan_digest", "execs")).alias("_best"),
        F.max(F.struct("mean_s", "plan_digest", "execs")).alias("_worst"),
        F.max(F.struct("_last", "plan_digest")).alias("_latest"),
    ).filter(F.col("plans") >= 2)
    slowdown = F.when(F.col("_best.mean_s") > 0, round_half_up(F.col("_worst.mean_s") / F.col("_best.mean_s"), 2))
    return per.select(
        "cluster", "digest", "plans",
        F.col("_best.plan_digest").alias("best_plan_digest"), F.col("_best.mean_s").alias("best_mean_s"),
        F.col("_best.execs").alias("best_execs"),
        F.col("_worst.plan_digest").alias("worst_plan_digest"), F.col("_worst.mean_s").alias("worst_mean_s"),
        F.col("_worst.execs").alias("worst_execs"),
        slowdown.alias("slowdown"),
        F.col("_latest.plan_digest").alias("latest_plan_digest"),
        (F.col("_latest.plan_digest") == F.col("_worst.plan_digest")).alias("latest_is_worst"),
    ).filter(F.col("slowdown") >= factor)


def statement_top(history: DataFrame, min_latency_ms: float = 50, k: int = 30) -> DataFrame:
    """The ``k`` most executed statements per instance and summary interval.

    Only summaries whose mean latency reaches ``min_latency_ms`` take part;
    latencies are converted from nanoseconds to seconds.  The ranking window
    is partitioned by (cluster, instance, interval), so each task ranks one
    server's interval, and Spark applies the limit inside the window.
    """
    rows = history.filter(F.col("avg_latency") >= F.lit(min_latency_ms) * F.lit(1_000_000))
    w = Window.partitionBy("cluster", "instance", "summary_begin_time").orderBy(
        F.col("exec_count").desc(),
        F.col("digest").asc_nulls_first(),
        F.col("plan_digest").asc_nulls_first(),
        F.col("summary_kind").asc_nulls_first(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "cluster", "instance", "summary_begin_time", "summary_end_time", "digest", "plan_digest",
            "stmt_type", "schema_name", "digest_text", "exec_count", F.col("rank").cast("int").alias("rank"),
            round_half_up(F.col("avg_latency") / 1e9, 3).alias("avg_latency_s"),
            round_half_up(F.col("max_latency") / 1e9, 3).alias("max_latency_s"),
            round_half_up(F.col("sum_latency") / 1e9, 3).alias("sum_latency_s"),
            "avg_mem", "avg_processed_keys", "avg_result_rows",
        )
    )


def _labelled_counts(counts: DataFrame, name_col: str, n_col: str) -> DataFrame:
    return counts.withColumn(
        f"_{name_col}_label",
        F.struct(
            F.coalesce(F.col(name_col), F.lit("NULL")).alias("name"),
            F.concat(F.coalesce(F.col(name_col), F.lit("NULL")), F.lit("("), F.col(n_col).cast("string"), F.lit(")")).alias("label"),
        ),
    )


def _join_labels(col_name: str):
    return F.array_join(
        F.transform(F.array_sort(F.collect_set(F.col(col_name))), lambda s: s["label"]), ","
    )


def active_session_groups(sessions: DataFrame) -> DataFrame:
    """Non-sleeping sessions per snapshot, instance and digest.

    ``users`` and ``ips`` show each distinct value of the group with the
    number of that user's (or client IP's) sessions in the whole snapshot,
    sleeping ones and other instances included.  The session rows, SQL text
    and all, go through one shuffle into the group aggregation (combined on
    the map side); the labels are built from the narrow distinct (group, user)
    and (group, IP) pairs joined to the per-snapshot counts, and joined back
    at one row per group.  No window spans a snapshot.  The id lists are
    bounded by a server's connection limit.
    """
    base = sessions.withColumn("_ip", before_last_colon("host"))
    snap = ["cluster", "snapshot_ts"]
    gkey = ["cluster", "snapshot_ts", "instance", "digest"]
    act = base.filter(F.col("command") != "Sleep")
    grp = act.groupBy(*gkey).agg(
        F.count(F.lit(1)).alias("active_count"),
        (F.lit(2.0) * F.avg("time")).alias("est_duration_s"),
        F.sum("time").alias("sum_time_s"),
        F.sum("mem").alias("sum_mem"),
        F.sum("disk").alias("sum_disk"),
        F.array_sort(F.collect_list("id")).alias("session_ids"),
        F.min(F.when(F.col("info").isNotNull(), F.struct("id", "info"))).alias("_sample"),
    )

    def labels(col_name: str, out: str) -> DataFrame:
        counts = base.groupBy(*snap, col_name).agg(F.count(F.lit(1)).alias("_n"))
        pairs = act.select(*gkey, col_name).distinct()
        named = _labelled_counts(join_on(pairs, counts, [*snap, col_name], "left", null_safe=(col_name,)), col_name, "_n")
        return named.groupBy(*gkey).agg(_join_labels(f"_{col_name}_label").alias(out))

    grp = join_on(grp, labels("user", "users"), gkey, "left", null_safe=tuple(gkey))
    grp = join_on(grp, labels("_ip", "ips"), gkey, "left", null_safe=tuple(gkey))
    return grp.select(
        "cluster", "snapshot_ts", "instance", "digest", "active_count", "est_duration_s",
        "sum_time_s", "sum_mem", "sum_disk", "users", "ips", "session_ids",
        F.array_join(F.transform("session_ids", lambda i: kill_sql(i)), " ").alias("kill_sql"),
        F.col("_sample.info").alias("sample_sql"),
    )


def latest_statement_stats(history: DataFrame) -> DataFrame:
    """Newest summary per (cluster, instance, digest) over current and history rows.

    "Newest" is the greatest ``first_seen``, then current before history, then
    the greatest ``last_seen``, then the smallest plan digest (NULL first).
    It is one aggregation taking the minimum of an ordering struct, so a hot
    digest is pre-aggregated on the map side instead of being ranked in one
    window partition.  ``qps`` is executions over the whole seconds between
    first and last seen, NULL when that is zero.
    """
    order = F.struct(
        (-F.unix_micros("first_seen")).alias("a"),
        F.when(F.col("summary_kind") == "current", 0).otherwise(1).alias("b"),
        (-F.unix_micros("last_seen")).alias("c"),
        F.col("plan_digest").alias("plan_digest"),
        F.col("exec_count").alias("exec_count"),
        F.col("avg_latency").alias("avg_latency_ns"),
        F.col("avg_processed_keys").alias("avg_processed_keys"),
        F.col("avg_result_rows").alias("avg_result_rows"),
        F.col("first_seen").alias("first_seen"),
        F.col("last_seen").alias("last_seen"),
    )
    latest = history.groupBy("cluster", "instance", "digest").agg(F.min(order).alias("_m")).select(
        "cluster", "instance", "digest", "_m.*"
    )
    secs = whole_seconds_between("first_seen", "last_seen")
    return latest.select(
        "cluster", "instance", "digest", "plan_digest", "first_seen", "last_seen", "exec_count",
        "avg_latency_ns", "avg_processed_keys", "avg_result_rows",
        F.when(secs != 0, F.col("exec_count").cast("double") / secs.cast("double")).alias("qps"),
    )


def latest_snapshot(sessions: DataFrame, as_of) -> DataFrame:
    """Rows of each cluster's latest snapshot taken at or before ``as_of``."""
    return latest_per(sessions, ["cluster"], "snapshot_ts", as_of)


def expensive_sql(sessions: DataFrame, history: DataFrame, as_of, share_scale: float = 1) -> DataFrame:
    """Running statement groups whose active count x latency x keys dominate a snapshot.

    ``share_scale=1`` compares the 0-100 share with ``1 / groups``;
    ``share_scale=100`` flags groups above the average share.
    """
    groups = active_session_groups(latest_snapshot(sessions, as_of))
    stats = latest_statement_stats(history).select(
        "cluster", "instance", "digest", "avg_latency_ns", "avg_processed_keys", "avg_result_rows", "qps"
    )
    j = groups.join(stats, ["cluster", "instance", "digest"], "left")
    snap = Window.partitionBy("cluster", "snapshot_ts")
    factor = F.col("active_count") * (F.col("avg_latency_ns") / 1e9) * F.col("avg_processed_keys")
    j = j.withColumn("factor", factor.cast("double"))
    total = F.sum("factor").over(snap)
    j = j.withColumn(
        "share_pct",
        F.when((total != 0), round_half_up(F.lit(100.0) * F.col("factor") / total, 2)),
    ).withColumn("_n", F.count(F.lit(1)).over(snap))
    return j.select(
        "cluster", "snapshot_ts", "instance", "digest", "active_count", "est_duration_s", "factor", "share_pct",
        F.try_divide(F.col("avg_processed_keys").cast("double"), F.col("avg_result_rows").cast("double")).alias("keys_per_row"),
        "qps",
        F.substring(one_line("sample_sql"), 1, 200).alias("short_sql"),
        (
            (F.col("est_duration_s") >= 1)
            & (F.col("share_pct").isNull() | (F.col("share_pct") >= F.lit(float(share_scale)) / F.col("_n")))
        ).alias("expensive"),
    )


def active_session_count(sessions: DataFrame, trx: DataFrame) -> DataFrame:
    """Per cluster snapshot: active sessions in a transaction, those waiting on locks, idle ones in a transaction."""
    t = trx.groupBy("cluster", "snapshot_ts", "session_id").agg(
        F.bool_or(F.col("state") == "LockWaiting").alias("_waiting")
    )
    s = sessions.select("cluster", "snapshot_ts", "id", "command")
    j = s.join(
        t, (s["cluster"] == t["cluster"]) & (s["snapshot_ts"] == t["snapshot_ts"]) & (s["id"] == t["session_id"]), "left"
    ).select(s["cluster"], s["snapshot_ts"], s["id"], s["command"], t["session_id"], t["_waiting"])
    active = F.col("command") != "Sleep"
    has = F.col("session_id").isNotNull()
    return j.groupBy("cluster", "snapshot_ts").agg(
        F.count_distinct(F.when(active & has, F.col("id"))).alias("trx_sessions"),
        F.count_distinct(F.when(active & has & F.col("_waiting"), F.col("id"))).alias("lock_waiting"),
        F.count_distinct(F.when(~active & has, F.col("id"))).alias("idle_in_trx"),
    )


def _server_hostnames(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("cluster", "instance").agg(F.min("hostname").alias("hostname"))


def connection_usage(metrics: DataFrame, nodes: DataFrame, settings: DataFrame, as_of, lookback_minutes: int = 5) -> DataFrame:
    """Connections of each SQL server at ``as_of`` against its configured maximum.

    The connection gauge is keyed by the status address; the limit is keyed by
    the service address under one of two names.
    """
    t = F.lit(as_of).cast("timestamp")
    samples = metrics.filter(
        (F.col("metric") == "tidb_connection_count")
        & (F.col("time") <= t)
        & (F.col("time") > t - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES"))
        & F.col("value").isNotNull()
    )
    conn = samples.groupBy("cluster", "instance").agg(F.max(F.struct("time", "value")).alias("_l")).select(
        "cluster", F.col("instance").alias("status_address"), F.col("_l.value").alias("connections")
    )
    lim = (
        settings.filter((F.col("component") == "tidb") & F.col("name").isin("instance.max_connections", "max-server-connections"))
        .groupBy("cluster", "instance")
        .agg(
            F.min(F.when(F.col("name") == "instance.max_connections", F.expr("try_cast(trim(value) AS BIGINT)"))).alias("_a"),
            F.min(F.when(F.col("name") == "max-server-connections", F.expr("try_cast(trim(value) AS BIGINT)"))).alias("_b"),
        )
        .select("cluster", "instance", F.coalesce("_a", "_b").alias("max_connections"))
    )
    tidb = nodes.filter(F.col("role") == "tidb").select("cluster", "instance", "status_address", "hostname")
    j = tidb.join(conn, ["cluster", "status_address"], "left").join(lim, ["cluster", "instance"], "left")
    pct = (
        F.when(F.col("connections").isNull(), F.lit(None))
        .when(F.col("max_connections") <= 0, F.lit(0.0))
        .otherwise(round_half_up(F.lit(100.0) * F.col("connections") / F.col("max_connections"), 2))
    )
    return j.select("cluster", "instance", "hostname", "connections", "max_connections", pct.cast("double").alias("usage_pct"))


def connections_by_instance(sessions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Total and non-sleeping sessions per SQL server in each snapshot, with its hostname."""
    agg = sessions.groupBy("cluster", "snapshot_ts", "instance").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("command") != "Sleep").alias("active_sessions"),
    )
    # one name per server: broadcast after a size check, so the per-snapshot counts stay in place
    return agg.join(broadcast_if_small(_server_hostnames(nodes)), ["cluster", "instance"], "left").select(
        "cluster", "snapshot_ts", "instance", "hostname", "total_sessions", "active_sessions"
    )


def session_kill_plan(
    sessions: DataFrame,
    as_of,
    users: Sequence[str] = (),
    ids: Sequence[int] = (),
    dbs: Sequence[str] = (),
    instances: Sequence[str] = (),
) -> DataFrame:
    """Sessions of each cluster's latest snapshot matching every non-empty list, with kill text.

    Nothing is executed; the result is the plan.
    """
    s = latest_snapshot(sessions, as_of)
    for col, values in (("user", users), ("id", ids), ("db", dbs), ("instance", instances)):
        if values:
            s = s.filter(F.col(col).isin(list(values)))
    return s.select(
        "cluster", "snapshot_ts", "instance", "id", "user", "host", "db", "command", kill_sql("id").alias("kill_sql")
    )
