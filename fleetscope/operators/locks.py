"""Lock analyses over per-snapshot wait-for edges.

``lock_waits`` holds one row per waiting transaction and key with the holder
it waits on; ``trx_snaps`` and ``session_snaps`` describe both ends.  Every
join keys on ``(cluster, snapshot_ts)`` so graphs of different snapshots never
mix, and no step collects a large snapshot's graph into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import before_last_colon, broadcast_if_small, join_on, kill_sql, tso_to_timestamp, whole_seconds_between
from fleetscope.operators.wait_graphs import wait_components
from fleetscope.session import saved

SNAP = ["cluster", "snapshot_ts"]


def wait_edges(waits: DataFrame) -> DataFrame:
    """Distinct ``(waiter, holder)`` pairs per snapshot, holders known."""
    return (
        waits.filter(F.col("current_holding_trx_id").isNotNull())
        .select(*SNAP, F.col("trx_id").alias("waiter_trx_id"), F.col("current_holding_trx_id").alias("holder_trx_id"))
        .distinct()
    )


def lock_edges(waits: DataFrame, max_depth: int = 0) -> DataFrame:
    """Edges whose holder waits on nobody (level 0), then up to ``max_depth`` levels of waiters behind them.

    Each edge is kept at its smallest level with the smallest level-0 holder
    it leads to, however far away.  A transaction that waits on an unknown
    holder is no root.  Edges that lie only on cycles have no root and never
    appear.  Deeper levels are a loop of equi-joins on the snapshot key, each
    written out before the next, so the plan does not grow with ``max_depth``.
    """
    edges = wait_edges(waits)
    waiting = waits.select(*SNAP, F.col("trx_id").alias("holder_trx_id")).distinct()
    level = (
        join_on(edges, waiting, [*SNAP, "holder_trx_id"], "left_anti")
        .withColumn("level", F.lit(0))
        .withColumn("root_holder_trx_id", F.col("holder_trx_id"))
    )
    if max_depth < 1:
        return level.select(*SNAP, "waiter_trx_id", "holder_trx_id", F.col("level").cast("int"), "root_holder_trx_id")
    edges = saved(edges)
    roots = _smallest_roots(edges, level)
    found = front = saved(level)
    for n in range(1, max_depth + 1):
        behind = front.select(*SNAP, F.col("waiter_trx_id").alias("holder_trx_id")).distinct()
        nxt = join_on(join_on(edges, behind, [*SNAP, "holder_trx_id"], "left_semi"), roots, [*SNAP, "holder_trx_id"])
        nxt = join_on(nxt, found.select(*SNAP, "waiter_trx_id", "holder_trx_id"), [*SNAP, "waiter_trx_id", "holder_trx_id"], "left_anti")
        front = saved(nxt.withColumn("level", F.lit(n)))
        found = found.unionByName(front)
    return found.select(*SNAP, "waiter_trx_id", "holder_trx_id", F.col("level").cast("int"), "root_holder_trx_id")


def _smallest_roots(edges: DataFrame, root_edges: DataFrame) -> DataFrame:
    """``holder_trx_id`` of waiting transactions with the smallest root that each leads to, over paths of any length."""
    state, changed = saved(root_edges.groupBy(*SNAP, "waiter_trx_id").agg(F.min("holder_trx_id").alias("root"))), True
    while changed:
        on = state.select(*SNAP, F.col("waiter_trx_id").alias("holder_trx_id"), F.col("root").alias("_far"))
        far = join_on(edges, on, [*SNAP, "holder_trx_id"]).groupBy(*SNAP, "waiter_trx_id").agg(F.min("_far").alias("_far"))
        both = join_on(far, state, [*SNAP, "waiter_trx_id"], "full_outer").select(
            *SNAP, "waiter_trx_id", F.least("root", "_far").alias("root"),
            (F.col("_far").isNotNull() & (F.col("root").isNull() | (F.col("_far") < F.col("root")))).alias("_changed"),
        )
        state, changed = _cut(both, "_changed")
    return state.select(*SNAP, F.col("waiter_trx_id").alias("holder_trx_id"), F.col("root").alias("root_holder_trx_id"))


def _ends(trx: DataFrame, sessions: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Transactions with their session's instance, user and client; only those in ``wanted`` (snapshot, trx_id) if given."""
    t = trx.select(
        *SNAP, F.col("id").alias("trx_id"), "session_id", F.col("instance").alias("_t_instance"),
        "waiting_start_time", "current_sql_digest_text", "all_sql_digests",
    )
    if wanted is not None:
        t = join_on(t, wanted, [*SNAP, "trx_id"], "left_semi")
    s = sessions.select(*SNAP, F.col("id").alias("session_id"), F.col("instance").alias("_s_instance"), "user", "host")
    j = join_on(t, s, [*SNAP, "session_id"], "left")
    return j.select(
        *SNAP, "trx_id", "session_id",
        F.coalesce("_s_instance", "_t_instance").alias("instance"),
        "user", before_last_colon("host").alias("client_ip"),
        "waiting_start_time", "current_sql_digest_text", "all_sql_digests",
    )


def digest_texts(history: DataFrame) -> DataFrame:
    """One normalised text per statement digest (the smallest seen), fleet-wide."""
    return history.groupBy("digest").agg(F.min("digest_text").alias("digest_text"))


def lock_chain(waits: DataFrame, trx: DataFrame, sessions: DataFrame, history: DataFrame, max_depth: int = 0) -> DataFrame:
    """Each blocking edge with both sides' session, user, client, SQL, wait time and the holder's kill text.

    The holder's SQL is its current statement, else the text of the first
    digest it ran in the transaction, cut to 100 characters.
    """
    edges = lock_edges(waits, max_depth)
    # only transactions at either end of an edge are looked up, so the session
    # join and the two end joins carry a small share of all transactions
    involved = edges.select(*SNAP, F.col("waiter_trx_id").alias("trx_id")).union(
        edges.select(*SNAP, F.col("holder_trx_id").alias("trx_id"))
    ).distinct()
    ends = _ends(trx, sessions, involved)

    def side(prefix: str) -> DataFrame:
        return ends.select(
            *SNAP,
            F.col("trx_id").alias(f"{prefix}_trx_id"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("session_id", "instance", "user", "client_ip")],
            *[F.col(c).alias(f"_{prefix}_{c}") for c in ("waiting_start_time", "current_sql_digest_text", "all_sql_digests")],
        )

    j = join_on(edges, side("waiter"), [*SNAP, "waiter_trx_id"], "left")
    j = join_on(j, side("holder"), [*SNAP, "holder_trx_id"], "left")
    j = j.withColumn("_first_digest", F.get_json_object("_holder_all_sql_digests", "$[0]"))
    texts = digest_texts(history).withColumnRenamed("digest", "_first_digest").withColumnRenamed("digest_text", "_first_text")
    j = join_on(j, texts, ["_first_digest"], "left")
    holder_sql = F.substring(F.coalesce("_holder_current_sql_digest_text", "_first_text"), 1, 100)
    return j.select(
        *SNAP, "waiter_trx_id", "holder_trx_id", "level",
        "waiter_session_id", "waiter_instance", "waiter_user", "waiter_client_ip",
        F.col("_waiter_current_sql_digest_text").alias("waiter_sql"),
        "holder_session_id", "holder_instance", "holder_user", "holder_client_ip",
        holder_sql.alias("holder_sql"),
        whole_seconds_between("_waiter_waiting_start_time", "snapshot_ts").alias("wait_s"),
        F.when(F.col("level") == 0, "root").otherwise("intermediate").alias("role"),
        kill_sql("holder_session_id").alias("kill_sql"),
    )


def idle_transactions(sessions: DataFrame, trx: DataFrame, waits: DataFrame, min_open_s: int = 60) -> DataFrame:
    """Idle sessions holding a transaction open for at least ``min_open_s`` seconds, per snapshot.

    An idle (``Sleep``) session inside a transaction keeps its locks and holds
    back garbage collection while doing nothing.  Each row gives the session,
    the transaction's start (decoded from its 64-bit clock id), how long it
    has been open and idle, how many distinct transactions wait on it in that
    snapshot, and the statement that would end the session.  All joins key on
    ``(cluster, snapshot_ts)`` plus a session or transaction id; the waiter
    counts are combined map-side, so a holder with a large fan-in stays cheap.
    """
    idle = sessions.filter(F.col("command") == "Sleep").select(
        *SNAP, "instance", F.col("id").alias("session_id"), "user", before_last_colon("host").alias("client_ip"), "db",
        F.col("time").alias("idle_s"),
    )
    t = trx.select(*SNAP, F.col("id").alias("trx_id"), "session_id", F.col("state").alias("trx_state")).distinct()
    blocked = (
        waits.filter(F.col("current_holding_trx_id").isNotNull())
        .groupBy(*SNAP, F.col("current_holding_trx_id").alias("trx_id"))
        .agg(F.count_distinct("trx_id").alias("blocked_waiters"))
    )
    j = join_on(idle, t, [*SNAP, "session_id"])
    j = j.withColumn("trx_start", tso_to_timestamp("trx_id")).withColumn(
        "open_s", whole_seconds_between("trx_start", "snapshot_ts")
    ).filter(F.col("open_s") >= min_open_s)
    j = join_on(j, blocked, [*SNAP, "trx_id"], "left")
    return j.select(
        *SNAP, "instance", "session_id", "user", "client_ip", "db", "trx_id", "trx_start", "open_s", "idle_s",
        "trx_state", F.coalesce("blocked_waiters", F.lit(0)).cast("bigint").alias("blocked_waiters"),
        kill_sql("session_id").alias("kill_sql"),
    )


def blocking_statements(waits: DataFrame, trx: DataFrame) -> DataFrame:
    """Which statements hold the locks others wait on: per cluster and holder's current digest.

    Over the distinct wait-for edges of every snapshot (known holders only):
    the edge count, distinct waiting transactions, snapshots, and total and
    longest whole seconds waited (waiter's wait start to the snapshot).  A
    holder that is idle, or absent from ``trx``, groups under a NULL digest.
    Both lookups are equi-joins on ``(cluster, snapshot_ts, trx)``; the
    grouping combines map-side, so a hot statement stays cheap.
    """
    edges = wait_edges(waits)
    waiter = trx.groupBy(*SNAP, F.col("id").alias("waiter_trx_id")).agg(F.min("waiting_start_time").alias("_since"))
    holder = trx.groupBy(*SNAP, F.col("id").alias("holder_trx_id")).agg(
        F.min(F.struct("current_sql_digest", "current_sql_digest_text")).alias("_h")
    )
    j = join_on(join_on(edges, waiter, [*SNAP, "waiter_trx_id"], "left"), holder, [*SNAP, "holder_trx_id"], "left")
    j = j.select(
        *SNAP, "waiter_trx_id", F.col("_h.current_sql_digest").alias("holder_digest"),
        F.col("_h.current_sql_digest_text").alias("_text"), whole_seconds_between("_since", "snapshot_ts").alias("_wait_s"),
    )
    return j.groupBy("cluster", "holder_digest").agg(
        F.min("_text").alias("holder_sql"),
        F.count(F.lit(1)).alias("wait_edges"),
        F.count_distinct("waiter_trx_id").alias("waiting_trx"),
        F.count_distinct("snapshot_ts").alias("snapshots"),
        F.sum("_wait_s").alias("sum_wait_s"),
        F.max("_wait_s").alias("max_wait_s"),
    )


def lock_roots(waits: DataFrame, trx: DataFrame) -> DataFrame:
    """Session ids of root holders (holding, not waiting) per snapshot; NULL for an unknown transaction."""
    holders = waits.filter(F.col("current_holding_trx_id").isNotNull()).select(*SNAP, F.col("current_holding_trx_id").alias("trx_id"))
    waiting = waits.select(*SNAP, "trx_id")
    roots = join_on(holders, waiting, [*SNAP, "trx_id"], "left_anti").distinct()
    t = trx.select(*SNAP, F.col("id").alias("trx_id"), "session_id").distinct()
    return join_on(roots, t, [*SNAP, "trx_id"], "left").select(*SNAP, "session_id").distinct()


def recent_polls(trx: DataFrame, as_of, cycles: int = 3) -> DataFrame:
    """The last ``cycles`` snapshot times per cluster at or before ``as_of``, numbered 1 (oldest) up."""
    snaps = trx.filter(F.col("snapshot_ts") <= F.lit(as_of).cast("timestamp")).select(*SNAP).distinct()
    w = Window.partitionBy("cluster").orderBy(F.col("snapshot_ts").desc())
    last = snaps.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cycles)
    n = F.count(F.lit(1)).over(Window.partitionBy("cluster"))
    return last.withColumn("poll", (n - F.col("_rn") + 1).cast("int")).select(*SNAP, "poll")


def root_stability(roots: DataFrame, cycles: int = 3) -> DataFrame:
    """Classify roots given as ``(cluster, poll, session_id)`` rows: present in every poll or not."""
    aggs = [F.max(F.when(F.col("poll") == i, F.lit(1))).alias(f"_p{i}") for i in range(1, cycles + 1)]
    g = roots.groupBy("cluster", "session_id").agg(*aggs)
    cols = [F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("bigint").alias(f"in_poll_{i}") for i in range(1, cycles + 1)]
    g = g.select("cluster", "session_id", *cols)
    every = None
    for i in range(1, cycles + 1):
        c = F.col(f"in_poll_{i}") == 1
        every = c if every is None else every & c
    return g.withColumn("status", F.when(every, "stable").otherwise("changed"))


def lock_root_stability(waits: DataFrame, trx: DataFrame, as_of, cycles: int = 3) -> DataFrame:
    """Whether each lock-root session persists across each cluster's last ``cycles`` snapshots.

    Roots of a snapshot depend only on that snapshot's rows, so both tables are
    first cut to the polled snapshots by a semi-join with the poll table
    (``cycles`` rows per cluster, broadcast after a size check): the root
    search then reads a few snapshots per cluster, not the whole history.
    """
    polls = broadcast_if_small(recent_polls(trx, as_of, cycles))
    w = join_on(waits, polls, SNAP, "left_semi")
    t = join_on(trx, polls, SNAP, "left_semi")
    roots = lock_roots(w, t).filter(F.col("session_id").isNotNull())
    per_poll = join_on(roots, polls, SNAP).select("cluster", "poll", "session_id")
    return root_stability(per_poll, cycles)


MDL_SCHEMA = "cluster string, snapshot_ts timestamp, job_id bigint, db_name string, table_name string, query string, session_id bigint, txn_start_ts bigint, sql_digests string"


def metadata_lock_waits(mdl: DataFrame) -> DataFrame:
    """DDL jobs blocked by sessions holding metadata locks, with the texts to cancel either side.

    ``mdl`` has one row per blocked job and holding session (``MDL_SCHEMA``).
    ``kill_sql`` ends the holder; ``cancel_sql`` cancels the DDL job.
    """
    return mdl.select(
        *SNAP, "job_id", "db_name", "table_name", F.col("query").alias("ddl"), "session_id",
        F.col("sql_digests").alias("holder_digests"),
        kill_sql("session_id").alias("kill_sql"),
        F.concat(F.lit("ADMIN CANCEL DDL JOBS "), F.col("job_id").cast("string"), F.lit(";")).alias("cancel_sql"),
        F.lit("no").alias("resolved"), F.lit(0).cast("bigint").alias("retries"),
    )


def statements_run(trx: DataFrame, history: DataFrame) -> DataFrame:
    """``(cluster, snapshot_ts, session_id, statements)``: texts of all statements a session's oldest transaction ran, in order.

    One text per digest, repeats kept, cut to 100 characters; NULL for an unknown digest.
    """
    oldest = trx.groupBy(*SNAP, "session_id").agg(F.min_by("all_sql_digests", F.struct("id", "all_sql_digests")).alias("_digests"))
    run = oldest.select(*SNAP, "session_id", F.posexplode(F.from_json("_digests", "array<string>")).alias("_at", "digest"))
    known = join_on(digest_texts(history), run.select("digest").distinct(), ["digest"], "left_semi")
    texts = join_on(run, known, ["digest"], "left")
    in_order = F.array_sort(F.collect_list(F.struct("_at", F.substring("digest_text", 1, 100).alias("text"))))
    return texts.groupBy(*SNAP, "session_id").agg(F.transform(in_order, lambda x: x["text"]).alias("statements"))


def all_waiting(edges: DataFrame, blockers: DataFrame) -> DataFrame:
    """``(cluster, snapshot_ts, blocker, waiter)``: every session that waits for each of ``blockers``, directly or through others.

    ``edges`` are distinct ``(waiter, holder)`` sessions.  Each round finds those
    that wait for the ones found last, so there are as many as the longest queue
    is deep; cycles end, as nobody is found twice.
    """
    found = None
    last = join_on(edges, blockers.select(*SNAP, F.col("blocker").alias("holder")), [*SNAP, "holder"]).select(*SNAP, F.col("holder").alias("blocker"), "waiter")
    while True:
        last = saved(last)
        found = last if found is None else found.union(last)
        if last.isEmpty():
            return found
        behind = join_on(edges, last.withColumnRenamed("waiter", "holder"), [*SNAP, "holder"]).select(*SNAP, "blocker", "waiter").distinct()
        last = join_on(behind, found, [*SNAP, "blocker", "waiter"], "left_anti")


def blocker_impact(waits: DataFrame, trx: DataFrame, mdl: DataFrame, history: DataFrame) -> DataFrame:
    """What each blocking session holds up: sessions and DDL jobs behind it, and the statements it ran.

    A blocker is a session that others wait for while none of its own
    transactions waits.  ``mdl`` has the DDL jobs waiting for metadata locks, one
    row per job and holding session (``MDL_SCHEMA``).  Sessions that wait for a
    blocker through others count, and so do the jobs that wait for those.
    """
    of_trx = trx.select(*SNAP, F.col("id").alias("trx_id"), "session_id").distinct()
    edges = wait_edges(waits)
    for end in ("waiter", "holder"):
        edges = join_on(edges, of_trx.select(*SNAP, F.col("trx_id").alias(f"{end}_trx_id"), F.col("session_id").alias(end)), [*SNAP, f"{end}_trx_id"])
    edges = saved(edges.filter("waiter <> holder").select(*SNAP, "waiter", "holder").distinct())
    jobs = mdl.select(*SNAP, "job_id", "session_id").distinct()
    waiting = join_on(of_trx, waits.select(*SNAP, "trx_id"), [*SNAP, "trx_id"], "left_semi").select(*SNAP, F.col("session_id").alias("blocker"))
    held = edges.select(*SNAP, F.col("holder").alias("blocker")).union(jobs.select(*SNAP, "session_id")).distinct()
    blockers = saved(join_on(held, waiting, [*SNAP, "blocker"], "left_anti"))

    behind = all_waiting(edges, blockers)
    sessions = behind.groupBy(*SNAP, "blocker").agg(F.count(F.lit(1)).alias("_sessions"))
    chain = behind.union(blockers.select(*SNAP, "blocker", F.col("blocker").alias("waiter"))).withColumnRenamed("waiter", "session_id")
    stuck = join_on(jobs, chain, [*SNAP, "session_id"]).groupBy(*SNAP, "blocker").agg(F.count_distinct("job_id").alias("_jobs"))
    ran = statements_run(join_on(trx, blockers.select(*SNAP, F.col("blocker").alias("session_id")), [*SNAP, "session_id"], "left_semi"), history)
    out = blockers
    for part in (sessions, stuck, ran.withColumnRenamed("session_id", "blocker")):
        out = join_on(out, part, [*SNAP, "blocker"], "left")
    return out.select(
        *SNAP, F.col("blocker").alias("session_id"), F.coalesce("_sessions", F.lit(0)).cast("bigint").alias("waiting_sessions"),
        F.coalesce("_jobs", F.lit(0)).cast("bigint").alias("ddl_jobs"), F.coalesce("statements", F.array().cast("array<string>")).alias("statements"),
    )


def _cut(df: DataFrame, flag: str) -> tuple[DataFrame, bool]:
    """One round of an iterative job, stored so that a lost executor replays that round only; and whether any row has ``flag`` set."""
    out = saved(df)
    return out, not out.filter(flag).isEmpty()


def wait_graph_labels(edges: DataFrame) -> DataFrame:
    """Component and chain depth of every transaction of the wait graph: ``(cluster, snapshot_ts, trx, component_id, depth)``.

    Two iterations share each round, one equi-join of the edges with the
    node states on ``(cluster, snapshot_ts, trx)`` and one aggregation:

    * min-label propagation over the undirected graph: each node takes the
      smallest label among itself and its neighbours, so ``component_id`` is
      the smallest transaction of its connected component;
    * peeling from the roots (Kahn's algorithm on wait-for edges): a waiter is
      resolved once every holder it waits on is resolved, at one more than
      their deepest.  Roots (transactions waiting on nobody) have depth 0;
      transactions on, or waiting into, a cycle keep a NULL depth.

    It stops when neither changes, after max(diameter, deepest chain) + 1 rounds
    at most, however many that are.
    """
    und = edges.select(
        *SNAP, F.col("waiter_trx_id").alias("trx"), F.col("holder_trx_id").alias("dst"), F.lit(False).alias("_to_waiter")
    ).unionByName(
        edges.select(*SNAP, F.col("holder_trx_id").alias("trx"), F.col("waiter_trx_id").alias("dst"), F.lit(True).alias("_to_waiter"))
    )
    # The edges never change: hash them once by the join key and keep them, so
    # each round's join shuffles only the node states, never the edge list.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    und = saved(und.repartition(parts, *SNAP, "trx"))
    out_degree = und.groupBy(*SNAP, "trx").agg(F.count_if(~F.col("_to_waiter")).alias("_out"))
    state = saved(out_degree.select(
        *SNAP, "trx", "_out", F.col("trx").alias("component_id"),
        F.when(F.col("_out") == 0, F.lit(0)).alias("depth"),
    ))
    while True:
        from_resolved_holder = F.col("_to_waiter") & F.col("depth").isNotNull()
        msgs = join_on(und, state.select(*SNAP, "trx", "component_id", "depth"), [*SNAP, "trx"]).groupBy(
            *SNAP, F.col("dst").alias("trx")
        ).agg(
            F.min("component_id").alias("_nb"),
            F.count_if(from_resolved_holder).alias("_n"),
            F.max(F.when(from_resolved_holder, F.col("depth"))).alias("_d"),
        )
        j = join_on(state, msgs, [*SNAP, "trx"], "left")
        new_depth = F.coalesce(F.col("depth"), F.when((F.col("_out") > 0) & (F.col("_n") == F.col("_out")), F.col("_d") + 1))
        nxt = j.select(
            *SNAP, "trx", "_out",
            F.least("component_id", F.coalesce("_nb", "component_id")).alias("component_id"),
            new_depth.alias("depth"),
            (F.coalesce(F.col("_nb") < F.col("component_id"), F.lit(False)) | (F.col("depth").isNull() & new_depth.isNotNull())).alias("_changed"),
        )
        nxt, changed = _cut(nxt, "_changed")
        state = nxt
        if not changed:
            break
    return state.select(*SNAP, "trx", "component_id", "depth")


def _longest_ways(graph: DataFrame) -> DataFrame:
    """Longest way from any unsettled waiter of each component to a root, visiting no transaction twice: ``_way``.

    ``graph`` has the edges of the components' unsettled waiters: ``depth`` is that
    of a settled holder (whose ways never lead back), else null.  Ways start where
    they leave the unsettled part and grow by one waiter a round.  Those that
    visit the same transactions and end at the same one are kept once, as they
    grow alike.  In the worst case, a densely linked cycle, their number still
    doubles with every transaction.
    """
    parts = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graph = saved(graph.repartition(parts, *SNAP, "holder_trx_id"))
    behind = graph.filter("depth is null").select(*SNAP, "waiter_trx_id", "holder_trx_id")
    ways, growing = _cut(
        graph.filter("depth is not null").groupBy(*SNAP, "component_id", F.col("waiter_trx_id").alias("holder_trx_id"))
        .agg((F.max("depth") + 1).alias("_way"))
        .withColumns({"_seen": F.array("holder_trx_id"), "_grows": F.lit(True)}), "_grows",
    )
    while growing:
        longer = (
            join_on(behind, ways.filter("_grows"), [*SNAP, "holder_trx_id"])
            .filter(~F.array_contains("_seen", F.col("waiter_trx_id")))
            .groupBy(*SNAP, "component_id", F.col("waiter_trx_id").alias("holder_trx_id"), F.array_sort(F.array_append("_seen", F.col("waiter_trx_id"))).alias("_seen"))
            .agg((F.max("_way") + 1).alias("_way")).withColumn("_grows", F.lit(True))
        )
        # one row per component carries the longest way so far
        longest = ways.groupBy(*SNAP, "component_id").agg(F.max("_way").alias("_way")).withColumn("_grows", F.lit(False))
        nxt, growing = _cut(longer.unionByName(longest, allowMissingColumns=True), "_grows")
        ways = nxt
    return ways.groupBy(*SNAP, "component_id").agg(F.max("_way").alias("_way"))


def _large_wait_components(edges: DataFrame) -> DataFrame:
    """``lock_wait_components`` of snapshots whose edges must not meet in one task, by joins.

    Chains that pass through a cycle are followed transaction by transaction,
    which only components with both a cycle and a root need, and only for their
    transactions on or behind a cycle.
    """
    edges = saved(edges)
    nodes = wait_graph_labels(edges)
    comp = nodes.select(*SNAP, "trx", "component_id")
    per = nodes.groupBy(*SNAP, "component_id").agg(
        F.count(F.lit(1)).alias("trx_count"),
        F.count_if(F.col("depth") == 0).alias("root_count"),
        F.bool_or(F.col("depth").isNull()).alias("has_cycle"),
        F.max("depth").alias("_max_depth"),
    )
    ecount = join_on(edges, comp.withColumnRenamed("trx", "waiter_trx_id"), [*SNAP, "waiter_trx_id"]).groupBy(
        *SNAP, "component_id"
    ).agg(F.count(F.lit(1)).alias("edge_count"))
    both = per.filter("has_cycle and root_count > 0").select(*SNAP, "component_id")
    unsettled = join_on(nodes.filter("depth is null"), both, [*SNAP, "component_id"], "left_semi").select(
        *SNAP, "component_id", F.col("trx").alias("waiter_trx_id")
    )
    graph = join_on(join_on(edges, unsettled, [*SNAP, "waiter_trx_id"]), nodes.select(*SNAP, F.col("trx").alias("holder_trx_id"), "depth"), [*SNAP, "holder_trx_id"])
    j = join_on(join_on(per, ecount, [*SNAP, "component_id"]), _longest_ways(graph), [*SNAP, "component_id"], "left")
    return j.select(
        *SNAP, "component_id", "trx_count", "edge_count", "root_count", "has_cycle",
        F.when(F.col("root_count") > 0, F.greatest("_max_depth", "_way")).cast("int").alias("max_depth"),
    )


#: Distinct wait edges of one snapshot that are looked at in one task, at most.
LOCAL_EDGES = 100_000

COMPONENT = {"component_id": "long", "trx_count": "long", "edge_count": "long", "root_count": "long", "has_cycle": "boolean", "max_depth": "int"}


def lock_wait_components(waits: DataFrame, local_edges: int = LOCAL_EDGES) -> DataFrame:
    """Connected wait graphs per snapshot: size, distinct edges, roots, whether they hold a cycle, deepest chain.

    ``max_depth`` is the longest chain of distinct waiters that ends at a root;
    NULL when the component has no root.

    A snapshot's graph is small: it has as many edges as transactions wait at
    that moment.  So each is solved in one piece, thousands to a batch.  Graphs
    of more than ``local_edges`` edges are solved by joins instead.
    """
    edges = wait_edges(waits)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(c, ts, *part) for c, ts, g in batch.itertuples(index=False) for part in wait_components(zip(g[::2].tolist(), g[1::2].tolist()))]
            found = pd.DataFrame(rows, columns=[*SNAP, *COMPONENT])
            yield found.astype({"max_depth": "Int64"})

    sizes = edges.groupBy(*SNAP).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.filter(F.col("_n") > local_edges).select(*SNAP)
    any_large = not large.isEmpty()
    small = join_on(edges, large, SNAP, "left_anti") if any_large else edges
    pairs = F.flatten(F.collect_list(F.array("waiter_trx_id", "holder_trx_id")))
    out = small.groupBy(*SNAP).agg(pairs.alias("_graph")).mapInPandas(
        solved, "cluster string, snapshot_ts timestamp, " + ", ".join(f"{name} {kind}" for name, kind in COMPONENT.items())
    )
    if any_large:
        out = out.unionByName(_large_wait_components(join_on(edges, large, SNAP, "left_semi")))
    return out


# Layout of a waited-on key (hex): "74" ('t'), the table id as 8 big-endian bytes with the sign
# bit flipped, then "5F72" ('_r') for a row or "5F69" ('_i') for an index entry.
TABLE_KEY_RE = r"^74[0-9A-F]{16}5F(72|69)"
SIGN_FLIP = "9223372036854775808"


def key_table(key_col: str = "key") -> tuple[F.Column, F.Column]:
    """Table id and key kind (``row``, ``index`` or ``other``) decoded from a hex lock key.

    Keys that do not follow the table-key layout get a NULL table id and kind ``other``.
    """
    k = F.upper(F.col(key_col))
    ok = k.rlike(TABLE_KEY_RE)
    tid = (F.conv(F.substring(k, 3, 16), 16, 10).cast("decimal(20,0)") - F.lit(SIGN_FLIP).cast("decimal(20,0)")).cast("bigint")
    kind = F.when(ok & (F.substring(k, 19, 4) == "5F72"), "row").when(ok, "index").otherwise("other")
    return F.when(ok, tid), kind


def lock_hot_tables(waits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tables per cluster whose rows are waited on most often (a hot-table report).

    Waits are the distinct lock-wait rows (snapshot, waiter, holder, key); the
    table comes from the waited-on key.  Per table: waits on row and index keys,
    distinct keys, distinct waiting transactions, snapshots with waits, the most
    transactions waiting on it in one snapshot, and the first and last such
    snapshot.  Ranked by waits, then table id; keys of another layout form one
    group with a NULL table id.  Both aggregations combine map-side, and the
    top-``k`` cut is applied per partition before the ranking shuffle, so a hot
    table or cluster never gathers its rows in one task.
    """
    tid, kind = key_table("key")
    w = waits.distinct().select(*SNAP, "trx_id", "key", tid.alias("table_id"), kind.alias("key_kind"))
    per_table = w.groupBy("cluster", "table_id").agg(
        F.count(F.lit(1)).alias("waits"),
        F.count_if(F.col("key_kind") == "row").alias("row_key_waits"),
        F.count_if(F.col("key_kind") == "index").alias("index_key_waits"),
        F.count_distinct("key").alias("keys"),
        F.count_distinct("trx_id").alias("waiting_trx"),
        F.count_distinct("snapshot_ts").alias("snapshots"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )
    peak = w.groupBy("cluster", "table_id", "snapshot_ts").agg(F.count_distinct("trx_id").alias("_n")).groupBy(
        "cluster", "table_id"
    ).agg(F.max("_n").alias("peak_waiting_trx"))
    j = join_on(per_table, peak, ["cluster", "table_id"], null_safe=("table_id",))
    rank = Window.partitionBy("cluster").orderBy(F.col("waits").desc(), F.col("table_id").asc_nulls_last())
    return (
        j.withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= k)
        .select(
            "cluster", "rank", "table_id", "waits", "row_key_waits", "index_key_waits", "keys", "waiting_trx",
            "snapshots", "peak_waiting_trx", "first_seen", "last_seen",
        )
    )
