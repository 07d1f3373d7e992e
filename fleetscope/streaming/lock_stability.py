"""Continuous classification of lock-root sessions over each cluster's last polls.

Wait edges and transactions arrive as two streams of files; a poll is one
``snapshot_ts`` of the transaction table.  Rows may come late by the watermark's
delay, behind the slower of both streams; later ones are dropped, and so are
repeated ones.  A late row can still turn a root into a waiter.  So each
micro-batch is joined with the stored rows of each cluster's last polls, and what
belongs to the last polls then is stored for the next one.  Older rows can never
count again, as the last polls only move forward.  Roots are found by joins on
``(cluster, snapshot_ts, trx_id)``, so no task holds a cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import broadcast_if_small, join_on
from fleetscope.operators.locks import SNAP, lock_roots, recent_polls, root_stability
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.result_log import OwnFolders, ResultLog, newest_of
from fleetscope.sources.tables import stream_table
from fleetscope.streaming.common import run_available

CYCLES = 3
#: Files of each table that one micro-batch reads, at most.
FILES_PER_TRIGGER = 200
#: How much later than the newest row another may come.
WATERMARK = "2 minutes"
END_OF_TIME = "9999-12-31"


def tagged_lock_stream(spark: SparkSession, root: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Wait edges (``kind='w'``: waiter, holder) and transactions (``kind='t'``: id, session) as one stream without late and repeated rows."""
    w = stream_table(spark, root, "lock_waits", files_per_trigger).withWatermark("snapshot_ts", WATERMARK).select(
        *SNAP, F.lit("w").alias("kind"), F.col("trx_id").alias("a"), F.col("current_holding_trx_id").alias("b")
    )
    t = stream_table(spark, root, "trx_snaps", files_per_trigger).withWatermark("snapshot_ts", WATERMARK).select(
        *SNAP, F.lit("t").alias("kind"), F.col("id").alias("a"), F.col("session_id").alias("b")
    )
    return w.unionByName(t).dropDuplicates()


def of_last_polls(rows: DataFrame) -> DataFrame:
    """Distinct tagged rows that can still count: all of a cluster with fewer than ``CYCLES`` polls, else those since the first of its last ones."""
    polls = recent_polls(rows.filter("kind = 't'"), END_OF_TIME, CYCLES)
    since = polls.groupBy("cluster").agg(F.min("snapshot_ts").alias("_since"), F.count(F.lit(1)).alias("_polls"))
    # one row per cluster: broadcast if so, and the rows of a large cluster stay where they are
    known = join_on(rows, broadcast_if_small(since), ["cluster"], "left")
    return known.filter(F.col("_polls").isNull() | (F.col("_polls") < CYCLES) | (F.col("snapshot_ts") >= F.col("_since"))).select(*rows.columns).distinct()


def classified(rows: DataFrame) -> DataFrame:
    """Presence of each root session in its cluster's last polls and its status; a cluster without roots has a row of a null session."""
    waits = rows.filter("kind = 'w'").select(*SNAP, F.col("a").alias("trx_id"), F.col("b").alias("current_holding_trx_id"))
    trx = rows.filter("kind = 't'").select(*SNAP, F.col("a").alias("id"), F.col("b").alias("session_id"))
    roots = lock_roots(waits, trx).filter(F.col("session_id").isNotNull())
    return root_stability(join_on(recent_polls(trx, END_OF_TIME, CYCLES), roots, SNAP, "left").select("cluster", "poll", "session_id"), CYCLES)


def start_lock_stability(spark: SparkSession, root: str, sink: str, checkpoint: str, trigger=None, files_per_trigger: int = FILES_PER_TRIGGER):
    """Start the stream; the rows of the last polls are stored beside its checkpoint, for the next micro-batch only."""
    polls, own, log = f"{checkpoint}_polls", OwnFolders(), ResultLog(sink, newest_of("cluster"))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def folder(i: int) -> str:
            return os.path.join(polls, f"batch_id={i}")

        def stored(i: int) -> DataFrame:
            return session.read.schema(batch.schema).parquet(folder(i))

        own.write(of_last_polls(batch.unionByName(stored(batch_id - 1)) if batch_id else batch), folder(batch_id))
        log.write(classified(stored(batch_id)), batch_id)
        own.remove(session, folder(batch_id - 2))  # this micro-batch may run again, and then needs the one before

    return (
        tagged_lock_stream(spark, root, files_per_trigger).writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_lock_stability(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run over all available snapshots (resuming from the checkpoint); return each cluster's latest classification."""
    use_utc(spark)
    out_root = out_root or scratch_path(spark, "stream_lock_stability")
    sink, ckpt = os.path.join(out_root, "roots"), os.path.join(out_root, "_checkpoint")
    run_available(start_lock_stability(spark, root, sink, ckpt))
    latest = ResultLog(sink, newest_of("cluster")).latest(spark)
    return latest.filter(F.col("session_id").isNotNull()).select(
        "cluster", "session_id", "in_poll_1", "in_poll_2", "in_poll_3", "status"
    )
