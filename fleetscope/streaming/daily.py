"""A stored daily summary of slow statements that stays current while the log arrives.

Every micro-batch adds partial sums, which are added up when the summary is read
and, from time to time, when they are merged.  So rows may come in any order and
at any delay: late ones correct days that are stored already.  Repeated rows count
once however far apart they arrive, as a hash of each row is kept by day and new
rows are compared with those of their days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import exact_sum
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.ingest import FILES_PER_LOAD, row_key
from fleetscope.sources.result_log import ResultLog
from fleetscope.sources.schemas import SLOW_LOG
from fleetscope.sources.tables import stream_table
from fleetscope.streaming.common import run_available

KEYS = ["cluster", "day", "digest", "plan_digest"]
SUMS = ["exec_count", "succ_count", "sum_query_time_s", "sum_total_keys", "sum_process_keys"]
HIGHEST = ["max_query_time_s", "max_mem_bytes", "max_disk_bytes", "last_time"]


def added_up(parts: DataFrame) -> DataFrame:
    """One row per cluster, day, statement and plan, from partial sums."""
    values = [F.sum(c).alias(c) for c in SUMS] + [F.max(c).alias(c) for c in HIGHEST]
    sums = parts.groupBy(*KEYS).agg(*values, F.min("first_time").alias("first_time"), F.max("_number").alias("_number"))
    return sums.withColumn("sum_query_time_s", F.col("sum_query_time_s").cast("decimal(38,10)"))


def partial_sums(rows: DataFrame) -> DataFrame:
    """What distinct slow-log rows add to the summary."""
    seconds = F.when(F.isnan("query_time"), 0.0).otherwise(F.col("query_time"))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("exec_count"), F.count_if("succ").alias("succ_count"),
        exact_sum(seconds).cast("decimal(38,10)").alias("sum_query_time_s"), F.max(seconds).alias("max_query_time_s"),
        F.sum("total_keys").alias("sum_total_keys"), F.sum("process_keys").alias("sum_process_keys"),
        F.max("mem_max").alias("max_mem_bytes"), F.max("disk_max").alias("max_disk_bytes"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )


def start_slow_log_daily(spark: SparkSession, root: str, out_root: str, trigger=None, files_per_trigger: int = FILES_PER_LOAD):
    """Start the stream; ``<out_root>/days`` has the partial sums and ``<out_root>/rows`` the hashes of rows that count."""
    days, seen = summary_log(out_root), os.path.join(out_root, "rows")

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        rows = batch.filter(~F.col("is_internal")).select(
            "cluster", F.to_date("time").alias("day"), "digest", "plan_digest", "succ", "query_time", "total_keys", "process_keys",
            "mem_max", "disk_max", "time", row_key(SLOW_LOG.names).alias("row_key"),
        ).dropDuplicates(["row_key"])
        if number:
            of_days = [r.day for r in rows.select("day").distinct().collect()]
            hashes = session.read.schema("row_key string, batch long, day date").parquet(seen)
            rows = rows.join(hashes.filter((F.col("batch") < number) & F.col("day").isin(of_days)), "row_key", "left_anti")
        rows = rows.persist()
        try:
            # a micro-batch that runs again replaces what it wrote
            rows.select("row_key", "day").hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(os.path.join(seen, f"batch={number}"))
            days.write(partial_sums(rows), number)
        finally:
            rows.unpersist()

    return (
        stream_table(spark, root, "slow_log", files_per_trigger).writeStream.foreachBatch(add)
        .option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def summary_log(out_root: str) -> ResultLog:
    return ResultLog(os.path.join(out_root, "days"), added_up)


def stream_slow_log_daily(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Add all slow-log files that are new since the last run to the summary under ``out_root``, and return it."""
    use_utc(spark)
    out_root = out_root or scratch_path(spark, "slow_log_daily")
    run_available(start_slow_log_daily(spark, root, out_root))
    return summary_log(out_root).latest(spark).select(
        *KEYS, "exec_count", "succ_count", F.col("sum_query_time_s").cast("double").alias("sum_query_time_s"), "max_query_time_s",
        "sum_total_keys", "sum_process_keys", "max_mem_bytes", "max_disk_bytes", "first_time", "last_time",
    )
