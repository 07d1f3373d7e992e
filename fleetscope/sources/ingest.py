"""Validated loading of raw telemetry files into clean, partitioned tables.

Each run reads only files it has not loaded before (a file stream remembers
them), tags rows that fail validation with a reason and writes them to a
quarantine table, drops rows that repeat one in the same files or one loaded
earlier, and adds the rest, partitioned for pruning.  Rows are compared by a
hash that is stored with them, and only with those of the same days.  Every load
writes its own partitions, so one that is stopped and run again replaces what it
wrote, and a run without new files changes nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.sources.schemas import METRIC_SAMPLES, SLOW_LOG
from fleetscope.sources.tables import stream_files

SLOW_LOG_COLUMNS = ["cluster", "day", "instance", "time", "digest", "plan_digest", "query_time", "succ", "is_internal", "query"]
METRIC_COLUMNS = ["metric", "day", "time", "cluster", "instance", "value", "device", "mountpoint", "fstype", "mode", "type", "quantile"]
#: Files read at a time; a long history is loaded in several steps.
FILES_PER_LOAD = 10_000
DIGEST_RE = r"^[0-9a-f]{64}$"


def _write(df: DataFrame, path: str, partitions) -> None:
    """Write ``df`` partitioned by ``partitions``, replacing only the partitions it holds.

    The rebalance hint groups each partition's rows into few tasks before the
    write, so a directory gets a few large files instead of one file per
    upstream task; adaptive execution splits a directory that holds a large
    share of the rows (a hot cluster or day) across several tasks.
    """
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
    )


def slow_log_problem() -> F.Column:
    """Why a slow-log row is unusable, or NULL when it is fine."""
    qt = F.col("query_time")
    return (
        F.when(F.col("cluster").isNull(), "cluster is null")
        .when(F.col("time").isNull(), "time is null")
        .when(F.col("digest").isNull(), "digest is null")
        .when(~F.col("digest").rlike(DIGEST_RE), "digest is not 64 lower-case hex characters")
        .when(F.isnan(qt) | (qt < 0), "query_time is negative or NaN")
    )


def row_key(columns: list[str]) -> F.Column:
    """SHA-256 of a whole row."""
    return F.sha2(F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with declared partition types; empty if there is none yet."""
    full = StructType(list(schema.fields)).add("row_key", "string").add("day", "date").add("load", "long")
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _load_new_files(spark: SparkSession, source: str, out_root: str, name: str, schema: StructType, problem: F.Column, partitions: list[str]) -> DataFrame:
    path, quarantine = os.path.join(out_root, name), os.path.join(out_root, "quarantine", name)

    def add(batch: DataFrame, load: int) -> None:
        rows = batch.withColumns({"reason": problem, "day": F.to_date("time"), "load": F.lit(load).cast("long")})
        _write(rows.filter(F.col("reason").isNotNull()), quarantine, ["reason", "load"])
        good = rows.filter(F.col("reason").isNull()).drop("reason")
        if load > 0:
            days = [r.day for r in good.select("day").distinct().collect()]
            earlier = _stored(batch.sparkSession, path, schema).filter((F.col("load") < load) & F.col("day").isin(days)).select("row_key")
            good = good.withColumn("row_key", row_key(schema.names)).join(earlier, "row_key", "left_anti")
        else:
            good = good.withColumn("row_key", row_key(schema.names))
        _write(good.dropDuplicates(["row_key"]), path, [*partitions, "load"])

    new = stream_files(spark, source, schema, FILES_PER_LOAD)
    new.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(out_root, "_loads", name)).trigger(availableNow=True).start().awaitTermination()
    return _stored(spark, path, schema)


def ingest_slow_log(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Add new slow-log files under ``source`` to ``<out_root>/slow_log`` (by cluster and day).

    Bad rows go to ``<out_root>/quarantine/slow_log`` with a ``reason``.
    Returns the clean table read back.
    """
    return _load_new_files(spark, source, out_root, "slow_log", SLOW_LOG, slow_log_problem(), ["cluster", "day"]).select(*SLOW_LOG_COLUMNS)


def ingest_metric_samples(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Add new files of metric samples under ``source`` to ``<out_root>/metric_samples`` (by day and metric).

    Samples with a NULL or NaN value are quarantined.  The stored table keeps
    every column; the returned view has the columns the analyses use.
    """
    problem = F.when(F.col("value").isNull() | F.isnan("value"), "value is null or NaN")
    return _load_new_files(spark, source, out_root, "metric_samples", METRIC_SAMPLES, problem, ["day", "metric"]).select(*METRIC_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Quarantined rows of table ``name`` with their ``reason``; empty when nothing was quarantined."""
    schema = {"slow_log": SLOW_LOG, "metric_samples": METRIC_SAMPLES}[name]
    full = StructType(list(schema.fields)).add("day", "date").add("reason", "string")
    try:
        return spark.read.schema(full).parquet(os.path.join(out_root, "quarantine", name))
    except AnalysisException:
        return spark.createDataFrame([], full)
