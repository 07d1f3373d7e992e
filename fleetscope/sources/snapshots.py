"""Stored results: replacement per key in one step, tolerant reads and append-only history.

Results are logs under ``<root>/<name>`` (``ResultLog``), partitioned by a key such
as ``cluster``.  Publishing adds the new rows of the keys just collected, which
count from the moment they are complete and for all keys at once; every other
key keeps its rows.  A key whose new result is empty gets a single marker row
that readers drop, so a stale result can never survive an empty collection.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetscope.functions import bytes_text, join_on
from fleetscope.sources.result_log import ResultLog, newest_of

MARKER = "_empty_partition"


def _keys_frame(spark: SparkSession, column: str, dtype, keys) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(column).cast(dtype)).distinct()
    return spark.createDataFrame([(k,) for k in keys], StructType([StructField(column, dtype)]))


def _log(path: str, column: str, column_type: str) -> ResultLog:
    return ResultLog(path, newest_of(column), partition_by={column: column_type})


def publish_partitions(result: DataFrame, root: str, name: str, column: str, collected: Iterable | DataFrame | None = None) -> str:
    """Replace the rows of ``collected`` keys in ``<root>/<name>`` with ``result``'s rows.

    ``collected`` is a list of keys or a one-column DataFrame; ``None`` means
    the keys present in ``result``.  Rows of other keys are ignored.  Returns
    the table path.
    """
    spark = result.sparkSession
    path = os.path.join(root, name)
    dtype = result.schema[column].dataType
    rows = result
    parts = [rows.withColumn(MARKER, F.lit(False))]
    cached = None
    if collected is not None:
        # the result feeds both its rows and the set of keys that have rows: compute it once
        result = cached = result.persist()
        keys = _keys_frame(spark, column, dtype, collected)
        rows = join_on(result, keys, [column], "left_semi")
        empty = join_on(keys, result.select(column).distinct(), [column], "left_anti")
        blank = empty.select(*[
            F.col(column) if f.name == column else F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields
        ]).withColumn(MARKER, F.lit(True))
        parts = [rows.withColumn(MARKER, F.lit(False)), blank]
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    try:
        # a few files per key; adaptive execution splits a key holding many rows
        _log(path, column, dtype.simpleString()).append(out.hint("rebalance", column))
    finally:
        if cached is not None:
            cached.unpersist()
    return path


def read_partitions(
    spark: SparkSession, root: str, name: str, column: str, schema: StructType | None = None, column_type: str = "string"
) -> DataFrame:
    """Read ``<root>/<name>`` back: unreadable files are skipped, a missing table is empty.

    The partition column is read as ``column_type``, never guessed from its
    values, so a cluster called ``007`` keeps its name.
    """
    df = _log(os.path.join(root, name), column, column_type).latest(spark)
    if df is None:
        if schema is None:
            schema = StructType([StructField(column, StringType())])
        return spark.createDataFrame([], schema)
    if MARKER in df.columns:
        df = df.filter(~F.col(MARKER)).drop(MARKER)
    cols = [column] + [c for c in df.columns if c != column]
    df = df.select(*cols)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def publish_cluster_snapshot(result: DataFrame, clusters, root: str, name: str) -> str:
    """Store a collector's result so each collected cluster's partition replaces its previous one."""
    return publish_partitions(result, root, name, "cluster", clusters)


def read_cluster_snapshots(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Every cluster's stored result of ``name``."""
    return read_partitions(spark, root, name, "cluster", schema)


def size_history_rows(tables: DataFrame, as_of) -> DataFrame:
    """Time-stamped table sizes, raw and formatted, one per catalog row."""
    data = F.coalesce("data_length", F.lit(0)).cast("bigint")
    index = F.coalesce("index_length", F.lit(0)).cast("bigint")
    return tables.select(
        F.lit(as_of).cast("timestamp").alias("captured_at"), "cluster", "table_schema", "table_name",
        F.col("data_length").alias("data_bytes"), F.col("index_length").alias("index_bytes"),
        (data + index).alias("total_bytes"), bytes_text(data + index).alias("total_text"),
    )


def append_size_history(tables: DataFrame, as_of, root: str, name: str = "size_history") -> str:
    """Append sizes at ``as_of`` to a history partitioned by day; rerunning one ``as_of`` replaces it.

    Each run owns the partition ``day=<date>/batch=<epoch micros>``, so the
    history keeps earlier appends and a repeated run never duplicates rows.
    """
    rows = size_history_rows(tables, as_of)
    rows = rows.withColumn("day", F.to_date("captured_at")).withColumn("batch", F.unix_micros("captured_at"))
    path = os.path.join(root, name)
    rows.hint("rebalance", "day", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day", "batch"
    ).parquet(path)
    return path


def read_size_history(spark: SparkSession, root: str, name: str = "size_history") -> DataFrame:
    df = spark.read.option("ignoreCorruptFiles", "true").parquet(os.path.join(root, name))
    return df.select("captured_at", "cluster", "table_schema", "table_name", "data_bytes", "index_bytes", "total_bytes", "total_text")
