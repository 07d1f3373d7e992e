"""Session settings the analyses rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Telemetry timestamps are stored without a zone and mean UTC; day and minute
    truncation, ``to_date`` and epoch conversions must not shift with the
    machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises if the setting is absent: lineage must be cut into storage every
    executor can reach, never a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``DataFrame.checkpoint`` at the shared checkpoint root if nothing else set it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder from then on.

    It is cached only while it is written, as Spark would otherwise compute it twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), "fleetscope", f"{name}-{uuid.uuid4().hex}")


# Settings the jobs are planned for on a large cluster.  Shuffles start with many
# partitions and adaptive execution coalesces them to about the advisory size, so
# one setting serves every scale; skewed join and rebalance partitions are split.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Set ``SCALE_SETTINGS`` (and optionally the starting shuffle partition count) where the session leaves them unset.

    Values the cluster or the caller already chose are kept.  For about 100 TB
    of input a starting count of a few tens of thousands of shuffle partitions
    lets adaptive execution coalesce down rather than spill.
    """
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    return spark
