"""Readers for the fleet tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    operators only ever ``select``/``filter`` on top of this plain scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class FleetTables:
    """Lazy accessor for the tables under one root: ``FleetTables(spark, root).slow_log``.

    With ``clusters``, every table is restricted to those clusters (the filter
    reaches the Parquet scan).
    """

    def __init__(self, spark: SparkSession, root: str, clusters=None):
        self.spark = spark
        self.root = root
        self.clusters = list(clusters) if clusters is not None else None

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            df = read_table(self.spark, self.root, name)
            if self.clusters is not None:
                df = df.filter(F.col("cluster").isin(self.clusters))
            return df
        raise AttributeError(name)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files at ``path`` as a stream with a declared schema.

    A single file is streamed from its folder with a file-name filter, since the
    file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with its declared schema."""
    return stream_files(spark, table_path(root, name), TABLES[name], max_files_per_trigger)


def read_system_table(spark: SparkSession, source: str, name: str, schema=None, schemas=(), schema_column: str = "table_schema",
                      options: dict | None = None) -> DataFrame:
    """Scan a system or metric table from Parquet files (``source`` a folder) or JDBC (``source`` a ``jdbc:`` URL).

    ``schemas`` keeps only rows of those database schemas; the filter is
    pushed to the Parquet scan or into the JDBC query.
    """
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", name)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load()
    else:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(os.path.join(source, name))
    if schemas:
        df = df.filter(F.col(schema_column).isin(list(schemas)))
    return df
