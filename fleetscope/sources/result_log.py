"""A log of results that come one after the other and are read as one table.

Streams write a result per micro-batch, collectors one per run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetscope.functions import join_on

#: So many folders of one size are merged into one.
MERGE = 10


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


class OwnFolders:
    """Folders that this object wrote; only these may be removed again."""

    def __init__(self) -> None:
        self.paths: set[str] = set()

    def write(self, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        self.paths.add(path)

    def remove(self, spark: SparkSession, path: str) -> None:
        if path in self.paths:
            fs, p = _file_system(spark, path)
            fs.delete(p, True)
            self.paths.discard(path)


def newest_of(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Combines results so that only each key's newest rows count."""

    def combine(rows: DataFrame) -> DataFrame:
        # an aggregate joined back: no key's rows of all results are gathered in one task
        newest = rows.groupBy(*keys).agg(F.max("_number").alias("_number"))
        return join_on(rows, newest, [*keys, "_number"], null_safe=keys)

    return combine


class ResultLog:
    """Numbered results under ``path``, read as the one table that ``combine`` makes of their rows.

    ``combine`` gets the rows of several results, with the number of each in
    ``_number``, and must allow for combining its own output again.  A single
    result is read as it is.

    A result is a folder ``results=<first>-<last>`` with its number twice.  Ten
    folders of one size are combined into one, so a thousand results are read from some thirty folders at most, and a row is
    written again once for every tenfold of results after it.

    A folder counts once Spark has marked it as complete.  So readers see a result
    whole or not at all, and a writer that stops at any time leaves what was there
    before.  The parts of a merged folder are removed at the next merge, which
    leaves readers time to finish, and only by the object that wrote them; others
    stay where they are, unread.  One writer at a time may add to a log.

    ``partition_by`` names columns, with their types, that the files of a result
    are divided by.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame], merge: int = MERGE, partition_by: dict[str, str] | None = None):
        self.path, self.combine, self.merge, self.own = path, combine, merge, OwnFolders()
        self.partition_by, self.merged_parts = partition_by or {}, []

    def folders(self, spark: SparkSession) -> list[tuple[int, int]]:
        """First and last result of the folders that count: from each result on, the complete folder that reaches furthest."""
        fs, p = _file_system(spark, self.path)
        if not fs.exists(p):
            return []
        reach: dict[int, int] = {}
        for status in fs.listStatus(p):
            range_ = re.fullmatch(r"results=(\d+)-(\d+)", status.getPath().getName())
            if range_ and fs.exists(status.getPath().suffix("/_SUCCESS")):
                first, last = map(int, range_.groups())
                reach[first] = max(last, reach.get(first, 0))
        found, after = [], -1
        for first in sorted(reach):
            if first > after:
                found.append((first, reach[first]))
                after = reach[first]
        return found

    def _folder(self, first: int, last: int) -> str:
        return os.path.join(self.path, f"results={first}-{last}")

    def write(self, df: DataFrame, number: int) -> None:
        """Add result ``number`` (a micro-batch's, in ``foreachBatch``); one that is written again changes nothing that is merged already."""
        spark = df.sparkSession
        if any(first < last and number <= last for first, last in self.folders(spark)):
            return
        self.own.write(df.withColumn("_number", F.lit(number).cast("long")), self._folder(number, number), tuple(self.partition_by))
        size = self.merge
        while (number + 1) % size == 0:
            parts = [f for f in self.folders(spark) if f[0] > number - size]
            merged = self._combined(spark, parts)
            if merged is None:
                return
            self.own.write(merged, self._folder(number + 1 - size, number), tuple(self.partition_by))
            for part in self.merged_parts:
                self.own.remove(spark, self._folder(*part))
            self.merged_parts = parts
            size *= self.merge

    def append(self, df: DataFrame) -> None:
        """Add the next result."""
        folders = self.folders(df.sparkSession)
        self.write(df, folders[-1][1] + 1 if folders else 0)

    def _combined(self, spark: SparkSession, folders: list[tuple[int, int]]) -> DataFrame | None:
        reader = spark.read.option("basePath", self.path).option("ignoreCorruptFiles", "true")
        paths = [self._folder(*f) for f in folders]
        try:
            found = reader.parquet(*paths).schema
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None  # divided results without any row have no file
        # partition columns get their declared types, so that a key called 007 stays as it is
        declared = StructType([StructField(f.name, StructType.fromDDL(f"c {self.partition_by[f.name]}")[0].dataType if f.name in self.partition_by else f.dataType) for f in found])
        rows = reader.schema(declared).parquet(*paths).drop("results")
        return rows if len(folders) == 1 else self.combine(rows)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The table as of the last complete result; None if no result has rows."""
        folders = self.folders(spark)
        table = self._combined(spark, folders) if folders else None
        return None if table is None else table.drop("_number")
