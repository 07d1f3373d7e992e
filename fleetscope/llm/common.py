"""What several corpus operators share: table reads, folds, document keys and lineage cuts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import ensure_checkpoint_dir, scratch_path
from fleetscope.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row is in, by the CRC-32 of its id as text; -1 for a null id."""
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(crc % folds, F.lit(-1)).cast("int")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, where every executor can read it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as Parquet to the shared checkpoint folder; takes less room there than ``saved``."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Text that identifies a document: its id, or a hash of its text where the id is null.

    Rows that repeat a document whole get the same key.
    """
    return F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.hex(F.xxhash64(text_col))))


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
