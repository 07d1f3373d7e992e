"""Exact de-duplication that keeps wide text columns out of the shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, wide: Iterable[str] = ()) -> DataFrame:
    """Collapse exact repeated rows of ``df``.

    Narrow columns are compared directly.  Each wide text column (statement
    text, plans) is replaced by its SHA-256 digest plus a null marker, so the
    de-duplication shuffle moves 33 bytes per text instead of tens of
    kilobytes.  The wide columns are dropped from the result; callers that need
    text fetch it afterwards for the few rows they keep.

    The shuffle is keyed on every column, so it spreads evenly even when one
    statement digest holds a large share of the rows.
    """
    wide = [c for c in wide if c in df.columns]
    out = df
    for c in wide:
        out = out.withColumn(f"_h_{c}", F.when(F.col(c).isNotNull(), F.sha2(F.col(c), 256)))
    out = out.drop(*wide)
    return out.dropDuplicates().drop(*[f"_h_{c}" for c in wide])
