"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed all input, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
