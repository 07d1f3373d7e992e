"""Connected components of a large graph, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import ensure_checkpoint_dir


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free hash of the edges: equal only if the edges did not change."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(keys, node, component)`` for every node of ``edges``; ``component`` is the smallest node reachable.

    ``edges`` are undirected pairs of the columns ``a`` and ``b`` (one orderable
    type); ``keys`` separate graphs that share a table.  Rows with a null node
    are no edges; repeated edges and self-loops do no harm.

    Each round turns the edges towards smaller nodes twice: every node first
    links its larger neighbours, then its smaller ones, to the smallest node it
    knows.  Paths shrink geometrically, and it ends when the edges are stars
    around the smallest nodes.  A busy node is never gathered: its smallest
    neighbour comes from an aggregation with partial results, and the join that
    brings it back can be split by adaptive execution.  Every round is written
    to the shared checkpoint folder, so a lost executor repeats one round only.
    """
    on = [*keys, "u"]
    same = edges.select(*keys, F.col(a).alias("u"), F.col(b).alias("v")).dropna(subset=["u", "v"])
    nodes = same.select(*keys, "u").union(same.select(*keys, F.col("v").alias("u"))).distinct()

    def turned(e: DataFrame) -> DataFrame:
        return e.select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))

    links = _saved(turned(same.filter("u <> v")).distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(*on).agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, on).filter("v > u").select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy(*on).agg(F.min("v").alias("m"))
        small = large.join(least, on).filter("v <> m").select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
        links = _saved(small.union(least.select(*keys, "u", F.col("m").alias("v"))).distinct())
        before, now = now, _state(links)
    return (
        nodes.join(links.groupBy(*on).agg(F.min("v").alias("v")), on, "left")
        .select(*keys, F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
    )
