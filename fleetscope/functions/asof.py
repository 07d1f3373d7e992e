"""As-of joins: for each row, the state that was current at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import join_on
from fleetscope.session import ensure_checkpoint_dir


def _last(col: str) -> Column:
    return F.last(col, ignorenulls=True)


def _first(col: str) -> Column:
    return F.first(col, ignorenulls=True)


def current_at(rows: DataFrame, states: DataFrame, keys: list[str], time: str, state_id: str, alias: str = "state_id") -> DataFrame:
    """``rows`` with the ``state_id`` of the state current at their ``time``, as ``alias``.

    That is the latest of ``states`` with the same ``keys`` at or before the
    time, or the earliest after it if there is none before; of several at one
    time, the one with the largest id.  NULL if the keys have no state; states
    with a NULL key, time or id count for nothing.

    Both sides are sorted together by keys and time over all partitions, so a
    key with a large share of the rows spreads over many tasks.  Each partition
    then only needs the nearest state of the partitions beside it, which comes
    from one small row per partition and key.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    known = states.dropna(subset=[*keys, time, state_id]).groupBy(*keys, time).agg(F.max(state_id).alias("_state"))
    both = rows.select(*keys, time, F.struct(*rows.columns).alias("_row")).unionByName(known, allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in [*keys, time]]
    ranged = both.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    within = Window.partitionBy("_part", *keys).orderBy(F.col(time).asc_nulls_first(), F.col("_state").isNull())
    upto, onward = within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(0, Window.unboundedFollowing)
    ends = ranged.filter(F.col("_state").isNotNull()).groupBy("_part", *keys).agg(F.max_by("_state", time).alias("_newest"), F.min_by("_state", time).alias("_oldest"))
    # every partition that holds a key, also those without a state of it
    parts = join_on(ranged.select("_part", *keys).distinct(), ends, ["_part", *keys], "left")
    beside = Window.partitionBy(*keys).orderBy("_part")
    carried = parts.select(
        "_part", *keys, _last("_newest").over(beside.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        _first("_oldest").over(beside.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    near = ranged.withColumns({"_own_before": _last("_state").over(upto), "_own_after": _first("_state").over(onward)}).filter(F.col("_row").isNotNull())
    found = join_on(near, carried, ["_part", *keys], "left", null_safe=tuple(keys))
    return found.select("_row.*", F.coalesce("_own_before", "_before", "_own_after", "_after").alias(alias))
