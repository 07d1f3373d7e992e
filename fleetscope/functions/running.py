"""Ordered running totals that stay balanced however the rows concentrate on one key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import join_on
from fleetscope.session import ensure_checkpoint_dir


def running_totals(
    df: DataFrame, keys: list[str], order: list[str], value: str,
    sum_alias: str = "running_sum", number_alias: str = "running_no",
) -> DataFrame:
    """Adds, per group of ``keys`` in ``order``, the inclusive running sum of ``value`` and the row number.

    A window partitioned by ``keys`` would put a whole group in one task.  Here
    the rows are range-partitioned on ``keys`` then ``order``, so a group
    spreads over as many contiguous partitions as its size needs, and the
    totals are a two-level prefix sum:

    1. per partition and group, the sum and row count (one row per pair);
    2. per group, the totals of the partitions before each one, summed in a
       window over those few rows;
    3. per partition and group, the running values within the partition,
       offset by step 2.

    The range-partitioned rows are checkpointed into the shared checkpoint
    folder first, so partition ids stay fixed across the steps and a lost
    executor re-reads them instead of re-sampling the range bounds.  Rows with
    equal ``keys`` and ``order`` values fall into one partition; their relative
    order (as with any window over ties) is arbitrary.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = df.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    per_part = ranged.groupBy("_part", *keys).agg(
        F.sum(value).alias("_p_sum"), F.count(value).alias("_p_vals"), F.count(F.lit(1)).alias("_p_n")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", *keys,
        F.coalesce(F.sum("_p_sum").over(before), F.lit(0)).alias("_b_sum"),
        F.coalesce(F.sum("_p_vals").over(before), F.lit(0)).alias("_b_vals"),
        F.coalesce(F.sum("_p_n").over(before), F.lit(0)).alias("_b_n"),
    )

    within = Window.partitionBy("_part", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        ranged.withColumn("_w_sum", F.sum(value).over(upto))
        .withColumn("_w_vals", F.count(value).over(upto))
        .withColumn("_w_n", F.row_number().over(within))
    )
    out = join_on(rows, offsets, ["_part", *keys], null_safe=tuple(keys))
    # NULL while every value so far is NULL, as a plain running sum gives
    total = F.when(F.col("_b_vals") + F.col("_w_vals") > 0, F.col("_b_sum") + F.coalesce(F.col("_w_sum"), F.lit(0)))
    return out.withColumn(sum_alias, total).withColumn(number_alias, (F.col("_b_n") + F.col("_w_n")).cast("bigint")).drop(
        "_part", "_b_sum", "_b_vals", "_b_n", "_w_sum", "_w_vals", "_w_n"
    )
