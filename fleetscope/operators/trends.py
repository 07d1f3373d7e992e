"""Fleet-wide trends over the slow log: daily digest load, latency percentiles, distinct clients.

Aggregations here span clusters.  A hot digest is absorbed by partial
aggregation before the shuffle; percentiles and distinct counts use
mergeable sketches (Greenwald-Khanna quantile summaries, HyperLogLog++), so
no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import distinct_rows, exact_sum, join_on


def _user_rows(slow: DataFrame) -> DataFrame:
    """Distinct non-internal slow-log rows (text compared by digest of its bytes)."""
    return distinct_rows(slow.filter(~F.col("is_internal")), wide=("query", "plan"))


def digest_daily_trend(slow: DataFrame) -> DataFrame:
    """Per digest and UTC day: executions, clusters, total time and its change from the previous calendar day."""
    r = _user_rows(slow).withColumn("day", F.to_date("time"))
    daily = r.groupBy("digest", "day").agg(
        F.count(F.lit(1)).alias("exec_count"),
        F.count_distinct("cluster").alias("clusters"),
        # summed as exact decimals: the total does not change with partitioning or row order
        exact_sum("query_time").cast("double").alias("total_s"),
    )
    prev = daily.select("digest", F.date_add("day", 1).alias("day"), F.col("total_s").alias("prev_total_s"))
    j = join_on(daily, prev, ["digest", "day"], "left")
    return j.select(
        "digest", "day", "exec_count", "clusters", "total_s", "prev_total_s",
        F.when(F.col("prev_total_s") != 0, F.col("total_s") / F.col("prev_total_s")).alias("change_ratio"),
    )


def slow_query_latency_quantiles(slow: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact execution count and approximate p50/p95/p99 latency per digest.

    ``percentile_approx`` returns observed values with rank error at most
    ``1 / accuracy`` of the group size (0.0001 by default).
    """
    r = _user_rows(slow)
    return r.groupBy("digest").agg(
        F.count(F.lit(1)).alias("exec_count"),
        F.percentile_approx("query_time", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("digest", "exec_count", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"))


def distinct_clients_approx(slow: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, and approximate distinct client addresses and users, per cluster and UTC day."""
    r = slow.withColumn("day", F.to_date("time"))
    return r.groupBy("cluster", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("host", rsd).alias("clients"),
        F.approx_count_distinct("user", rsd).alias("users"),
    )
