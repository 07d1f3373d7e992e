"""Small, JVM-side column expressions used across the analyses.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIB = 1 << 20
GIB = 1 << 30


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col, dp: int) -> Column:
    """Round to ``dp`` decimals, halves away from zero.

    Spark's ``round`` on a double rounds the shortest decimal text of the value
    HALF_UP, so ``ns / 1e9`` or ``bytes / 2**30`` round as the exact decimal
    would; decimals round exactly.  The result is a double.
    """
    return F.round(_c(col), dp).cast("double")


def exact_sum(col) -> Column:
    """Sum of doubles as exact decimals, so the total does not depend on row order."""
    return F.sum(_c(col).cast("decimal(38,10)"))


def before_last_colon(col) -> Column:
    """Host part of ``host:port`` (everything before the last ``:``)."""
    return F.regexp_extract(_c(col), r"^(.*):[^:]*$", 1)


def before_first_colon(col) -> Column:
    """IP of an ``ip:port`` instance (everything before the first ``:``)."""
    return F.substring_index(_c(col), ":", 1)


def kill_sql(id_col) -> Column:
    """Text of the statement that would end a session; NULL for an unknown id."""
    return F.concat(F.lit("KILL TIDB "), _c(id_col).cast("string"), F.lit(";"))


def one_line(col) -> Column:
    """Replace every line break and tab with a single space."""
    return F.regexp_replace(_c(col), r"[\r\n\t]", " ")


def tso_to_timestamp(col) -> Column:
    """Wall time of a 64-bit hybrid clock value: epoch milliseconds above the low 18 bits."""
    return F.timestamp_millis(F.shiftright(_c(col), 18))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def bytes_text(col) -> Column:
    """Human size in B, KB, MB or GB (1024 steps, largest unit >= 1, 2 decimals)."""
    b = _c(col).cast("double")
    return (
        F.when(b >= GIB, F.format_string("%.2f GB", F.round(b / GIB, 2)))
        .when(b >= MIB, F.format_string("%.2f MB", F.round(b / MIB, 2)))
        .when(b >= 1024, F.format_string("%.2f KB", F.round(b / 1024, 2)))
        .otherwise(F.format_string("%.2f B", F.round(b, 2)))
    )


BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else ``df`` as it is.

    Used for join sides whose size follows the fleet (one row per cluster,
    store or requested table) rather than the data.  Up to ``max_rows + 1`` rows
    are fetched; if that is all, the join gets these rows themselves, so the side
    is computed once and nothing stays cached.  Above the bound the join
    stays a shuffle join, where adaptive execution splits skewed partitions.
    A streaming side is returned unchanged.
    """
    if df.isStreaming:
        return df
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def latest_per(df: DataFrame, keys: list[str], ts: str, as_of=None, alias: str = "latest_ts") -> DataFrame:
    """Rows of ``df`` at the latest ``ts`` (not after ``as_of``) of each ``keys`` group.

    Computed as a small aggregate joined back (the aggregate has one row per
    group, so the join is broadcast by adaptive execution when it is small)
    rather than as a window partitioned by the group, which would put a whole
    group's rows into one task.
    """
    src = df if as_of is None else df.filter(F.col(ts) <= F.lit(as_of).cast("timestamp"))
    latest = src.groupBy(*keys).agg(F.max(ts).alias(alias))
    if list(keys) == ["cluster"]:
        # one row per cluster: bounded by the fleet size, so it is broadcast
        # (after a size check) and a cluster holding a large share of rows
        # never lands in one join task
        latest = broadcast_if_small(latest)
    return src.join(latest, keys).filter(F.col(ts) == F.col(alias)).drop(alias)


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner", null_safe=()) -> DataFrame:
    """Join on ``keys`` keeping one copy of each key column.

    Keys listed in ``null_safe`` match NULL to NULL (``<=>``); Spark still
    plans these as equi-joins (hash or sort-merge), not nested loops.
    """
    keys = list(keys)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"]) if k in null_safe else left[k] == r[f"_r_{k}"]
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")) if how.startswith("full") or how == "outer" else F.col(f"_r_{k}"))
    return out.drop(*[f"_r_{k}" for k in keys])
