"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is ``c`` times its size has every document taken ``c``
times on average: ``floor(c)`` times for sure, and once more with probability
``c - floor(c)``.  Drawing each document by itself would leave a source well off
its target.  Instead two documents at a time trade probability, weighed by their
sizes, until one of them is certain; the words the pair is expected to give stay
the same.  What one undecided document per group is left with is settled in the
next level of a tree over the groups, so a source misses its target by less than
one, usually short, document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.running import running_totals
from fleetscope.llm.common import saved

#: Documents that one task settles at a time, about, and groups joined at each level of the tree.
GROUP_ROWS, FAN_IN = 20_000, 16
#: Draws at the root of the tree; the one that misses the target least counts, which matters to sources of few documents.
TRIES = 16


def capped_targets(sources: DataFrame, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets share ``total`` times all sizes by weight.  None exceeds ``most``
    times its source's size: what is above goes to the others by weight, until
    none is above.  In the end a target is ``min(most * size, level * weight)``,
    and only the level passes through the driver.  A source without words gets 0.
    """
    room, share = most * F.col("source_size"), F.col("weight").cast("double")
    want = total * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = room <= F.lit(level) * share
        taken, weight = sources.agg(F.coalesce(F.sum(F.when(full, room)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, share)), F.lit(0.0))).first()
        if not weight:
            level = float("inf")
            break
        before, level = level, max(level, (want - taken) / weight)
    return sources.withColumn("target", F.least(room, F.when(share > 0, F.lit(level) * share).otherwise(0.0)))


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Adds ``weight`` to one row per ``source``: the numbers of ``cycle`` in turn, by code point, null last."""
    ordered = running_totals(
        sources.withColumn("_last", F.col("source").isNull()).withColumn("_one", F.lit(1)), [], ["_last", "source"], "_one", "_sum", "_no"
    )
    weights = F.array(*[F.lit(w) for w in cycle])
    return ordered.withColumn("weight", weights[((F.col("_no") - 1) % len(cycle)).cast("int")]).drop("_last", "_one", "_sum", "_no")


def settle(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Chances after pivotal rounding in the given order: all 0 or 1, but for one at most unless ``last``.

    ``sizes`` are positive.  The sum of ``sizes * chances`` stays as it was, up to
    the rounding of the last undecided one.
    """
    p, size = chances.tolist(), sizes.tolist()
    draws = rng.random(len(p) + 1).tolist()
    i = -1
    for j in range(len(p)):
        if p[j] <= 1e-12 or p[j] >= 1 - 1e-12:
            p[j] = float(round(p[j]))
            continue
        if i < 0:
            i = j
            continue
        up = min((1 - p[i]) * size[i], p[j] * size[j])
        down = min(p[i] * size[i], (1 - p[j]) * size[j])
        move = up if draws[j] * (up + down) < down else -down
        p[i] += move / size[i]
        p[j] -= move / size[j]
        open_ = [k for k in (i, j) if 1e-9 < p[k] < 1 - 1e-9]
        for k in {i, j} - set(open_):
            p[k] = float(round(p[k]))
        i = open_[0] if open_ else -1
    if last and i >= 0:
        p[i] = float(draws[-1] < p[i])
    return np.array(p)


def _settler(seed: int, groups: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rounds the chances ``_p`` of one group of a source; the draws depend on the group alone."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=[False, True], kind="stable", ignore_index=True)
        source = rows["source"].iloc[0]
        rng = np.random.default_rng([seed, groups, int(rows["_group"].iloc[0]), *(source or "").encode()])
        p, sized = rows["_p"].to_numpy(copy=True), rows["size"].to_numpy() > 0
        size, before = rows["size"].to_numpy()[sized], p[sized]
        tries = [settle(size, before, rng, last) for _ in range(TRIES if last else 1)]
        p[sized] = min(tries, key=lambda after: abs(size @ (after - before)))
        return rows.assign(_p=p)

    return work


def copies_to_take(items: DataFrame, seed: int = 42, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``copies`` (how often to take each row) to ``items`` of ``key, source, size, source_size, target``.

    Rows are dealt to groups of about ``group_rows`` by source and a hash of the
    key, so a source of any size is settled by many tasks.  In each group the
    largest go first, which leaves a short one undecided.  Reruns give the same.
    Rows of size 0 are taken ``floor`` of their mean number of times.
    """
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = items.withColumn("_sure", F.floor(mean)).withColumn("_p", F.when(F.col("size") > 0, mean - F.floor(mean)).otherwise(0.0))
    groups = 1
    while groups * group_rows < rows.count():
        groups *= FAN_IN
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(groups)).cast("int"))
    schema, done = rows.schema, None
    while True:
        last = groups == 1
        settled = saved(rows.groupBy("source", "_group").applyInPandas(_settler(seed, groups, last), schema))
        sure = settled if last else settled.filter("_p in (0, 1)")
        done = sure if done is None else done.union(sure)
        if last:
            return done.withColumn("copies", (F.col("_sure") + F.col("_p")).cast("int")).drop("_sure", "_p", "_group")
        groups //= FAN_IN
        rows = settled.filter("_p not in (0, 1)").withColumn("_group", (F.col("_group") % groups).cast("int"))


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, key: Column, source_col: str = "source", text_col: str = "text",
    total: float = 1.5, most: float = 2.0, cycle: tuple[int, ...] = (3, 1, 2), seed: int = 42,
) -> DataFrame:
    """``key, source, size, source_size, target, copies`` of every document, the mix taking each ``copies`` times.

    Sizes are words; keys come back as text.  A null source is a source like any other.  Rows with equal
    keys get a decision each.  Texts are read once, where they lie.
    """
    items = saved(docs.select(key.cast("string").alias("key"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size")))
    sizes = saved(items.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = saved(capped_targets(saved(cycled_weights(sizes, cycle)), total, most)).withColumnRenamed("source", "_source")
    known = items.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, F.col("source").eqNullSafe(F.col("_source")))
    return copies_to_take(known.select("key", "source", "size", "source_size", "target"), seed)
