"""Allowing and blocking URLs by host and path rules: a sort-merge range join, with DataFrame functions only.

Written with its host reversed (``example.net/en/`` as ``net.example/en/``), a
rule is a prefix, and the keys that start with it are an interval.  Such
intervals are nested or apart.  All URLs and both ends of all intervals are
sorted together, and a sweep keeps the stack of rules that are open: a running
sum gives its height, and the rule on top is the last one that opened at that
height.  The sweep runs in all partitions at once; what was open at the start of
each comes from a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """What is between ``://`` and the path, with A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """The path up to ``?`` or ``#``; empty like the host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(reversed_host: Column, path: Column) -> Column:
    return F.concat(reversed_host, F.lit("\0"), path).cast("binary")


def _stack_tops(events: DataFrame) -> DataFrame:
    """``site`` and the innermost open ``rule`` of each URL key in ``events``.

    Events have a ``key``; ``step`` 1 opens a rule, -1 closes one and 0 is a URL.
    ``tie`` spreads equal keys of many URLs over partitions.
    """
    order = ["key", "turn", "tie"]
    rows = saved(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # height of the stack where each partition begins: one row per partition
    steps = rows.groupBy("part").agg(F.sum("step").alias("step"))
    begins = steps.select("part", F.coalesce(F.sum("step").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begin"))
    upto = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    high = rows.join(F.broadcast(begins), "part").withColumn("height", F.col("begin") + F.sum("step").over(upto))
    opened = F.when(F.col("step") == 1, F.col("rule"))
    same = Window.partitionBy("part", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = high.withColumn("top", F.last(opened, ignorenulls=True).over(same)).filter("step = 0 and height > 0")
    # rules still open from earlier partitions: as many rows per partition as the stack is high there
    last = high.filter("step = 1").groupBy("part", "height").agg(F.max_by("rule", "key").alias("rule"))
    asked = begins.filter("begin > 0").select("part", F.explode(F.sequence(F.lit(1).cast("long"), "begin")).alias("height"))
    earlier = Window.partitionBy("height").orderBy("part", "asks").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        last.withColumn("asks", F.lit(1)).unionByName(asked.withColumn("asks", F.lit(0)), allowMissingColumns=True)
        .withColumn("carried", F.last("rule", ignorenulls=True).over(earlier)).filter("asks = 0").select("part", "height", "carried")
    )
    return inside.join(carried, ["part", "height"], "left").select("site", F.coalesce("top", "carried").alias("rule"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """All columns of ``urls`` with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``.

    ``rules`` have ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; of several the longest
    (host and path together, then host) decides, and of rules for one host and
    path the first verdict by alphabet.  ``default`` holds where none fits, also
    for null URLs.  Repeated URLs are judged once.  Columns of ``urls`` with a name
    of the result are replaced.
    """
    own = urls.withColumns({"host": url_host(url_col), "path": url_path(url_col)}).drop("rule", "verdict")
    sites = own.filter("host <> ''").select("host", "path").distinct()
    names = F.reverse(F.split("host", r"\."))
    site = F.struct("host", "path")
    # the host itself and each domain above it: a rule on any of them may fit
    levels = F.transform(F.sequence(F.lit(1), F.size("names")), lambda n: F.array_join(F.slice("names", 1, n), "."))
    points = sites.withColumn("names", names).select(site.alias("site"), F.explode(levels).alias("level"), "path").select(
        _key(F.col("level"), F.col("path")).alias("key"), F.lit(1).alias("turn"), F.xxhash64("site").alias("tie"), F.lit(0).alias("step"), "site"
    )
    written = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), F.col("verdict")
    )
    known = rules.dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    begin = _key(F.array_join(names, "."), F.col("path"))
    opens = known.select(begin.alias("key"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("tie"), F.lit(1).alias("step"), written.alias("rule"))
    # 0xFF sorts behind every byte that text can have
    closes = opens.withColumns({"key": F.concat("key", F.unhex(F.lit("FF"))), "turn": F.lit(2), "step": F.lit(-1)})
    events = points.unionByName(opens, allowMissingColumns=True).unionByName(closes, allowMissingColumns=True)
    judged = _stack_tops(events).groupBy("site").agg(F.max("rule").alias("found")).select(F.col("site.host").alias("_h"), F.col("site.path").alias("_p"), "found")
    joined = own.join(judged, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p")), "left")
    return joined.withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))}).drop("_h", "_p", "found")
