"""Comparison of two tables: every kind of difference, and equal ranges that are not read again."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetscope.operators.data_diff import data_diff, unequal_ranges

SCHEMA = "k long, b string, a double, c int"


def test_every_kind_of_difference(spark):
    nan = float("nan")
    source = [(1, "x", 1.0, None), (2, "x", None, 1), (3, "x", nan, 1), (4, None, 1.0, 1), (5, "only", 0.0, 1), (-9, "é", 0.5, 1), (8, "", 1.0, 1)]
    target = [(1, "x", 1.0, None), (2, "x ", 0.0, 1), (3, "x", nan, 2), (4, "", 1.0, 1), (6, "only", 0.0, 1), (-9, "É", 0.5, 1), (8, "", 1.0, 1)]
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (source, target))
    want = {(2, "different", ("a", "b")), (3, "different", ("c",)), (4, "different", ("b",)), (5, "source_only", ()), (6, "target_only", ()), (-9, "different", ("b",))}
    for keys in (["k"], ["k", "c"]):
        found = data_diff(a.fillna(0, ["c"]), b.fillna(0, ["c"]), keys)
        if keys == ["k"]:
            assert {(r.k, r.status, tuple(r.columns)) for r in found.collect()} == want
        else:  # with c in the key, row 3 is another one on each side
            assert {(r.k, r.status) for r in found.collect()} == {(k, s) for k, s, _ in want if k != 3} | {(3, "source_only"), (3, "target_only")}
    swapped = {(r.k, r.status) for r in data_diff(b, a, ["k"]).collect()}
    assert swapped == {(k, {"source_only": "target_only", "target_only": "source_only"}.get(s, s)) for k, s, _ in want}
    assert data_diff(a, a.orderBy(F.desc("k")), ["k"]).count() == 0
    assert data_diff(a.limit(0), b, ["k"]).count() == len(target) and data_diff(a.limit(0), a.limit(0), ["k"]).count() == 0


def test_nulls_that_change_places_differ(spark):
    a = spark.createDataFrame([(1, "x", None, None)], "k long, a string, b string, c string")
    b = spark.createDataFrame([(1, None, "x", None)], "k long, a string, b string, c string")
    assert data_diff(a, b, ["k"]).first().columns == ["a", "b"]


def test_equal_ranges_are_not_read_again(spark, scratch):
    rows = spark.range(-50_000, 50_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    paths = [os.path.join(scratch, name) for name in ("source", "target")]
    rows.write.parquet(paths[0])
    rows.withColumn("v", F.when(F.col("k").isin(17, -40_001), -1).otherwise(F.col("v"))).write.parquet(paths[1])
    source, target = (spark.read.parquet(p) for p in paths)
    ranges = unequal_ranges(source, target, ["k"], fan_bits=4, join_rows=50)
    assert ranges.of(source).count() <= 100
    found = data_diff(source, target, ["k"], fan_bits=4, join_rows=50)
    assert sorted(tuple(r) for r in found.collect()) == [(-40_001, "different", ["v"]), (17, "different", ["v"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(k,-4" in plan
    # keys that are no whole number are compared by ranges of their hash
    texts = [df.withColumn("k", F.col("k").cast("string")) for df in (source, target)]
    assert unequal_ranges(*texts, ["k"], fan_bits=6, join_rows=50).of(texts[0]).count() <= 100
    assert {r.k for r in data_diff(*texts, ["k"], fan_bits=6, join_rows=50).collect()} == {"17", "-40001"}
