"""Running totals split over range partitions equal a one-pass running sum per group."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from fleetscope.functions.running import running_totals


@pytest.fixture
def no_coalesce(spark):
    # keep every range partition, so a hot group really spans several of them
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def _brute(rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "p", "v"])
    out = {}
    for k, g in pdf.groupby("k", dropna=False, sort=False):
        total, seen = 0, 0
        for n, r in enumerate(g.sort_values(["t", "p"]).itertuples(), start=1):
            if not pd.isna(r.v):
                total, seen = total + int(r.v), seen + 1
            out[(None if pd.isna(k) else k, r.t, r.p)] = (total if seen else None, n)
    return out


def test_running_totals_match_brute_force_with_a_hot_group(spark, no_coalesce):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):  # one group holds most rows
        rows.append(("hot", rnd.randrange(500), f"p{i:05d}", rnd.choice([None, 1, 5, 40])))
    for i in range(200):
        rows.append((f"k{i % 7}", rnd.randrange(50), f"q{i:05d}", rnd.randrange(100)))
    rows += [(None, 3, "n1", 10), (None, 1, "n2", None), ("lone", 0, "l1", 9), ("nulls", 0, "z1", None), ("nulls", 1, "z2", None)]
    df = spark.createDataFrame(rows, "k string, t int, p string, v bigint")
    got = running_totals(df, ["k"], ["t", "p"], "v", "run", "no").collect()
    want = _brute(rows)
    assert len(got) == len(rows)
    assert {(r.k, r.t, r.p): (r.run, r.no) for r in got} == want


def test_running_totals_plan_has_no_window_over_the_group_alone(spark):
    df = spark.createDataFrame([("a", 1, "x", 1), ("a", 2, "y", 2)], "k string, t int, p string, v bigint")
    plan = running_totals(df, ["k"], ["t", "p"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "_part" in plan
