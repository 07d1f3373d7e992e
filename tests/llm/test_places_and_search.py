"""Shards, URL rules and nearest vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetscope.llm.neighbours import nearest, search, rotation
from fleetscope.llm.shards import shard_documents
from fleetscope.llm.url_rules import judge_urls


def placed(df, shards):
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    return shard_documents(df, size, shards).withColumn("bytes", size).collect()


def test_shards_hold_equal_bytes_and_copies_stay_together(spark):
    rng = random.Random(1)
    texts = [f"{i} " * rng.randint(1, 40) for i in range(3000)] + ["copy"] * 50 + [None, ""]
    rows = placed(spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, slot int"), 8)
    size, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        size[r.shard] += r.bytes
        slots[r.shard].append(r.slot)
    assert max(size) - min(size) < 0.03 * sum(size) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots) and len(rows) == len(texts)
    assert len({r.shard for r in rows if r.text == "copy"}) == 1


def test_a_large_group_of_copies_is_cut(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    rows = placed(df, 10)
    size = [sum(r.bytes for r in rows if r.shard == s) for s in range(10)]
    assert max(size) - min(size) < 0.05 * sum(size) / 10


def test_shards_of_few_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None)], "doc_id long, text string")
    assert len(placed(df, 40)) == 4 and placed(df.limit(0), 40) == []


RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/en/x", "block"), ("org", "/", "allow"),
    ("a.org", "/", "block"), ("a.org", "/p", "allow"), ("a.org", "/p/q/", "block"), ("a.org", "", "block"), ("a.org", "/p", "block"),
]


def verdict(host, path):
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fits:
        return None, "allow"
    best = max(f[:3] for f in fits)
    return best[2], min(f[3] for f in fits if f[:3] == best)


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(2)
    hosts = ["net", "example.net", "b.example.net", "c.b.example.net", "notnet", "a.org", "x.a.org", "aa.org", "org", "o.com", ""]
    paths = ["", "/", "/en/", "/en/x", "/en/xyz", "/p", "/pq", "/p/q/r", "/é\U0010ffff", "/en"]
    parts = [(rng.choice(hosts), rng.choice(paths)) for _ in range(600)]
    urls = [f"HTTPS://{h.upper()}{p}{rng.choice(['', '?a=://b/', '#c'])}" for h, p in parts] + [None, "no-scheme/en/", "", "://"]
    parts += [("", "")] * 4
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got == {i: (h, p, *verdict(h, p)) for i, (h, p) in enumerate(parts)}
    assert judge_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(df, rules.limit(0)).collect()} == {"allow"}


def test_url_sweep_has_no_python(spark):
    df = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    plan = judge_urls(df, spark.sql("select 'net' host, '/' path, 'block' verdict"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 24))
    v = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.standard_normal((1500, 24))).astype(np.float32)
    v[100:140] = v[7]  # one vector many times: ties go to the smaller id
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [1.0, None] * 12), (2080, [1.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0, 10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 1500, 20))
    w, hits = v.astype(np.float64), 0
    for q, found in got.items():
        score = w @ w[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        hits += len({*best.tolist()} & {i for i, _ in found.values()})
        assert sorted(found) == list(range(1, 11)) and all(abs(s - w[i] @ w[q]) < 1e-9 for i, s in found.values())
    assert hits >= 0.99 * 10 * len(got)
    few = nearest(df.filter("vec_id < 5"), F.col("vec_id") == 0, 10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_bounds_leave_most_vectors_out():
    rng = np.random.default_rng(4)
    v = rng.standard_normal((4000, 128))
    v /= np.linalg.norm(v, axis=1)[:, None]
    v[:30] = v[0] + 0.01 * v[:30]
    found = pd.concat(search(np.arange(4000), v, np.array([0]), v[:1], 10, rotation(128)))
    assert set(found.vec_id) <= set(range(30)) and len(found) == 10


def test_repeated_rows_and_sizes_of_numbers(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((60, 8)) * 1e60
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    df = spark.createDataFrame(rows * 3 + [(0, [9e60] * 8)], "vec_id long, embedding array<double>")
    got = sorted((r["rank"], r.vec_id) for r in nearest(df, F.col("vec_id") == 0, 10).collect())
    own = min(v[0].tolist(), [9e60] * 8)
    assert got == list(enumerate((np.lexsort((np.arange(1, 60), -(v[1:] @ own))) + 1)[:10].tolist(), 1))
