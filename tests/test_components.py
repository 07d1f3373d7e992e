"""Connected components against graph search."""

from __future__ import annotations

import random

from fleetscope.functions.components import connected_components


def search(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


def test_chain_star_and_random_graph(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 1500)] + [(5000, 5000 + i) for i in range(300)]
    edges += [(rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000)) for _ in range(600)] + [(7, 7), (3, 4), (9999, 9999)]
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "x long, y long")
    got = [tuple(r) for r in connected_components(df, "x", "y").collect()]
    assert dict(got) == search(edges) and len(got) == len(dict(got))


def test_separate_graphs_and_no_edges(spark):
    df = spark.createDataFrame([("a", 1, 2), ("b", 2, 3), ("a", 9, 8)], "g string, x long, y long")
    got = {tuple(r) for r in connected_components(df, "x", "y", ("g",)).collect()}
    assert got == {("a", 1, 1), ("a", 2, 1), ("b", 2, 2), ("b", 3, 2), ("a", 8, 8), ("a", 9, 8)}
    assert connected_components(df.limit(0), "x", "y", ("g",)).count() == 0
