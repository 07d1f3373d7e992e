"""The state current at a time, against a loop, and hostnames of topology displays from transcripts of different times."""

from __future__ import annotations

import datetime as dt
import os
import random

from fleetscope.functions import current_at
from fleetscope.plans import jobs

T0 = dt.datetime(2024, 3, 14)


def minutes(n):
    return None if n is None else T0 + dt.timedelta(minutes=n)


def test_current_at_is_the_nearest_by_definition(spark):
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", None, "rows only"]
    rows = [(rng.choice(keys), rng.randint(0, 400), i) for i in range(800)]
    states = [(rng.choice(["hot", "hot", "a", "b", None, "states only"]), rng.choice([None, *range(0, 400, 3)]), i % 190) for i in range(200)]

    def expected(key, at):
        known = [(t, i) for k, t, i in states if k is not None and k == key and t is not None]
        before, after = [x for x in known if x[0] <= at], [x for x in known if x[0] > at]
        return max(before)[1] if before else max(after, key=lambda x: (-x[0], x[1]))[1] if after else None

    left = spark.createDataFrame([(k, minutes(t), i) for k, t, i in rows], "k string, at timestamp, n int")
    right = spark.createDataFrame([(k, minutes(t), i) for k, t, i in states], "k string, at timestamp, id int")
    got = {r.n: r.state_id for r in current_at(left, right, ["k"], "at", "id").collect()}
    assert got == {i: expected(k, t) for k, t, i in rows}


def display(*nodes):
    return "\n".join(["Cluster name: x", "ID                Role          Host", "--                ----          ----", *(f"{n:<18}{r:<14}{n.split(':')[0]}" for n, r in nodes), f"Total nodes: {len(nodes)}", ""])


def transcript(*outputs):
    return "".join(f"Run command on {ip}(sudo:false): uname\nOutputs of uname on {ip}:\nstdout:\n{out}\n\n" for ip, out in outputs)


def test_every_node_of_the_collected_displays_is_named(spark, data_root):
    got = jobs.topology_hostnames(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(got) == 16 and all(r.hostname.startswith("db-") for r in got)
