"""Source mixes near their targets, and sequences that hold every token once."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm.mixing import capped_targets, copies_to_take, mix_sources
from fleetscope.llm.packing import pack, pack_documents
from fleetscope.llm.tokens import text_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def level_targets(sizes, weights, total=1.5, most=2.0):
    """Share by weight, then share again what is above, until none is above."""
    target, left, free = dict.fromkeys(sizes, 0.0), total * sum(sizes.values()), set(sizes)
    while left > 1e-9 and free:
        w = sum(weights[s] for s in free)
        add = {s: left * weights[s] / w for s in free}
        left = 0.0
        for s in list(free):
            target[s] += add[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def test_targets_share_the_excess(spark):
    sizes, weights = {"a": 10, "b": 500, "c": 90, "d": 400, "e": 0}, {"a": 3, "b": 1, "c": 2, "d": 3, "e": 1}
    df = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
    got = {r.source: r.target for r in capped_targets(df).collect()}
    want = level_targets(sizes, weights)
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([1, 5, 30, 200]), None if i % 7 == 0 else "s" + str(min(4, i % 11))) for i in range(1500)]
    rows += [(9001, None, "s1"), (9002, "", "s9"), (9003, "\t\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mix_sources(docs, F.col("doc_id")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs.repartition(3), F.col("doc_id")).collect()))
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)
    assert [target[s] for s in ("s9",)] == [0.0]
    assert mix_sources(docs.limit(0), F.col("doc_id")).count() == 0


def test_tree_of_groups_keeps_the_sum(spark):
    items = spark.range(3000).select(F.col("id").cast("string").alias("key"), F.lit("hot").alias("source"), (F.col("id") % 40 + 1).alias("size"))
    total = items.agg(F.sum("size")).first()[0]
    items = items.withColumns({"source_size": F.lit(total), "target": F.lit(0.37 * total)})
    got = copies_to_take(items, group_rows=100)
    assert got.count() == 3000 and {r[0] for r in got.select("copies").distinct().collect()} == {0, 1}
    assert abs(got.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] - 0.37 * total) <= 40


def test_pack_fills_every_sequence():
    rng = random.Random(6)
    for lengths in ([], [1], [64], [200, 3], [rng.randint(1, 300) for _ in range(500)], [5] * 100, [64, 128, 1]):
        pieces = pack(lengths, capacity=64)
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for doc, start, length, sequence, offset in pieces:
            by_doc[doc].append((start, length))
            by_sequence[sequence].append((offset, length))
        for groups in (by_doc, by_sequence):  # gapless, without overlap
            for parts in groups.values():
                at = 0
                for start, length in sorted(parts):
                    assert start == at and length > 0
                    at += length
        assert {d: sum(n for _, n in p) for d, p in by_doc.items()} == dict(enumerate(lengths))
        full = [sum(n for _, n in p) for p in by_sequence.values()]
        assert all(n == 64 or n.bit_count() == 1 for n in full) and sum(n != 64 for n in full) <= 6


def test_costs_are_balanced():
    rng = random.Random(7)
    lengths = [rng.randint(1, 400) for _ in range(2000)]
    cost = defaultdict(float)
    for _, _, length, sequence, _ in pack(lengths, 2048):
        cost[sequence] += length + length * length / 4096
    cost = sorted(cost.values())[12:]  # without the short rest
    assert cost[-1] < 1.1 * cost[0]


def test_packed_ids_are_the_texts(spark):
    rng = random.Random(8)
    words = ["the", "heit", "ción", "it's", "12", "  ", "\n\n", "<|endoftext|>", "é", "\U0001f600", "."]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 900))) for _ in range(40)] + [None, "", "a" * 20_000]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs.coalesce(2), TOKENIZER, window_tokens=3000).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    got = defaultdict(dict)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        if r.doc_id is not None:
            got[r.doc_id][r.start] = r.ids
            assert r.doc_tokens == len(want[r.doc_id])
    assert all(sum((got[i][s] for s in sorted(got[i])), []) == ids for i, ids in want.items() if i % 9)
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
    assert len(text_encoder(TOKENIZER).encode(None)) == 0
