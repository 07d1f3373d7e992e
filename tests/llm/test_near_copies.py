"""Near-copy groups against all-pairs comparison, and the covering code's promise."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from fleetscope.llm.near_copies import anchors, near_copies, near_prints, simhash


def plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(prints, threshold=2):
    """Smallest id reachable over links, by comparing all pairs."""
    ids = list(prints)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= threshold and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_every_close_pair_meets_at_a_home():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.array([(1 << int(i)) | (1 << int(j)) for i, j in rng.integers(0, 64, (3000, 2))], np.uint64)
    row, home = anchors(a, 0)
    assert row.tolist() == list(range(3000))
    row, visited = anchors(a ^ flips, 2)
    visits = set(zip(row.tolist(), visited.tolist(), strict=True))
    assert all((i, int(h)) in visits for i, h in enumerate(home))


def test_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40)
    prints = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (8, 2))})
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    got = [tuple(r) for r in near_prints(df).collect()]
    assert sorted(got) == sorted(want) and want


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(12)]
    # made-up edits: each text again with a few words changed
    for t in list(texts):
        w = t.split()
        for k in (1, 2, 4):
            w[int(rng.integers(200))] = f"new{k}"
            texts.append(" ".join(w))
    texts += ["", None, "  \t\n", "One two", "one\ttwo", "Ünï one TWO three\x0bfour", texts[0], texts[0]]
    rows = [(i * 3 + 5, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, print string")
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert all(simhash(t) == prints[i] for i, t, _ in rows)
    want = groups(prints)
    got = {r.doc_id: (r["print"] % 2**64, r.component_id) for r in near_copies(df).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(want)


def test_repeats_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other words here now")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies(df).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_copies(df.limit(0)).count() == 0
