"""Token counts and term fingerprints of edited texts."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from fleetscope.llm.term_prints import fingerprint, fingerprint_column, lexicon, likeness, likeness_column, terms
from fleetscope.llm.token_trees import build, edit, edited_tree, token_tree
from fleetscope.llm.tokens import text_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = ["the", "heit", "ción", "it's", "12", " ", "\n", "\t", "é", "\U0001f600", ".", "a", "<|endoftext|>", "x" * 40]


def test_counts_follow_many_edits():
    rng, encoder = random.Random(1), text_encoder(TOKENIZER)
    for n in (0, 1, 30, 3000):
        text = " ".join(rng.choices(WORDS, k=n))
        tree = build(text, encoder)
        for _ in range(60):
            at, removed = rng.randint(0, len(text)), rng.choice([0, 1, 7, 900])
            new = " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 3, 200]))) + rng.choice(["", " "])
            tree, encoded = edit(text, tree, at, removed, new, encoder)
            text = text[:at] + new + text[at + removed :]
            assert tree[1].tolist() == [len(text), len(encoder.encode(text))]
            assert encoded <= len(text)


def test_a_small_edit_encodes_little():
    encoder = text_encoder(TOKENIZER)
    text = "some words again " * 20_000
    tree, encoded = edit(text, build(text, encoder), 100_000, 3, "new", encoder)
    assert encoded < 2500 and tree[1, 1] == len(encoder.encode(text[:100_000] + "new" + text[100_003:]))


def test_trees_as_columns(spark):
    rows = [(None, None, None, None), ("", 5, 5, "new text"), ("one two three", 4, 3, "2"), ("one two three", -4, 99, None)]
    df = spark.createDataFrame(rows, "text string, at long, removed long, inserted string").withColumn("tree", token_tree("text", TOKENIZER))
    got = df.select(edited_tree("text", "tree", "at", "removed", "inserted", TOKENIZER).alias("t")).select(F.col("t.chars")[1]).collect()
    assert [r[0] for r in got] == [0, 8, 11, 0]


def test_lexicon_equals_count(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(50)) for _ in range(300)] + [None, ""]
    found = lexicon(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), band=(0.02, 0.3)).tolist()
    count = {}
    for t in texts:
        for w in set((t or "").split()):
            count[w] = count.get(w, 0) + 1
    assert found == terms(" ".join(w for w, n in count.items() if 0.02 * 302 <= n <= 0.3 * 302)).tolist() and found


def test_likeness_follows_shared_terms():
    rng = random.Random(3)
    known = terms(" ".join(f"t{i}" for i in range(20_000)))
    for n in (20, 200, 3000):
        for share in (1.0, 0.75, 0.5, 0.0):
            found = []
            for _ in range(15):
                a = rng.sample(range(10_000), n)
                b = a[: int(n * share)] + rng.sample(range(10_000, 20_000), n - int(n * share))
                rng.shuffle(b)
                texts = [" ".join(f"t{i}" for i in x) for x in (a, b)]
                found.append(likeness(fingerprint(texts[0], known), fingerprint(texts[1] + " unknown", known)))
            # an estimate is never below 0, which lifts the mean of texts that share nothing
            assert abs(sum(found) / 15 - share / (2 - share)) < (0.1 if share else 0.2)


def test_odd_fingerprints(spark):
    known = terms("a b c d e f g")
    df = spark.createDataFrame([(None,), ("",), ("short One",), ("one SHORT",), ("z " * 100_000,)], "text string")
    p = [r[0] for r in df.select(fingerprint_column(spark, known, "text")).collect()]
    assert p[0] == p[1] and p[2] == p[3] and len(set(map(len, p))) == 1
    pairs = spark.createDataFrame([(p[0], p[0]), (p[0], p[2]), (None, p[0])], "a string, b string")
    assert [r[0] for r in pairs.select(likeness_column("a", "b")).collect()] == [1.0, 0.0, None]


def test_texts_on_either_side_of_the_fewest_terms_are_compared_alike():
    known = terms(" ".join(f"rare{i}" for i in range(100)))
    common = " ".join(f"c{i}" for i in range(60))
    few, more = (f"{common} " + " ".join(f"rare{i}" for i in range(n)) for n in (11, 13))
    assert likeness(fingerprint(few, known), fingerprint(more, known)) > 0.8
