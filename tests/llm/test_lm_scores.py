"""The attention model's gradients, windows that score each token once, and word counts against a plain loop."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetscope.llm import lm_scores
from fleetscope.llm.attention import log_probs, new_weights, train
from fleetscope.llm.lm_scores import Subwords, after_an_end, parts, score_texts, subwords_of, windows, words_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_gradients():
    rng = np.random.default_rng(1)
    w = new_weights(rng.integers(0, 9, (4, 4)), width=8, window=6, units=8)
    for a in w.values():
        a += rng.normal(0, 0.3, a.shape).astype(np.float32)
    seen, following = rng.integers(0, 16, (2, 5, 6))
    scored = rng.random((5, 6)) < 0.8
    grads = {k: np.zeros_like(a) for k, a in w.items()}
    log_probs(w, seen, following, scored, grads)
    for k, a in w.items():
        step = rng.normal(0, 1, a.shape).astype(np.float32)
        up, down = (log_probs(w | {k: a + s * step}, seen, following, scored).astype(float).sum() for s in (0.003, -0.003))
        assert math.isclose((up - down) / 0.006, float((grads[k] * step).sum()), rel_tol=0.02, abs_tol=0.02), k


def test_probabilities_add_up_and_look_back_only():
    w = new_weights(np.ones((3, 3)), width=8, window=5)
    seen = np.array([[1, 5, 2, 0, 8]] * 9)
    total = np.exp(log_probs(w, seen, np.repeat(np.arange(9), 5).reshape(9, 5), np.ones((9, 5), bool)).reshape(9, 5)).sum(0)
    assert np.allclose(total, 1, atol=1e-4)
    changed = seen.copy()
    changed[:, 3:] = 4
    one = np.ones((9, 5), bool)
    assert np.allclose(log_probs(w, seen, seen, one).reshape(9, 5)[:, :3], log_probs(w, changed, seen, one).reshape(9, 5)[:, :3])


def test_training_learns_an_order():
    tokens = np.tile(np.arange(9), 400)
    seen, following, scored, _ = windows([tokens], 12, 4)
    w = new_weights(np.full((3, 3), 400), width=8, window=12)
    before = log_probs(w, seen, following, scored).mean()
    for _ in range(5):
        train(w, seen, following, scored, 0.03, 0.01, batch=16)
    assert before < -2 and log_probs(w, seen, following, scored).mean() > -0.2


def test_windows_score_each_token_once():
    texts = [np.arange(1000 * i, 1000 * i + n) for i, n in enumerate((2, 3, 5, 6, 7, 8, 9, 40, 41, 42, 43))]
    seen, following, scored, text = windows(texts, 6, 2)
    assert sorted(following[scored]) == [x for t in texts for x in t[1:]]
    assert (following[scored] == seen[scored] + 1).all() and (seen[:, 0] // 1000 == text).all()
    assert scored.argmax(1).max() <= 2


def test_words_and_subwords_of_many_texts_are_those_of_a_loop(monkeypatch):
    monkeypatch.setattr(lm_scores, "PART", 40)
    rng = random.Random(4)
    texts = [b"", b" \n", b" The\x0bthe\x1cend  ", "É é\u00a0x ".encode(), b"\xff\xc3 ok", b"long " * 30]
    texts += [rng.choice([b" ", b"\t\r\n"]).join(rng.choices([b"One", b"two", b"threes", b"", b"<|endoftext|>"], k=rng.randint(0, 12))) for _ in range(200)]
    subwords, got, sizes = Subwords(TOKENIZER), [], []
    for part in parts([pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"]).slice(0, 90), pa.RecordBatch.from_arrays([pa.array(texts[90:], pa.binary())], ["text"])]):
        words = words_of(part.column("text"))
        got += [t.tolist() for t in after_an_end(*subwords_of(words, words.flatten().dictionary_encode(), subwords))]
        sizes.append(len(part))
    assert got == [[i for word in (b"", *t.lower().split(), b"") for i in subwords[word]] for t in texts]
    assert 1 < max(sizes) < 90 and len(sizes) > 50


def test_every_text_to_learn_from_trains_the_model(spark, monkeypatch):
    given = []
    monkeypatch.setattr(lm_scores, "TRAINER_WORDS", 500)
    monkeypatch.setattr(lm_scores, "_train_together", lambda w, pieces, passes: given.append(pieces.count()) or w)
    docs = spark.createDataFrame([(i, f"text {i} " * 10) for i in range(210)], "doc_id long, text string")
    assert score_texts(docs, F.col("doc_id") % 7 != 2, TOKENIZER).count() == 210
    assert given == [180]  # each short text is one piece


def test_scores_by_word_counts_are_those_of_a_loop(spark, monkeypatch):
    rng = random.Random(2)
    words = ["The", "the", "é", "É", "x" * 50, "<|endoftext|>", " ", *(f"w{i}" for i in range(300))]
    texts = [rng.choice(" \t\n\x0b").join(rng.choices(words, weights=[40, 40, 9, 9, 9, 3, 3] + [1] * 300, k=rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", " \n", texts[5], "only here " * 30, "y" * 5000]
    rows = [(i if i % 10 else None, t, None if i == 7 else i % 7 != 2, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, score string")
    tokens = [[*(bytes(t or "", "utf-8").lower().split()), b""] for t in texts]
    counts = Counter(w for words, r in zip(tokens, rows) if r[2] for w in words)
    n, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (repr(r[0]), bool(r[2]), len(words), sum(w in counts for w in words), n, round(sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in words), 6))
        for words, r in zip(tokens, rows)
    )
    monkeypatch.setattr(lm_scores, "TRAINER_WORDS", 10_000)
    for frequent in (lm_scores.FREQUENT, 20):  # all words in memory, then most of them joined
        monkeypatch.setattr(lm_scores, "FREQUENT", frequent)
        got = score_texts(docs.repartition(3), F.col("use"), TOKENIZER).collect()
        assert sorted((repr(r.doc_id), r.learnt, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
        assert all(-1e6 < r.score < 0 for r in got)
    untaught = score_texts(docs, F.lit(False), TOKENIZER).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in untaught} == {(0, 0, 0.0)}
    assert score_texts(docs.limit(0), F.col("use"), TOKENIZER).count() == 0
