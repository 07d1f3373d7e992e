"""Alignment of two tokenizers against a plain comparison of every token with every other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from fleetscope.llm import alignment
from fleetscope.llm.alignment import align_tokenizers, shared_ends, two_tokenizers

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(pieces):
    at, out = 0, []
    for p in pieces:
        out.append((at, at + len(p)))
        at += len(p)
    return out


def plain(texts):
    """Every figure by its definition, from all pairs of tokens of each text."""
    tokenizers, encoder = two_tokenizers(FIRST, SECOND), Tokenizer.from_file(FIRST)
    encoder.encode_special_tokens = True
    linked, groups, sizes = [], [], []
    for text in texts:
        a = encoder.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tokenizers.second.encode(text) if text else []
        a_bytes, b_bytes = [tokenizers.first_bytes[i] for i in a], [tokenizers.second_bytes[i] for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        sa, sb = spans(a_bytes), spans(b_bytes)
        linked.append([(a[i], b[j]) for i, x in enumerate(sa) for j, y in enumerate(sb) if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in sa} & {y[1] for y in sb})
        own = []
        for low, high in zip([0, *cuts], cuts):
            own.append(",".join(str(i) for i, x in zip(a, sa) if low < x[1] <= high) + "|" + ",".join(str(i) for i, x in zip(b, sb) if low < x[1] <= high))
        groups.append(own)
        sizes.append((len(a), len(b)))
    count = Counter(p for links in linked for p in set(links))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    return [
        (*size, len(own), len(links), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links), hashlib.sha256(";".join(own).encode()).hexdigest() if own else "")
        for size, own, links in zip(sizes, groups, linked)
    ]


def test_shared_ends():
    rng = np.random.default_rng(3)
    for n, m, top in ((0, 5, 9), (5, 0, 9), (1, 1, 2), (40, 30, 60), (500, 400, 700), (300, 5, 5000), (7, 7, 7)):
        a, b = (np.sort(rng.choice(top, min(k, top), replace=False)) for k in (n, m))
        assert shared_ends(a, b).tolist() == np.isin(a, b).tolist()


def test_alignment_is_the_plain_one(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "running", "Straße", "ción", "12345", "  ", "\n\n", "\t", "<|endoftext|>", "<s>", "<unk>", "é", "\U0001f600", "日本語", "don't", " ", "."]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", " ", "a", "▁", "x▁y", "\x00", "a" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(None if i % 9 == 8 else i // 2, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row int")
    want = sorted(map(repr, plain(texts)))
    for frequent in (alignment.FREQUENT, 40):  # all pairs in memory, then nearly all joined
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        got = align_tokenizers(docs.repartition(3), FIRST, SECOND).collect()
        assert sorted(repr(tuple(r)[1:]) for r in got) == want
    assert sorted(map(repr, (r.doc_id for r in got))) == sorted(repr(r.doc_id) for r in docs.collect())
    assert align_tokenizers(docs.limit(0), FIRST, SECOND).count() == 0
