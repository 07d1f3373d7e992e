"""Rearranged texts against a plain cut by regular expression, and the line index against the line ends."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from fleetscope.llm.infill import BOUND, PLACES, fill_in_middle, fit_segments, line_ends, original_text


def plain(key, text, seed=7, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return key, len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < suffix_first:
        return key, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_segments_give_every_offset_back():
    rng = np.random.default_rng(2)
    for lengths in ([], [5], [70] * 5000, rng.integers(1, 90, 3000), rng.integers(1, 100_000, 300), [1] * 100 + [10**8] + [1] * 100):
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        first, base, slope, correction = fit_segments(offsets)
        of = np.searchsorted(first, np.arange(len(offsets)), "right") - 1
        back = [base[s] + (slope[s] * (k - first[s]) >> PLACES) + correction[k] - 128 for k, s in enumerate(of)]
        assert back == offsets.tolist()
        assert max(abs(c - 128) for c in correction) <= BOUND + 1
    assert len(fit_segments(np.arange(0, 350_000, 70))[0]) == 1


def test_line_ends():
    for text in ("", "a", "\n", "a\n", "\n\nb", "é\U0001f600\nb\r\n"):
        ends = [0]
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            ends.append(ends[-1] + len(line))
        assert line_ends(text).tolist() == ends


def test_texts_are_cut_as_by_hand_and_come_back(spark):
    rng = random.Random(3)
    parts = ["the line", "\n", "\n\n", "é\U0001f600", "x" * 300, "<", "P>", "\r\n", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(150)]
    texts += [None, "", "\n", "a <S> b\nc", "ends in <\n<", ">\n<S", "\n".join("word " * (i % 40) for i in range(20_000))]
    rows = [(None if i % 11 == 10 else i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, index int")
    for settings in ({}, {"seed": 1, "rate": 60, "suffix_first": 20}):
        got = fill_in_middle(docs, **settings).withColumn("back", original_text("output", "form")).collect()
        assert sorted(repr(tuple(r)[:-1]) for r in got) == sorted(repr(plain(k, t, **settings)) for k, t, _ in rows)
        assert sorted(r.back for r in got) == sorted(t or "" for _, t, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0
