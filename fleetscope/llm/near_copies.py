"""Near-copies by SimHash: fingerprints within a few bits of each other, found through the anchors of a covering code.

The anchors are the code words of two perfect Golay codes laid side by side over
46 of the 64 bits: any 23 bits are at most 3 bits (the covering radius) from one
code word.  Every fingerprint has a home, the nearest anchor, and visits all
anchors within the radius plus the threshold.  If two fingerprints differ in at
most ``threshold`` bits, the second visits the home of the first, so comparing
the guests of each home with its owners finds every such pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.components import connected_components
from fleetscope.llm.common import saved

_SPACED = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 1 << 16


def simhash(text: str | None, words: int = 3) -> int:
    """64-bit SimHash over the XXH64 (seed 42) of each run of ``words`` words, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text with
    fewer words counts as one run; a null text or one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(line)]])
    runs = max(1, len(tokens) - words + 1)
    starts, ends = starts[:runs], ends[-runs:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, runs, _BLOCK):
        spans = zip(starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist(), strict=True)
        h = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<u8")[0])


def simhash_column(text: str | Column, words: int = 3) -> Column:
    """``simhash`` of each text as a signed 64-bit number with the same bits."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


#: Generator polynomial of the perfect binary Golay code of length 23.
_GOLAY = 0b110001110101


@lru_cache(maxsize=4)
def _golay(threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low and high bits, and the error patterns (with the bits beyond the radius) of each remainder."""
    powers = []
    for i in range(23):
        r = 1 << i
        for k in range(i, 10, -1):
            if r >> k & 1:
                r ^= _GOLAY << (k - 11)
        powers.append(r)

    def remainders(shift: int, bits: int) -> np.ndarray:
        out = np.zeros(1 << bits, np.int64)
        for i in range(bits):
            out[1 << i : 2 << i] = out[: 1 << i] ^ powers[shift + i]
        return out

    patterns: list[list[tuple[int, int]]] = [[] for _ in range(2048)]
    for weight in range(3 + threshold + 1):
        for at in combinations(range(23), weight):
            error, r = 0, 0
            for i in at:
                error, r = error | 1 << i, r ^ powers[i]
            patterns[r].append((max(0, weight - 3), error))
    width = max(map(len, patterns))
    table = np.full((2048, width, 2), 99, np.int64)
    for r, found in enumerate(patterns):
        table[r, : len(found)] = found
    return remainders(0, 12), remainders(12, 11), table


def anchors(fingerprints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``fingerprints`` (unsigned) and the anchors that each visits, within the radius plus ``threshold``.

    With threshold 0, that is the home of each.  The threshold may be spent on
    either half, so the bits beyond the radius are counted over both.
    """
    low, high, table = _golay(threshold)
    beyond, words = [], []
    for shift in (0, 23):
        half = (fingerprints >> np.uint64(shift)).astype(np.int64) & 0x7FFFFF
        near = table[low[half & 0xFFF] ^ high[half >> 12]]
        beyond.append(near[:, :, 0])
        words.append((half[:, None] ^ near[:, :, 1]) >> 11)  # the upper 12 bits name a code word
    row, i, j = np.nonzero(beyond[0][:, :, None] + beyond[1][:, None, :] <= threshold)
    return row, words[0][row, i] << 12 | words[1][row, j]


def _visits(prints: DataFrame, threshold: int) -> DataFrame:
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(column), 2000):
                own = column[i : i + 2000]
                row, anchor = anchors(own.view(np.uint64), threshold)
                yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(anchor.astype(np.int32))], ["print", "anchor"])

    return prints.select("print").mapInArrow(visit, "print long, anchor int")


def near_prints(prints: DataFrame, threshold: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct values of ``print`` that differ in at most ``threshold`` bits, each pair once."""
    home = _visits(prints, 0).select("anchor", F.col("print").alias("a"))
    guests = _visits(prints, threshold).select("anchor", F.col("print").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold)
    return home.join(guests, (home.anchor == guests.anchor) & near).select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, threshold: int = 2) -> DataFrame:
    """``(id_col, print, component_id)`` of every row: its fingerprint and the smallest id of its group of near-copies.

    Documents are linked if their fingerprints differ in at most ``threshold``
    bits, and grouped with all they are linked to, directly or through others.
    Texts are read once and never shuffled.  Copies meet in one row per distinct
    fingerprint before the search, so a large group of copies costs no more than
    one document.  Null and empty texts have fingerprint 0 and form one group;
    rows that repeat are returned as often; the group's id is null only if all
    ids in it are.
    """
    own = saved(docs.select(F.col(id_col).alias("id"), simhash_column(text_col, words).alias("print")))
    distinct = saved(own.groupBy("print").agg(F.min("id").alias("first")))
    linked = connected_components(near_prints(distinct, threshold), "a", "b").withColumnRenamed("node", "print")
    group = F.coalesce("component", "print")
    members = distinct.join(linked, "print", "left").select("print", "first", group.alias("component"))
    groups = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(groups, "component").select("print", "component_id")
    return own.join(named, "print").select(F.col("id").alias(id_col), "print", "component_id")
