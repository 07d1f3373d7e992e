"""I-Match fingerprints: hashes of a text's informative terms under several random lexicons.

Terms whose inverse document frequency is in a band are kept: neither words that
most texts share nor slips that hardly any has.  The distinct terms are sorted and
hashed once for each of several random parts of the lexicon, small and large.  A
changed term only disturbs the hashes of the lexicons that hold it, so the number
of equal hashes tells how many terms two texts do not share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of the texts that must hold a term at least, and may at most.
BAND = (0.001, 0.2)
#: Texts are compared over all their terms if either has fewer in the band.
FEWEST = 12
#: Random lexicons of each size, and the part of all terms that each size holds: from one in 4096 to a third.
SIZES, OF_EACH = 8, 32
PARTS = 2.0 ** (-1.5 * np.arange(SIZES, 0, -1))

# one random order of all terms for each series of lexicons: the smaller ones lie within the larger
_MIX = np.random.default_rng(20).integers(0, 2**63, OF_EACH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BELOW = (PARTS * 2.0**64).astype(np.uint64)


def terms(text: str | None) -> np.ndarray:
    """64-bit hashes of the distinct lower-cased words between white space, sorted."""
    found = set((text or "").lower().split())
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)))


def lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Hashes of the terms held by a share of all texts within ``band``, and by two texts at least; sorted.

    All documents count.  Terms are counted where the texts are read and only the
    counts are shuffled.  What reaches the driver is bounded whatever the number
    of texts: a text has so many distinct terms on average, and no more than that
    divided by the lower end of the band can be so frequent.
    """

    def summed(held: Counter[int]) -> pd.DataFrame:
        found = np.fromiter(held, np.uint64, len(held))
        return pd.DataFrame({"term": found.view(np.int64), "n": np.fromiter(held.values(), np.int64, len(held))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(terms(text).tolist())
            if len(held) > 1_000_000:
                yield summed(held)
                held = Counter()
        yield summed(held)

    texts = docs.select(F.col(text_col).alias("text"))
    n = texts.count()
    counts = texts.mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    common = counts.filter(F.col("n").between(max(2.0, band[0] * n), max(2.0, band[1] * n))).select("term").toPandas()["term"]
    return np.sort(common.to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Hexadecimal, once for the terms in the band and once for all terms: their number (8 digits), then a digit for each random lexicon.

    Texts with the same terms have the same fingerprint; null counts as empty.
    """
    h = terms(text)
    at = np.searchsorted(lexicon, h)
    kept = lexicon[np.minimum(at, len(lexicon) - 1)] == h if len(lexicon) else np.zeros(len(h), bool)
    sums = np.zeros(2 * SIZES * OF_EACH)
    for i in range(0, len(h), 4096):
        part = h[i : i + 4096]
        mixed = part[:, None] * _MIX
        mixed ^= mixed >> np.uint64(32)
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)).ravel()
        found = np.flatnonzero(mixed < _BELOW[-1])
        term, series = found // OF_EACH, found % OF_EACH
        smallest = np.searchsorted(_BELOW, mixed[found], "right")
        place = (kept[i : i + 4096][term] * SIZES + smallest) * OF_EACH + series
        sums += np.bincount(place, (part * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(60))[term], len(sums))
    # a lexicon also holds the terms of the smaller ones in its series
    others, band = sums.reshape(2, SIZES, OF_EACH).cumsum(1).astype(np.int64)
    hashes = (np.stack([band, band + others]) % 16).astype(np.uint8).reshape(2, -1, 2) @ np.array([16, 1], np.uint8)
    return "".join(f"{n:08x}{x.tobytes().hex()}" for n, x in zip((kept.sum(), len(h)), hashes, strict=True))


#: Numbers of unshared terms that are weighed against each other, and the log-chance of equal and unequal hashes for each.
_UNSHARED = np.concatenate([[0], np.unique(np.geomspace(1, 1e6, 200).round())])
_EQUAL = _UNSHARED[:, None] * np.log1p(-PARTS)
# unequal sets have equal hashes once in 16 times
_UNEQUAL = np.log(np.maximum(-np.expm1(_EQUAL), 1e-12) * 15 / 16)
_EQUAL = np.log(np.exp(_EQUAL) * 15 / 16 + 1 / 16)


def likeness(a: str | None, b: str | None) -> float | None:
    """Estimated share of terms that two fingerprints have in common, from 0 to 1; 1 for equal ones, null beside a null.

    The terms in the band are compared, or all terms if either text has too few in the band.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    half = len(a) // 2
    few = min(int(a[:8], 16), int(b[:8], 16)) < FEWEST
    a, b = (x[half:] if few else x[:half] for x in (a, b))
    same = np.frombuffer(a[8:].encode(), np.uint8) == np.frombuffer(b[8:].encode(), np.uint8)
    equal = same.reshape(SIZES, OF_EACH).sum(1)
    unshared = _UNSHARED[(_EQUAL @ equal + _UNEQUAL @ (OF_EACH - equal)).argmax()]
    total = int(a[:8], 16) + int(b[:8], 16)
    return float(max(0.0, total - unshared) / (total + unshared)) if total else 0.0


def fingerprint_column(spark: SparkSession, lexicon: np.ndarray, text: str | Column) -> Column:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shared.value) for t in texts], dtype=object)

    return prints(text)


def likeness_column(a: str | Column, b: str | Column) -> Column:
    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return alike(a, b)
