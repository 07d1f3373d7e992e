"""Language identification by bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams that are common in its texts.
The filters are stored bit-sliced: one row of bits per position, one bit per
language, so a single look-up (the AND of a few rows) returns every language
that holds an n-gram.  A text goes to the language that holds the largest share
of its n-grams, after correcting each share for the filter's false positives.
A text fits its language if that share is not far below what the language's own
texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters per n-gram, positions per filter (a power of two), and positions per n-gram.
GRAM, POSITIONS, PROBES = 4, 1 << 21, 2
#: Documents that each language's filter is built from, about, at most; more are thinned by a hash.
MAX_TRAINING_ROWS = 10_000
#: Share of a language's texts that must hold an n-gram for its filter to take it.
COMMON = 0.01
#: A text fits a language if its share of n-grams is at least ``PART`` of the share that all but ``LOW`` of the language's texts reach.
LOW, PART = 0.05, 0.4
UNDETERMINED = "und"

_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the lower-cased text's n-grams, in blocks; every run of other characters counts as one space.

    Nothing comes for a text without letters.
    """
    if not text:
        return
    for i in range(0, len(text), _BLOCK):
        # blocks overlap, so that n-grams across their borders are kept
        points = np.frombuffer(text[i : i + _BLOCK + GRAM].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _is_letter()[points]
        if not letter.any():
            continue
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first other character after a letter stands for the run
        p = np.where(letter, points, 32)[keep].astype(np.uint64)
        p = np.concatenate([[np.uint64(32)], p, np.full(GRAM - 2, 32, np.uint64)])
        h = p[: len(p) - GRAM + 1].copy()
        for k in range(1, GRAM):
            h = h * np.uint64(0x110001) + p[k : len(p) - GRAM + 1 + k]
        h *= np.uint64(0x9E3779B97F4A7C15)
        yield h ^ (h >> np.uint64(29))


def _positions(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(21 * k)) & np.uint64(POSITIONS - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``slices[g][p]`` has the bits of languages ``8 g`` to ``8 g + 7`` at position ``p``."""

    languages: list[str]
    slices: np.ndarray
    false_positives: np.ndarray
    least_shares: np.ndarray

    def shares(self, text: str | None) -> np.ndarray | None:
        """Each language's corrected share of the text's n-grams; none for a text without letters, or if nothing was learnt."""
        hits, n = np.zeros(8 * len(self.slices)), 0
        for h in gram_hashes(text):
            n += len(h)
            at = _positions(h)
            for g, rows in enumerate(self.slices):
                held = rows[at[0]]
                for p in at[1:]:
                    held = held & rows[p]
                hits[8 * g : 8 * g + 8] += np.bincount(held, minlength=256) @ _BITS
        if not n or not self.languages:
            return None
        f = self.false_positives
        return ((hits[: len(f)] / n - f) / (1 - f)).clip(0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and its part of the corrected shares of all languages.

        ``und`` and 0 for a text without letters, or if nothing was learnt.  A
        text whose n-grams no filter holds gets the first language (the one with
        most texts) and 0; so do ties.
        """
        return self.judge(text)[:2]

    def judge(self, text: str | None) -> tuple[str, float, float, bool]:
        """``predict``, the language's corrected share of the text's n-grams, and whether that is enough to fit it."""
        share = self.shares(text)
        if share is None:
            return UNDETERMINED, 0.0, 0.0, False
        best = int(share.argmax())
        if not share[best]:
            return self.languages[best], 0.0, 0.0, False
        return self.languages[best], float(share[best] / share.sum()), float(share[best]), bool(share[best] >= self.least_shares[best])


#: The eight bits of every byte.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def build_filters(languages: list[str], grams: dict[str, np.ndarray], least_shares: dict[str, float] | None = None) -> LanguageFilters:
    """Filters of the given n-gram hashes per language, and the share of n-grams that a text needs to fit each (0 if not given)."""
    slices = np.zeros((max(1, -(-len(languages) // 8)), POSITIONS), np.uint8)
    filled = []
    for i, lang in enumerate(languages):
        for p in _positions(grams.get(lang, np.empty(0, np.uint64))):
            slices[i // 8][p] |= np.uint8(1 << i % 8)
        filled.append(float((slices[i // 8] >> (i % 8) & 1).mean()))
    least = np.array([(least_shares or {}).get(lang, 0.0) for lang in languages])
    return LanguageFilters(list(languages), slices, np.array(filled) ** PROBES, least)


def fit_languages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = MAX_TRAINING_ROWS
) -> LanguageFilters:
    """Build the filters from documents with a known language (rows with a null id, text or language teach nothing).

    About ``max_rows`` documents of each language are used, chosen by a hash of
    id and text, or all if there are fewer: a rare language is learnt however
    large the table.  Each language takes ``POSITIONS / 8`` bytes.  Texts
    are counted by n-gram and language where they are read; only n-grams in at
    least ``COMMON`` of a language's texts reach the driver, of which there are
    at most ``1 / COMMON`` times the mean number per text.

    The same texts then show what share of n-grams a text of each language has.
    For that a text's n-gram counts only if enough other texts hold it, so that
    a language learnt from few texts does not seem to hold all of theirs.
    """
    known = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    held = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(held, key=lambda x: (-held[x], x))
    if not languages:
        return build_filters([], {})

    def per_language(values: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(values.get(lang, 0)))])[F.col("lang")]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                per_text = [np.unique(np.concatenate(h)) for t in texts if (h := list(gram_hashes(t)))]
                if per_text:
                    grams, n = np.unique(np.concatenate(per_text), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    place = F.xxhash64("id", "text") / F.lit(2.0**64) + 0.5  # from 0 to 1
    sample = known.filter(place <= per_language({lang: max_rows / n for lang, n in held.items()})).select("lang", "text")
    sizes = {r.lang: r.n for r in sample.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    need = per_language({lang: max(1.0, COMMON * n) for lang, n in sizes.items()})
    common = (
        sample.mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= need)
        .select("lang", "gram", (F.col("n") >= need + 1).alias("shared")).toPandas()
    )

    def by_language(rows: pd.DataFrame) -> dict[str, np.ndarray]:
        return {lang: g.to_numpy(np.int64).view(np.uint64) for lang, g in rows.groupby("lang")["gram"]}

    others = documents.sparkSession.sparkContext.broadcast(build_filters(languages, by_language(common[common["shared"]])))

    def own_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = {lang: i for i, lang in enumerate(others.value.languages)}
        for batch in batches:
            found = [(lang, s[at[lang]]) for lang, text in zip(batch["lang"], batch["text"], strict=True) if (s := others.value.shares(text)) is not None]
            yield pd.DataFrame(found, columns=["lang", "share"]).astype({"share": "float64"})

    low = sample.mapInPandas(own_shares, "lang string, share double").groupBy("lang").agg(F.percentile_approx("share", LOW).alias("share"))
    return build_filters(languages, by_language(common), {r.lang: PART * r.share for r in low.collect()})


def language_of(filters: LanguageFilters, text: str | Column) -> Column:
    """What is predicted for each text; the filters are broadcast, a few MB.

    A struct of ``lang``, ``score`` (0 to 1, against the other languages),
    ``share`` (part of the text's n-grams that the language holds) and ``fits``
    (whether that is enough for a text of the language).
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double, share double, fits boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang", "score", "share", "fits"])
        return found.astype({"score": "float64", "share": "float64", "fits": "bool"})

    return predict(text)
