"""Quality scores learnt from preferences: a Bradley-Terry model over text features.

A labelled good text is preferred to a labelled poor one.  The model gives every
text a strength ``s = w . x`` and takes the chance that text ``a`` is preferred
to ``b`` as ``sigmoid(s_a - s_b)``; the weights minimise the logistic loss on the
feature differences of such pairs.  Strengths only rank, so the cut comes from
their quantiles: the share of poor texts among the labelled ones fixes which
strength gets the score ``threshold``, and scores above it mean "keep".
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import stored

#: Labelled rows that are fitted together, about; more are dealt to several fits, whose results are averaged.
ROWS_PER_FIT = 30_000
#: Good and poor rows that each of several fits gets at least, about; rows of a rarer kind go to more than one.
ROWS_OF_A_KIND = 100

_ASCII = [chr(c) for c in range(128) if not chr(c).isalnum()]
_LOWER, _UPPER, _DIGIT, _WIDE = range(len(_ASCII), len(_ASCII) + 4)
_CLASSES = len(_ASCII) + 4
_CLASS_OF = np.full(129, _WIDE, np.uint8)
for _i, _c in enumerate(_ASCII):
    _CLASS_OF[ord(_c)] = _i
_CLASS_OF[97:123], _CLASS_OF[65:91], _CLASS_OF[48:58] = _LOWER, _UPPER, _DIGIT

#: Code points per block when classes are counted, so that a very long text needs little memory.
_BLOCK = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Features of a whole text: shares of character classes, word and line statistics.

    A null text counts as empty; an empty text has all features zero.
    """
    out = np.zeros(2 * _CLASSES + 8, np.float32)
    if not text:
        return out
    counts = np.zeros(_CLASSES, np.int64)
    for i in range(0, len(text), _BLOCK):
        points = np.frombuffer(text[i : i + _BLOCK].encode("utf-32-le", "surrogatepass"), "<u4")
        counts += np.bincount(_CLASS_OF[np.minimum(points, 128)], minlength=_CLASSES)
    share = counts / len(text)
    out[:_CLASSES] = np.log1p(1000 * share)
    out[_CLASSES : 2 * _CLASSES] = share > 0.01
    words = text.split()
    n = max(1, len(words))
    lines = text.split("\n")
    distinct = len(set(words)) / n
    again = sum(map(operator.eq, words, words[1:])) / n
    out[2 * _CLASSES :] = (
        np.log1p(n), len(text) / n / 10, distinct, again, again > 0.05,
        len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)) / 5, distinct < 0.5,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the strengths, and the line that turns a strength into the log-odds of the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float
    threshold: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale).clip(-8, 8) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; a text whose strength is at the cut gets ``threshold``."""
        odds = self.slope * (self.strengths(features) - self.cut) + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-odds.clip(-60, 60)))


def fit_pairs(features: np.ndarray, labels: np.ndarray, steps: int = 400, seed: int = 7) -> np.ndarray:
    """Mean, scale and weight of each feature, by pairwise logistic loss on labelled rows (label 1: good, 0: poor).

    Each step pairs good with poor rows and moves the weights along the
    (momentum) gradient of the mean loss of these pairs.  The steps walk through
    the shuffled rows of either kind again and again, so every row takes part.
    Without rows of both kinds there are no pairs, and the weights are zero.
    """
    rng = np.random.default_rng(seed)
    good, poor = (rng.permutation(np.flatnonzero(labels == kind)) for kind in (1, 0))
    mean, scale = features.mean(0), features.std(0) + 0.05
    w, speed = np.zeros(features.shape[1]), np.zeros(features.shape[1])
    if not len(good) or not len(poor):
        return np.stack([mean, scale, w])
    x = ((features - mean) / scale).clip(-8, 8)
    pairs = max(min(len(x), 4096), -(-len(x) // steps))
    for step in range(steps):
        at = np.arange(step * pairs, (step + 1) * pairs)
        d = x[good[at % len(good)]] - x[poor[at % len(poor)]]
        pull = 1 / (1 + np.exp((d @ w).clip(-60, 60)))
        speed = 0.9 * speed + (d * pull[:, None]).mean(0) - 1e-3 * w
        w = w + (0.1 if step < steps * 3 // 4 else 0.02) * speed
    return np.stack([mean, scale, w])


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Score of each text by ``model``, between 0 and 1; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores(np.stack([text_features(t) for t in texts])))

    return score(text)


def _matrix(features: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.float32).reshape(len(features), len(text_features(""))).astype(np.float64)


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.3
) -> QualityModel:
    """Learn a model from all labelled documents.

    ``labels`` has ids with label 1 (good) or 0 (poor); rows with a null id or
    label teach nothing, and repeated rows count again.  With one kind of label
    only there are no pairs: all strengths are then equal, and every score is 1
    (only good rows, or none) or 0 short of rounding.  The cut is the quantile
    of all labelled strengths, to three decimals.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).tobytes() for t in texts], dtype=object)

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id is not null and label in (0, 1)")
    # features are smaller than texts, so they are what is shuffled to the labels
    rows = stored(documents.select(F.col(id_col).alias("id"), features(text_col).alias("x")).join(known, "id"), "labelled-features")
    held = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(held) < 2:
        width, sure = len(text_features("")), -50.0 if 0 in held else 50.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -sure, 1.0, threshold)
    total = sum(held.values())
    fits = -(-total // ROWS_PER_FIT)
    copies = {kind: min(fits, -(-ROWS_OF_A_KIND * fits // n)) for kind, n in held.items()}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "label"], kind="stable")
        values = fit_pairs(_matrix(group["x"]), group["label"].to_numpy()).reshape(-1)
        return pd.DataFrame({"at": np.arange(len(values)), "value": values})

    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])))
    dealt = rows.select("*", copy.alias("copy")).withColumn("fit", F.pmod(F.xxhash64("id", "x") % fits + F.col("copy"), F.lit(fits)))
    fitted = dealt.groupBy("fit").applyInPandas(fit, "at int, value double").groupBy("at").agg(F.avg("value").alias("value"))
    mean, scale, weights = fitted.toPandas().sort_values("at")["value"].to_numpy().reshape(3, -1)
    model = QualityModel(mean, scale, weights, 0.0, 1.0, threshold)

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(model.strengths(_matrix(x)).round(3))

    found = rows.groupBy(strength("x").alias("s")).count().toPandas().sort_values("s")  # few: strengths are bounded and rounded
    place = held[0] / total * (total - 1)
    low, high = found["s"].to_numpy()[np.searchsorted(found["count"].cumsum(), [np.floor(place), np.ceil(place)], "right")]
    return replace(model, cut=float(low + (high - low) * (place % 1)))
