"""Log-probabilities of texts under a causal self-attention model of subwords.

A text stands for its words: A to Z in lower case, one space before each, and an
end.  The model reads it in overlapping windows, and each subword is scored once,
in the window that shows most of what comes before it.  Beside that stands the
text's log-probability by word frequencies alone, as a base to compare with.

Everything is learnt from all texts: words are counted over all of them, subwords
by way of the words, and the attention model is trained on every document by many
trainers at once, whose weights are averaged.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.attention import Weights, log_probs, new_weights, train
from fleetscope.llm.common import stored
from fleetscope.llm.tokens import text_encoder

#: Tokens that a window shows, and how many of them only serve as context (but at a text's beginning).
WINDOW, CONTEXT = 32, 8
#: Subwords that the model tells apart are the square of this; rarer ones share a place and are told apart by frequency.
CLASSES = 32
#: Each trainer of the attention model gets about so many words; the one of a small corpus sees it more than once to reach as many.
TRAINER_WORDS = 1_000_000
#: Rounds of training, with the learning rate at the beginning and end of each.
ROUNDS = ((0.03, 0.015), (0.015, 0.001))
#: Words that are more than one in so many are looked up in memory; there are fewer of them than that.
FREQUENT = 300_000
#: Bytes of text that a task splits into words at a time.
PART = 4 << 20


class Subwords(dict):
    """Subword ids of a word with a space before it; the empty word is the end of a text."""

    def __init__(self, tokenizer: str):
        self.encoding = text_encoder(tokenizer).encoding
        self[b""] = (self.encoding.n_vocab,)

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        ids = tuple(self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace")))
        if len(word) < 40:
            if len(self) > 300_000:
                self.clear()
                self[b""] = (self.encoding.n_vocab,)
            self[word] = ids
        return ids


def words_of(texts: pa.Array) -> pa.ListArray:
    """Words of each binary text between ASCII white space, A to Z in lower case, and the empty word as the end."""
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()).view(pa.large_string()), none, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in parts that hold about ``PART`` bytes of ``text``, or one row."""
    for batch in batches:
        of = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64) // PART
        cuts = [0, *(np.flatnonzero(np.diff(of)) + 1), len(of)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def brief(words: pa.Array) -> pa.Array:
    """``words`` with the SHA-256 in place of each long one."""
    long = pc.greater_equal(pc.binary_length(words), 32)
    return pc.replace_with_mask(words, long, pa.array([hashlib.sha256(w.as_py()).digest() for w in words.filter(long)], pa.binary()))


def _binary(words: pa.Array) -> pa.Array:
    return words.view(pa.large_binary()).cast(pa.binary())


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, times, learnt`` for ``texts(text binary, learn boolean)``: how often in all texts, and in those to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            for learn in (True, False):
                found = words_of(part.column("text").filter(pc.equal(part.column("learn"), learn))).flatten().value_counts()
                words, times = _binary(found.field("values")), found.field("counts")
                yield pa.RecordBatch.from_arrays([words, times, times if learn else pa.array(np.zeros(len(times), np.int64))], ["word", "times", "learnt"])

    rows = texts.select("text", "learn").mapInArrow(count, "word binary, times long, learnt long")
    return rows.groupBy("word").agg(F.sum("times").alias("times"), F.sum("learnt").alias("learnt"))


def subword_counts(words: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each subword occurs in the texts to learn from, the end of a text last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, total = Subwords(tokenizer), Counter()
        for batch in batches:
            for word, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for i in subwords[word]:
                    total[i] += times
        yield pa.RecordBatch.from_pydict({"id": pa.array(total, pa.int32()), "times": pa.array(total.values(), pa.int64())})

    rows = words.filter("learnt > 0").select("word", "learnt").mapInArrow(count, "id int, times long")
    found = rows.groupBy("id").agg(F.sum("times").alias("times")).toPandas()  # as many rows as the tokenizer has subwords at most
    counts = np.zeros(text_encoder(tokenizer).encoding.n_vocab + 1, np.int64)
    counts[found["id"]] = found["times"]
    return counts


@dataclass
class Vocabulary:
    """The model's number for each subword, the log10 share of the subword among those with the same number, and how often each number occurs."""

    number: np.ndarray
    share: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, classes: int = CLASSES) -> Vocabulary:
        own = classes**2 - 1
        order = np.argsort(-counts, kind="stable")
        number, share = np.full(len(counts), own), np.zeros(len(counts))
        number[order[:own]] = np.arange(min(own, len(counts)))
        rest = order[own:]
        share[rest] = np.log10((counts[rest] + 1) / (counts[rest] + 1).sum())
        return cls(number, share, np.bincount(number, counts, classes**2).reshape(classes, classes))


def subwords_of(words: pa.ListArray, coded: pa.DictionaryArray, subwords: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts, one after another, and where each text ends among them; ``coded`` has the texts' words without repeats."""
    distinct = [subwords[w] for w in _binary(coded.dictionary).to_pylist()]
    length = np.fromiter(map(len, distinct), np.int64, len(distinct))
    ids, at = np.fromiter(chain.from_iterable(distinct), np.int64, length.sum()), coded.indices.to_numpy()
    first, ends = (np.cumsum(length) - length)[at], np.cumsum(length[at])
    found = ids[np.arange(ends[-1]) + np.repeat(first - ends + length[at], length[at])]
    return found, ends[np.cumsum(pc.list_value_length(words).to_numpy()) - 1]


def after_an_end(numbers: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Each text's part of ``numbers``, after the end of the text before it; the first text follows the end of the last."""
    shown = np.concatenate([numbers[-1:], numbers])
    return [shown[a : b + 1] for a, b in zip([0, *ends], ends)]


def windows(texts: list[np.ndarray], length: int = WINDOW, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``seen, following, scored`` for the attention model, and the text of each window.

    Each text begins with the end of another.  Every later token is scored in
    exactly one window, ``context`` tokens or more into it, unless the text
    begins there.
    """
    ends = np.cumsum([len(t) for t in texts])
    starts = [np.arange(0, max(len(t) - 1 - context, 1), length - context) for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    inner = np.concatenate(starts)
    at = (inner + (ends - [len(t) for t in texts])[text])[:, None] + np.arange(length)
    last = ends[text][:, None] - 1
    scored = (at < last) & ((np.arange(length) >= context) | (inner == 0)[:, None])
    flat = np.concatenate(texts)
    return flat[np.minimum(at, last)], flat[np.minimum(at + 1, last)], scored, text


def _train_together(w: Weights, pieces: DataFrame, passes: int) -> Weights:
    """The mean of the weights that the trainers reach from ``w``, each over its own ``pieces(trainer, round, piece)``."""
    spark, names = pieces.sparkSession, list(w)
    for n, (rate, last_rate) in enumerate(ROUNDS):
        begin = spark.sparkContext.broadcast(w)

        def work(rows: pd.DataFrame) -> pd.DataFrame:
            own = {k: a.copy() for k, a in begin.value.items()}
            seen, following, scored, _ = windows([np.frombuffer(p, np.uint16).astype(np.int64) for p in sorted(map(zlib.decompress, rows["piece"]))])
            for i in range(passes):
                order = np.random.default_rng(i).permutation(len(seen))
                high, low = (rate + (last_rate - rate) * j / passes for j in (i, i + 1))
                train(own, seen[order], following[order], scored[order], high, low)
            values = np.concatenate([own[k].reshape(-1) for k in names])
            return pd.DataFrame({"at": np.arange(len(values)), "value": values})

        reached = pieces.filter(F.col("round") == n).groupBy("trainer").applyInPandas(work, "at int, value float")
        mean = reached.groupBy("at").agg(F.avg("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy(np.float32)
        if len(mean):
            parts = np.split(mean, np.cumsum([w[k].size for k in names])[:-1])
            w = {k: p.reshape(w[k].shape) for k, p in zip(names, parts, strict=True)}
    return w


def fit(texts: DataFrame, words: int, vocabulary: Vocabulary, tokenizer: str) -> Weights:
    """The attention model, trained on all documents of ``texts(text binary, learn boolean)`` to learn from, which have ``words`` words."""
    passes = min(8, max(1, round(TRAINER_WORDS / max(words, 1))))
    trainers = max(1, round(words / TRAINER_WORDS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer)
        for part in parts(batches):
            words = words_of(part.column("text"))
            ids, ends = subwords_of(words, words.flatten().dictionary_encode(), subwords)
            texts = after_an_end(vocabulary.number[ids].astype(np.uint16), ends)
            pieces = [zlib.compress(numbers[i : i + 1025].tobytes(), 1) for numbers in texts for i in range(0, len(numbers) - 1, 1024)]
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], ["piece"])

    place = F.xxhash64(F.monotonically_increasing_id())
    pieces = texts.filter("learn").select("text").mapInArrow(cut, "piece binary").withColumn("place", place)
    dealt = pieces.select("piece", F.pmod("place", F.lit(len(ROUNDS))).alias("round"), F.pmod(F.shiftright("place", 8), F.lit(trainers)).alias("trainer"))
    return _train_together(new_weights(vocabulary.times, window=WINDOW), stored(dealt, "training-pieces"), passes)


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, learnt, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The model and the word counts come from the rows where ``learn`` holds (null
    counts as false).  Tokens are words and one end per text; ``n_known`` of them
    occur in the ``train_tokens`` learnt from.  Both scores are log10
    probabilities of the whole text: ``base_score`` by word frequencies with one
    added to each count, ``score`` by the attention model.  A null text counts as
    empty, and has only its end.  Ids may be null or repeat; each row has its own
    result.  With nothing to learn from, the model is as it began.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stored(word_counts(rows), "words")
    total, n, distinct = words.agg(F.sum("times"), F.sum("learnt"), F.count_if(F.col("learnt") > 0)).first()
    n, spark = n or 0, docs.sparkSession
    often = F.col("times") > (total or 0) / FREQUENT
    short = F.when(F.octet_length("word") < 32, F.col("word")).otherwise(F.unhex(F.sha2("word", 256)))
    frequent = words.filter(often).select(short, "learnt").toArrow()
    vocabulary = Vocabulary.of(subword_counts(words, tokenizer))
    weights = fit(rows, n, vocabulary, tokenizer)
    shared = spark.sparkContext.broadcast(([c.combine_chunks() for c in frequent.columns], vocabulary, weights))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, learnt boolean, n_tokens long, n_known long, log_count double, score double, rare array<binary>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ((known, learnt), vocabulary, weights), subwords = shared.value, Subwords(tokenizer)
        learnt = np.append(learnt, 0)  # words that are not found have the last place
        log_count = np.log10(learnt + 1)
        for part in parts(batches):
            words = words_of(part.column("text"))
            coded, n_tokens = words.flatten().dictionary_encode(), pc.list_value_length(words).to_numpy()
            distinct, at, first = _binary(coded.dictionary), coded.indices.to_numpy(), np.cumsum(n_tokens) - n_tokens
            place = pc.fill_null(pc.index_in(brief(distinct), value_set=known), -1).to_numpy(zero_copy_only=False)[at]
            rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.add.reduceat(place < 0, first, dtype=np.int32), dtype=np.int32)), distinct.take(pa.array(at[place < 0])))

            ids, ends = subwords_of(words, coded, subwords)
            logs = np.add.reduceat(vocabulary.share[ids], np.append(0, ends[:-1]))
            seen, following, scored, of = windows(after_an_end(vocabulary.number[ids], ends))
            for i in range(0, len(seen), 256):
                some = slice(i, i + 256)
                of_place = np.repeat(of[some], scored[some].sum(1))
                logs += np.bincount(of_place, log_probs(weights, seen[some], following[some], scored[some]), len(words)) / np.log(10)
            n_known, counts = np.add.reduceat(learnt[place] > 0, first, dtype=np.int64), np.add.reduceat(log_count[place], first)
            columns = [part.column("id"), part.column("learn"), pa.array(n_tokens, pa.int64()), pa.array(n_known), pa.array(counts), pa.array(logs), rare]
            yield pa.RecordBatch.from_arrays(columns, ["id", "learnt", "n_tokens", "n_known", "log_count", "score", "rare"])

    result = stored(rows.select("id", "text", "learn").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = words.filter(~often & (F.col("learnt") > 0)).select("word", "learnt")
    found = result.select("row", F.explode("rare").alias("word")).join(rest, "word")
    found = found.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("learnt") + 1)).alias("more_log"))
    each = float(np.log10(n + distinct + 1))
    return result.join(found, "row", "left").select(
        F.col("id").alias(id_col), "learnt", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_count") + F.coalesce("more_log", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score",
    )
