"""Which tokens of two tokenizers cover the same bytes of a text, and how often each pair of ids is linked so.

Bytes where tokens of both end are shared cuts.  They are found by dividing: a
shared end near the middle of a stretch is looked up by bisection, then both
halves are searched alike; a stretch without one becomes a single group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import stored
from fleetscope.llm.tokens import text_encoder

#: Pairs in more than one of so many links are looked up in memory (there are fewer of them than that); others are joined.
FREQUENT = 2_000_000
#: Tokens aligned at a time.
BATCH_TOKENS = 200_000


class TwoTokenizers:
    """Ids and byte lengths by a byte-level BPE file and by a sentencepiece model, both for a space and the text."""

    def __init__(self, first: str, second: str):
        self.first = text_encoder(first).encoding
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        size = self.second.get_piece_size()
        pieces = self.second.id_to_piece(list(range(size)))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.first_bytes = [b""] * self.first.n_vocab
        for token in self.first.token_byte_values():
            self.first_bytes[self.first.encode_single_token(token)] = token
        self.first_length, self.second_length = (np.array([len(t) for t in table]) for table in (self.first_bytes, self.second_bytes))
        # ids as text, with the sign that follows them in a written group
        self.written = [f"{i}{sign}" for size, signs in ((self.first.n_vocab, ",|"), (size, ",;")) for sign in signs for i in range(size)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both; none if the text is null or empty, or if either does not give its bytes back."""
        if text:
            a, b, whole = self.first.encode_ordinary(" " + text), self.second.encode(text), f" {text}".encode()
            if b"".join(map(self.second_bytes.__getitem__, b)) == whole == b"".join(map(self.first_bytes.__getitem__, a)):
                return np.array(a), np.array(b)
        return np.empty(0, np.int64), np.empty(0, np.int64)


@lru_cache(maxsize=1)
def two_tokenizers(first: str, second: str) -> TwoTokenizers:
    """Both tokenizers, loaded once in a Python process."""
    return TwoTokenizers(first, second)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the ascending numbers ``a`` are in the ascending numbers ``b``.

    All stretches of one depth are searched together.  Each looks at its middle,
    then ever further to both sides of it, until a shared number divides it; what
    it has passed is not looked at again.
    """
    shared = np.zeros(len(a), bool)
    begin, end, tried = np.array([0]), np.array([len(a)]), np.array([0])
    if not len(a) or not len(b):
        return shared
    while len(begin):
        middle = (begin + end) // 2
        low, high = middle - (tried + 1) // 2, middle + tried // 2
        at = np.where(tried % 2, low, high)
        found = b[np.minimum(np.searchsorted(b, a[at]), len(b) - 1)] == a[at]
        shared[at[found]] = True
        on = ~found & (tried + 1 < end - begin)
        halves = np.concatenate([begin[found], high[found] + 1]), np.concatenate([low[found], end[found]])
        whole = halves[0] < halves[1]
        begin, end = np.concatenate([begin[on], halves[0][whole]]), np.concatenate([end[on], halves[1][whole]])
        tried = np.concatenate([tried[on] + 1, np.zeros(whole.sum(), np.int64)])
    return shared


def align(texts: list[tuple[np.ndarray, np.ndarray]], tokenizers: TwoTokenizers) -> Iterator[tuple[int, str, np.ndarray]]:
    """Per text of ids by both tokenizers: number of groups, the groups as text, and ``first id << 32 | second id`` of each link."""
    first_stop, second_stop = (np.cumsum([len(t[i]) for t in texts]) for i in (0, 1))
    a, b = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
    a_end, b_end = np.cumsum(tokenizers.first_length[a]), np.cumsum(tokenizers.second_length[b])
    shared = shared_ends(a_end, b_end)
    cut_b = np.searchsorted(b_end, a_end[shared])  # last token of each group, in b
    every_end = np.concatenate([a_end, np.delete(b_end, cut_b)])
    every_end.sort(kind="stable")  # between two ends lies one link
    links = a[np.searchsorted(a_end, every_end)] << 32 | b[np.searchsorted(b_end, every_end)]

    # groups written in order: the first tokenizer's ids, then the second's
    group_a = np.cumsum(shared) - shared
    last_b = np.zeros(len(b), bool)
    last_b[cut_b] = True
    group_b = np.cumsum(last_b) - last_b
    before_b = np.concatenate([[0], cut_b + 1])
    after_a = np.flatnonzero(shared) + 1
    order = np.empty(len(a) + len(b), np.int64)
    n_a, n_b = len(tokenizers.first_bytes), len(tokenizers.second_bytes)
    order[np.arange(len(a)) + before_b[group_a]] = a + n_a * shared
    order[np.arange(len(b)) + after_a[group_b]] = b + 2 * n_a + n_b * last_b
    stops = np.concatenate([[0], np.cumsum(shared)])[first_stop]
    from_a = from_b = from_group = from_link = 0
    for to_a, to_b, to_group in zip(first_stop, second_stop, stops, strict=True):
        written = "".join(map(tokenizers.written.__getitem__, order[from_a + from_b : to_a + to_b].tolist()))
        groups = int(to_group - from_group)
        to_link = from_link + (to_a - from_a) + (to_b - from_b) - groups
        yield groups, written[:-1], links[from_link:to_link]
        from_a, from_b, from_group, from_link = to_a, to_b, to_group, to_link


def _packed(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending pairs with their numbers, in few bytes."""
    return zstandard.compress(np.diff(pairs, prepend=0).astype("<i8").tobytes() + times.astype("<i4").tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = zstandard.decompress(packed)
    n = len(raw) // 12
    return np.frombuffer(raw, "<i8", n).cumsum(), np.frombuffer(raw, "<i4", n, 8 * n)


def align_tokenizers(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens by the files ``first`` (byte-level BPE) and ``second`` (sentencepiece) lie over each other.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the groups between shared
    cuts, ``n_links`` the overlapping pairs of tokens.  The count of a pair of ids
    is the number of rows of ``docs`` that hold it linked: ``count_sum`` adds it up
    over the links, and ``n_best`` counts the links whose pair has the highest
    count for its first id.  ``groups_sha256`` is the hash of the groups as text.

    Texts that are null, empty or not given back by both tokenizers have no
    tokens: zeros, and an empty hash.  Ids may be null or repeat; every row counts.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, keys, texts = two_tokenizers(first, second), [], []

        def aligned(id_type: pa.DataType) -> pa.RecordBatch:
            rows = []
            for key, (a, b), (groups, written, links) in zip(keys, texts, align(texts, tokenizers), strict=True):
                pairs = _packed(*np.unique(links, return_counts=True))
                rows.append((key, len(a), len(b), groups, len(links), hashlib.sha256(written.encode()).hexdigest() if len(a) else "", pairs))
            kinds = [id_type, *[pa.int64()] * 4, pa.string(), pa.binary()]
            keys.clear(), texts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            held, id_type = 0, batch.schema.field(0).type
            for key, text in zip(*batch.columns, strict=True):
                keys.append(key.as_py())
                texts.append(tokenizers.encode(text.as_py()))
                held += len(texts[-1][0])
                if held > BATCH_TOKENS:
                    yield aligned(id_type)
                    held = 0
            if keys:
                yield aligned(id_type)

    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(work, schema)
    return _with_counts(stored(rows.withColumn("row", F.monotonically_increasing_id()), "alignments")).withColumnRenamed("id", id_col)


def _pair_counts(rows: DataFrame) -> DataFrame:
    """``pair, first_id, n``: how many rows hold each pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held or [np.empty(0, np.int64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

        for batch in batches:
            for packed in batch.column(0):
                held.append(_unpacked(packed.as_py())[0])
                size += len(held[-1])
                if size > 4_000_000:
                    yield counted()
                    size = 0
        yield counted()

    counts = rows.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.withColumn("first_id", F.shiftright("pair", 32))


def _with_counts(rows: DataFrame) -> DataFrame:
    counts = stored(_pair_counts(rows), "pair-counts")
    highest = counts.groupBy("first_id").agg(F.max("n").alias("highest"))  # at most one row per id of the first tokenizer
    counts = counts.join(F.broadcast(highest), "first_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > total / FREQUENT
    known = counts.filter(often).toArrow().sort_by("pair")
    shared = rows.sparkSession.sparkContext.broadcast([c.to_numpy() for c in known.columns])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())]))
        for batch in batches:
            sums = []
            for packed in batch.column(1):
                own, times = _unpacked(packed.as_py())
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                hit = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                at, seen = at[hit], times[hit].astype(np.int64)
                rare = [{"pair": p, "times": t} for p, t in zip(own[~hit].tolist(), times[~hit].tolist(), strict=True)]
                sums.append((int(seen[best[at]].sum()), int((seen * n[at]).sum()), rare))
            columns = zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), kind), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in columns)], ["row", "n_best", "count_sum", "rare"])

    sums = stored(rows.select("row", "pairs").mapInArrow(add_up, "row long, n_best long, count_sum long, rare array<struct<pair:long,times:int>>"), "pair-sums")
    rest = sums.select("row", F.inline("rare")).join(counts.filter(~often), "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    whole = sums.select("row", "n_best", "count_sum").union(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(whole, "row").select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
