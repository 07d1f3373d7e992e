"""Packing documents into training sequences of equal attention cost.

A document costs its length (the linear layers) plus a share of its length
squared (attention).  Documents go in descending order, each to the sequence of
lowest cost that still has room for it; when none has, it is cut.  Each task
packs what it reads, window by window, so nothing is shuffled, and no window
leaves padding: all sequences are full, but for a last few whose lengths are
powers of two.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetscope.llm.tokens import text_encoder

#: Tokens packed at a time; a task holds about this many (4 bytes each) and one document more.
WINDOW_TOKENS = 4_000_000
#: Cost of attention between a document's tokens against that of one token by itself.
QUADRATIC = 1 / 4096


def pack(lengths: list[int], capacity: int = 2048, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token of the documents once.

    The sequences are ``capacity`` long, except for a rest that is laid out in
    descending powers of two, and they are full to the last token.
    """
    total = sum(lengths)
    rooms = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length(), -1, -1) if total % capacity >> b & 1]
    pieces, rest, used = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):  # whole sequences of one long document
            pieces.append((doc, start, capacity, used, 0))
            used += 1
        if n % capacity:
            rest.append((n % capacity, -doc, n - n % capacity))
    room, cost = rooms[:], [0.0] * len(rooms)
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    lowest = np.full(capacity + 1, np.inf)  # cost of the cheapest sequence with so much room

    def put(sequence: int) -> None:
        if room[sequence]:
            heapq.heappush(by_room[room[sequence]], (cost[sequence], sequence))
            lowest[room[sequence]] = by_room[room[sequence]][0][0]

    for s in range(used, len(rooms)):
        put(s)
    for n, doc, start in sorted(rest, reverse=True):
        while n:
            at = n + int(lowest[n:].argmin())
            if lowest[at] == np.inf:  # none has room for all of it: fill the one with most room
                at = int(np.flatnonzero(lowest < np.inf)[-1])
            s = heapq.heappop(by_room[at])[1]
            lowest[at] = by_room[at][0][0] if by_room[at] else np.inf
            part = min(n, at)
            pieces.append((-doc, start, part, s, rooms[s] - at))
            room[s], cost[s] = at - part, cost[s] + part + quadratic * part * part
            n, start = n - part, start + part
            put(s)
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
    capacity: int = 2048, window_tokens: int = WINDOW_TOKENS, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` those of
    the sequence; ``doc_tokens`` is the document's length with its closing
    ``end_id``; ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian
    32-bit numbers, and ``ids`` has the ids themselves (if ``with_ids``).  A null
    text counts as empty and gives its ``end_id`` alone; ids may be null or repeat.
    ``docs`` should be a table as stored: a task that is run again must read the
    same rows to give its sequences the same numbers.
    """
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{n} long" for n in names[1:])]) + ", ids array<int>" * with_ids

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4")
        first = TaskContext.get().partitionId() << 40
        keys, tokens, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, keys, tokens, held
            pieces = pack([len(t) for t in tokens], capacity)
            for i in range(0, len(pieces), 2000):
                doc, start, length, sequence, offset = np.array(pieces[i : i + 2000], np.int64).T
                parts = [tokens[d][a : a + n] for d, a, n in zip(doc, start, length, strict=True)]
                columns = [
                    pa.array([keys[d] for d in doc], id_type), start, length, np.array([zlib.crc32(p) for p in parts], np.int64),
                    np.array([len(tokens[d]) for d in doc], np.int64), first + sequence, offset,
                ]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).view(np.int32))))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names + ["ids"] * with_ids)
            first += max((p[3] for p in pieces), default=-1) + 1
            keys, tokens, held = [], [], 0

        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                keys.append(key)
                tokens.append(ids)
                held += len(ids)
                if held >= window_tokens:
                    yield from packed()
        if tokens:
            yield from packed()

    return docs.select(id_col, text_col).mapInArrow(work, schema)
