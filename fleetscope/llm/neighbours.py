"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A vector is centred, turned by a random rotation and kept as the signs of its
components, packed into bits, with two scalars: its length and how well the signs
point its way.  From these the inner product with any query is estimated, with a
bound on the error.  Only vectors whose upper bound reaches the lower bound of
the k-th best are compared in full.  Vectors and queries meet block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import saved

#: Vectors and queries per block, about.
BLOCK, QUERY_BLOCK = 8192, 4096
#: Bits of a code, at least: vectors with fewer components are turned into a wider space, which makes the estimates sharper.
BITS = 256
#: Width of the error bound in standard deviations of the estimate.
SURENESS = 3.0


def rotation(dims: int, bits: int = BITS, seed: int = 42) -> np.ndarray:
    """A random rotation of ``dims`` components into ``bits`` (never fewer than ``dims``) that keeps all inner products."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((max(dims, bits), dims)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths and agreements of centred, rotated vectors, and their centre."""
    centre = vectors.mean(0)
    x = (vectors - centre) @ turn
    length = np.linalg.norm(x, axis=1)
    agreement = np.abs(x).sum(1) / np.sqrt(x.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(x > 0, axis=1), length, np.where(length > 0, agreement, 1.0), centre


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, turn: np.ndarray) -> Iterator[pd.DataFrame]:
    """The ``k`` best of one block for each query: largest inner product, then smaller id; the query itself is left out.

    The ``k`` vectors of the largest estimates are compared in full first.  Then
    only those whose upper bound reaches the least of these products can be better.
    """
    unit = np.abs(vectors).max()  # estimates are made in single precision, whatever the size of the numbers
    codes, length, agreement, centre = encode(vectors / unit, turn)
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    signs *= (length / agreement / np.sqrt(bits)).astype(np.float32)[:, None]
    margin = SURENESS * length / agreement * np.sqrt(np.maximum(0, 1 - agreement**2) / max(1, bits - 1)) + 1e-5 * (1 + length)
    margin = margin.astype(np.float32)
    for i in range(0, len(queries), 64):
        own_ids, own = query_ids[i : i + 64], queries[i : i + 64]
        sizes = np.abs(own).max(1, keepdims=True)
        sizes = sizes * np.linalg.norm(own / sizes, axis=1, keepdims=True)
        q = own / sizes
        estimate = (q @ turn).astype(np.float32) @ signs.T + (q @ centre).astype(np.float32)[:, None]
        estimate[own_ids[:, None] == ids] = -np.inf
        floor = np.full((len(q), 1), -np.finfo(np.float32).max, np.float32)
        if len(ids) > k + 1:
            first = np.argpartition(estimate, len(ids) - k, axis=1)[:, -k:]
            floor = np.einsum("qkd,qd->qk", vectors[first] / unit, q).min(1, keepdims=True).astype(np.float32)
        estimate += margin
        found = []
        for query, vector, reaches in zip(own_ids, own, estimate >= floor, strict=True):
            near = np.flatnonzero(reaches)
            score = vectors[near] @ vector
            if len(near) > k:
                best = score >= np.partition(score, len(near) - k)[len(near) - k]
                near, score = near[best], score[best]
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query), ids[near][best], score[best]))
        yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _packed(rows: DataFrame, block: int, name: str) -> DataFrame:
    """One row per block of about ``block`` vectors: ids and vectors as bytes."""
    blocks = max(1, -(-rows.count() // block))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(part["vector"].to_list()).astype("<f8")
        return pd.DataFrame({name: [part["part"].iloc[0]], f"{name}_ids": [part["id"].to_numpy("<i8").tobytes()], f"{name}_vectors": [vectors.tobytes()]})

    parts = rows.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))
    return parts.groupBy("part").applyInPandas(pack, f"{name} int, {name}_ids binary, {name}_vectors binary")


def _searcher(k: int, dims: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(dims)
        for batch in batches:
            for r in batch.itertuples():
                ids, query_ids = np.frombuffer(r.c_ids, "<i8"), np.frombuffer(r.q_ids, "<i8")
                vectors, queries = (np.frombuffer(x, "<f8").reshape(-1, dims) for x in (r.c_vectors, r.q_vectors))
                yield pd.concat(search(ids, vectors, query_ids, queries, k, turn))

    return work


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with all other vectors.

    ``is_query`` is a condition on the id column.  Scores are inner products of
    the vectors as given, in double precision; ties go to the smaller id.  Rows
    with a null id, and vectors that are null, zero, of another length than most,
    or hold a null or a non-finite number, take no part.  Of rows that share an id
    one counts, with the smallest vector.  With few vectors a query
    gets all there are.
    """
    v = F.col("vector")
    usable = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.dropna(subset=["id", "vector"]).filter(usable).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = saved(rows.withColumn("dims", F.size("vector")))
    common = rows.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 1
    rows = rows.filter(F.col("dims") == dims)
    questions = saved(_packed(rows.filter("asks"), QUERY_BLOCK, "q"))
    blocks = _packed(rows, BLOCK, "c").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(max(0, questions.count() - 1)))))
    # each block of queries against each block of vectors
    found = blocks.join(questions, "q").repartition("c", "q").mapInPandas(_searcher(k, dims), "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
