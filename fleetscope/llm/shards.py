"""Splitting documents into shards of equal bytes by histogram sort, with DataFrame functions only.

Documents are ordered by a key whose first half is a hash of the text and whose
second half is a hash of the id, so copies of a text lie together.  The borders
between shards are found by counting the exact bytes below candidate keys: each
round counts by a longer prefix of the key, inside those prefixes that still hold
a border.  Once all borders are close enough, the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import saved

#: Key prefixes (hexadecimal digits) of each round: 4096 candidates per open border, at most.
TEXT_PREFIXES, ID_PREFIXES = (3, 6, 9, 12, 15, 16), (19, 22, 25, 28, 31, 32)


def shard_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """32 hexadecimal digits: hash of the text, then hash of the id."""
    return F.lower(F.concat(F.lpad(F.hex(F.xxhash64(text_col)), 16, "0"), F.lpad(F.hex(F.xxhash64(id_col)), 16, "0")))


def _after(prefix: str) -> str:
    """The first key behind all keys with ``prefix``."""
    following = f"{int(prefix, 16) + 1:0{len(prefix)}x}"
    return following if len(following) == len(prefix) else "g"


def find_borders(sizes: DataFrame, shards: int, tolerance: float = 0.0005, cut_copies: float = 0.01) -> list[str]:
    """Keys that open shards 1, 2, ... of ``sizes`` (``key``, ``size``), so that all hold nearly equal sizes.

    A border is settled within ``tolerance`` of a shard's size, or beside the one
    document it would cut.  It goes between copies of one text only if the nearer
    end of these copies is more than ``cut_copies`` of a shard's size away.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    each = total / shards
    open_ = {i: ("", 0) for i in range(1, shards)}  # border: key prefix that holds it, sizes below that prefix
    borders: dict[int, str] = {}
    for digits in (*TEXT_PREFIXES, *ID_PREFIXES):
        if not open_ or not total:
            break
        within = sorted({p for p, _ in open_.values()})
        rows = sizes if within == [""] else sizes.filter(F.substring("key", 1, len(within[0])).isin(within))
        counts = rows.groupBy(F.substring("key", 1, digits).alias("p")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        found: dict[str, list] = {p: [] for p in within}
        for r in sorted(counts):
            found[r.p[: len(within[0])]].append(r)
        for i, (prefix, below) in list(open_.items()):
            parts = found[prefix]
            ends = [below + x for x in accumulate(r["size"] for r in parts)]
            k = min(bisect_left(ends, i * each), len(parts) - 1)
            start = ends[k] - parts[k]["size"]
            nearer, key = min((abs(start - i * each), parts[k].p), (abs(ends[k] - i * each), _after(parts[k].p)))
            allowed = cut_copies if digits == TEXT_PREFIXES[-1] else tolerance
            if nearer <= allowed * each or parts[k].n == 1 or digits == ID_PREFIXES[-1]:
                borders[i] = key
                del open_[i]
            else:
                open_[i] = (parts[k].p, start)
    return sorted(borders.values())


def shard_documents(docs: DataFrame, size: Column, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``shard`` (from 0) and ``slot``, the gapless place in it.

    ``size`` is what is to be equal.  Null texts and null ids have hashes like any
    other; rows that repeat stay together; an empty table stays empty.  A column
    of ``docs`` that is called ``shard`` or ``slot`` is replaced.  A shard is laid
    out in 256 sections by a hash of the id, whose first slots come from counts,
    so no task has to hold a whole shard.
    """
    sizes = saved(docs.select(shard_key(id_col, text_col).alias("_key"), size.alias("size")))
    borders = F.array(*[F.lit(b) for b in find_borders(sizes.withColumnRenamed("_key", "key"), shards)]).cast("array<string>")
    place = {"shard": F.size(F.filter(borders, lambda b: b <= F.col("_key"))).cast("int"), "_section": F.substring("_key", 17, 2)}
    earlier = Window.partitionBy("shard").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    counts = sizes.withColumns(place).groupBy("shard", "_section").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")  # 256 rows a shard, at most
    keyed = docs.withColumn("_key", shard_key(id_col, text_col)).withColumns(place).join(F.broadcast(starts), ["shard", "_section"])
    number = F.row_number().over(Window.partitionBy("shard", "_section").orderBy("_key"))
    return keyed.withColumn("slot", (F.col("_start") + number - 1).cast("long")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot"
    )
