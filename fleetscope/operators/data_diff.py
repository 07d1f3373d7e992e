"""Row-by-row comparison of two large tables that should be equal.

Equal stretches are ruled out by hashes first: both tables are cut into ranges of
their key, and only the ranges whose hashes differ are read again, cut finer, and
in the end joined.  So a replica with few differences costs little more than one
scan of both sides, and hardly anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges a level of the comparison cuts each range of the level before into, as a power of two.
FAN_BITS = 10
#: Ranges are cut finer while one of them has more rows than this ...
JOIN_ROWS = 100_000
#: ... and while no more ranges than this differ, so that their list stays small.
MOST_RANGES = 10_000
#: Stretches of the key that are pushed down to the files, at most.
PUSHED = 32


@dataclass
class KeyRanges:
    """Ranges of ``2 ** bits`` successive places; a row's place is its key if that is one whole number, else a hash of its keys."""

    keys: list[str]
    number: bool
    bits: int
    ids: list[int] | None = None

    def place(self) -> Column:
        return F.col(self.keys[0]).cast("long") if self.number else F.xxhash64(*self.keys)

    def id(self) -> Column:
        return F.shiftright(self.place(), self.bits)

    def of(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` in the ranges.  For a whole-number key, its bounds reach the files."""
        if self.ids is None:
            return df
        chosen = df.filter(self.id().isin(self.ids))
        if not self.number:
            return chosen
        ids = sorted(self.ids)
        widest = sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])[: PUSHED - 1]
        starts = [0, *sorted(i for i in widest if ids[i] - ids[i - 1] > 1), len(ids)]
        spans = [F.col(self.keys[0]).between(ids[a] << self.bits, (ids[b - 1] + 1 << self.bits) - 1) for a, b in zip(starts, starts[1:])]
        return chosen.filter(reduce(Column.__or__, spans))


def _hashes(df: DataFrame, ranges: KeyRanges, columns: list[str], suffix: str) -> DataFrame:
    """Row count and two order-free hashes of each range; where a NULL stands counts as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return df.groupBy(ranges.id().alias("id")).agg(
        F.count(F.lit(1)).alias(f"n{suffix}"),
        F.sum(F.xxhash64(*columns, nulls).cast("decimal(38,0)")).alias(f"a{suffix}"),
        F.sum(F.hash(nulls, *reversed(columns)).cast("long")).alias(f"b{suffix}"),
    )


def unequal_ranges(source: DataFrame, target: DataFrame, keys: list[str], fan_bits: int = FAN_BITS, join_rows: int = JOIN_ROWS) -> KeyRanges | None:
    """The ranges of the key that hold all differences of both tables; None if there is none.

    Ranges are cut finer as long as that can rule something out: not once most of
    them differ, or each is small enough.
    """
    number = len(keys) == 1 and source.schema[keys[0]].dataType.typeName() in ("byte", "short", "integer", "long")
    ranges = KeyRanges(keys, number, 64)
    bounds = [df.agg(F.min(ranges.place()), F.max(ranges.place())).first() for df in (source, target)]
    known = [b for pair in bounds for b in pair if b is not None]
    ranges.bits = max((max(known) - min(known)).bit_length() - fan_bits, 0) if known else 0
    within = ranges  # what is read: everything at first, then the ranges found to differ
    while True:
        a, b = (_hashes(within.of(df), ranges, source.columns, s) for df, s in ((source, "_s"), (target, "_t")))
        same = F.col("a_s").eqNullSafe(F.col("a_t")) & F.col("b_s").eqNullSafe(F.col("b_t")) & F.col("n_s").eqNullSafe(F.col("n_t"))
        both = a.join(b, "id", "full").select("id", F.greatest("n_s", "n_t").alias("n"), same.alias("same")).persist()
        found, all_ranges = both.filter(~F.col("same")).select("id", "n").limit(MOST_RANGES + 1).collect(), both.count()
        both.unpersist()
        if not found:
            return None
        if len(found) > MOST_RANGES:
            return within
        within = KeyRanges(keys, number, ranges.bits, [r.id for r in found])
        if ranges.bits == 0 or max(r.n for r in found) <= join_rows or len(found) > all_ranges / 2:
            return within
        ranges = KeyRanges(keys, number, max(ranges.bits - fan_bits, 0))


def data_diff(source: DataFrame, target: DataFrame, keys: list[str], **settings: int) -> DataFrame:
    """One row per key that is on one side only or has a differing column: ``keys, status, columns``.

    Both tables have the same columns, and ``keys`` are never NULL and unique.
    ``status`` is ``source_only``, ``target_only`` or ``different``; ``columns``
    names what differs, in ascending order.  NULL equals only NULL, NaN equals
    NaN, numbers and texts are compared exactly.
    """
    ranges = unequal_ranges(source, target, keys, **settings)
    values = sorted(c for c in source.columns if c not in keys)
    if ranges is None:
        source, target = source.limit(0), target.limit(0)
    else:
        source, target = ranges.of(source), ranges.of(target)
    a, b = (df.select(*keys, F.struct(F.lit(True).alias("_here"), *values).alias(s)) for df, s in ((source, "_s"), (target, "_t")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_t.{c}")), F.lit(c)) for c in values])) if values else F.array().cast("array<string>")
    one_sided = F.when(F.col("_t").isNull(), "source_only").when(F.col("_s").isNull(), "target_only")
    joined = a.join(b, keys, "full").select(*keys, one_sided.alias("_one"), differing.alias("columns"))
    return joined.filter(F.col("_one").isNotNull() | (F.size("columns") > 0)).select(
        *keys, F.coalesce("_one", F.lit("different")).alias("status"), F.when(F.col("_one").isNull(), F.col("columns")).otherwise(F.array().cast("array<string>")).alias("columns")
    )
