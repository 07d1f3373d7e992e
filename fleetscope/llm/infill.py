"""Texts rearranged so that a model learns to fill in their middle, cut between lines.

Where each line ends is kept in a small index, learnt per text: straight segments
predict a line's end from its rank with a bounded error, and one byte per line
corrects the prediction exactly.  With the index stored, a text can be cut anew
for every epoch without reading it for line ends again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Most characters by which a segment may miss a line's end, so that a correction fits a byte.
BOUND = 120
#: Binary places of a segment's slope.
PLACES = 30

INDEX = "lines int, first array<int>, base array<long>, slope array<long>, correction binary"


def line_ends(text: str) -> np.ndarray:
    """Characters before and after each line of ``text``: 0, then the end of every line."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") == 10) + 1
    rest = [len(text)] if text and not text.endswith("\n") else []
    return np.concatenate([[0], ends, rest]).astype(np.int64)


def fit_segments(offsets: np.ndarray) -> tuple[list[int], list[int], list[int], bytes]:
    """Segments over ascending ``offsets`` by rank: first ranks, offsets there, slopes, and what each prediction lacks (plus 128).

    A segment takes in ranks as long as one slope from its first offset misses none by more than ``BOUND``.
    """
    first, base, slope, correction = [], [], [], []
    at = 0
    while at < len(offsets):
        reach, ahead, low, high = at + 1, 16, -np.inf, np.inf
        while reach < len(offsets):
            part = offsets[reach : reach + ahead]
            run = np.arange(reach - at, reach - at + len(part))
            lows = np.maximum(np.maximum.accumulate((part - offsets[at] - BOUND) / run), low)
            highs = np.minimum(np.minimum.accumulate((part - offsets[at] + BOUND) / run), high)
            fits = int(np.argmin(np.append(lows <= highs, False)))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            reach, ahead = reach + fits, ahead * 2
            if fits < len(part):
                break
        steep = round((low + high) / 2 * 2**PLACES) if reach > at + 1 else 0
        first.append(at)
        base.append(int(offsets[at]))
        slope.append(steep)
        correction.append(offsets[at:reach] - offsets[at] - (steep * np.arange(reach - at) >> PLACES) + 128)
        at = reach
    return first, base, slope, np.concatenate(correction).astype(np.uint8).tobytes()


def line_index(text: str | Column) -> Column:
    """The index of each text's line ends (null texts count as empty)."""

    @F.pandas_udf(INDEX)
    def fit(texts: pd.Series) -> pd.DataFrame:
        ends = [line_ends(t or "") for t in texts]
        return pd.DataFrame([(len(e) - 1, *fit_segments(e)) for e in ends], columns=["lines", "first", "base", "slope", "correction"])

    return fit(text)


def end_of_line(index: Column, rank: Column) -> Column:
    """Characters up to the end of line number ``rank`` (0: none), by the segment that covers it and its correction."""
    segment = F.size(F.filter(index["first"], lambda x: x <= rank)) - 1
    predicted = F.get(index["base"], segment) + F.shiftright(F.get(index["slope"], segment) * (rank - F.get(index["first"], segment)), PLACES)
    correction = F.conv(F.hex(F.substring(index["correction"], rank + 1, F.lit(1))), 16, 10).cast("int") - 128
    return (predicted + correction).cast("int")


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> DataFrame:
    """``id_col, lines, form, prefix_chars, middle_chars, output`` of every row of ``docs``.

    Two lines' ends, drawn by a hash of ``seed`` and the id, cut the text into
    prefix, middle and suffix, each possibly empty.  ``rate`` percent of the texts
    are rearranged, ``suffix_first`` percent of those with the suffix in front
    (form ``spm``, else ``psm``).  Others stay as they are (form ``plain``, without
    lengths), and so do empty texts, null ones, which count as empty, and those
    that contain a mark.  Rows with a null id are cut as if their id were empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *[d.alias(f"h{i}") for i, d in enumerate(drawn)]).withColumn("index", line_index("text"))
    ranks = [(F.col(h) % (F.col("index.lines") + 1)).cast("int") for h in ("h0", "h1")]
    rows = rows.withColumns({"from": end_of_line(F.col("index"), F.least(*ranks)), "to": end_of_line(F.col("index"), F.greatest(*ranks))})
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("h2") % 100 >= rate)
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("from")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", F.col("from") + 1, F.col("to") - F.col("from")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", F.col("to") + 1, F.length("text")))
    cut = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), F.col("index.lines").cast("long").alias("lines"), "form",
        F.when(cut, F.col("from")).cast("long").alias("prefix_chars"), F.when(cut, F.col("to") - F.col("from")).cast("long").alias("middle_chars"),
        F.when(~cut, F.col("text")).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle)).alias("output"),
    )


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
