"""Token counts that follow edits: a segment tree per document over runs of its words.

The leaves of a tree are runs of text cut where a tokenizer cuts whatever
surrounds it: before a single space between two other characters.  Each node has
the characters and tokens below it.  An edit encodes anew only the leaves that it
touches, with enough text around it that the cuts still hold, and then corrects
the sums above them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.llm.tokens import TextEncoder, text_encoder

#: Characters per leaf, about.
LEAF = 512
TREE = "chars array<int>, tokens array<int>"


def runs(text: str, size: int = LEAF) -> list[str]:
    """``text`` in runs of at least ``size`` characters (the last may be shorter), cut where no token can span."""
    out, start = [], 0
    while (at := text.find(" ", start + size)) > 0:
        while 0 < at < len(text) - 1 and (text[at - 1].isspace() or text[at + 1].isspace()):
            at = text.find(" ", at + 1)
        if not 0 < at < len(text) - 1:
            break
        out.append(text[start:at])
        start = at
    return [*out, text[start:]]


def build(text: str | None, encoder: TextEncoder) -> np.ndarray:
    """Tree of a text as an array of (characters, tokens): the root at 1, the children of ``i`` at ``2 i`` and ``2 i + 1``."""
    parts = runs(text or "")
    width = 1 << (len(parts) - 1).bit_length()
    tree = np.zeros((2 * width, 2), np.int32)
    tree[width : width + len(parts)] = [(len(p), len(encoder.encode(p))) for p in parts]
    _sum_above(tree, width, 2 * width - 1)
    return tree


def _sum_above(tree: np.ndarray, first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        tree[first : last + 1] = tree[2 * first : 2 * last + 2].reshape(-1, 2, 2).sum(1)


def _leaf(tree: np.ndarray, at: int) -> tuple[int, int]:
    """Node of the leaf that holds character ``at``, and the characters before that leaf."""
    node, before = 1, 0
    while 2 * node < len(tree):
        node *= 2
        if at >= before + tree[node, 0]:
            before += int(tree[node, 0])
            node += 1
    return node, before


def edit(text: str | None, tree: np.ndarray, at: int, removed: int, inserted: str | None, encoder: TextEncoder) -> tuple[np.ndarray, int]:
    """Tree after ``removed`` characters of ``text`` from ``at`` on gave way to ``inserted``, and the characters encoded for it.

    ``at`` and ``removed`` are held within the text.
    """
    text, inserted = text or "", inserted or ""
    at = min(max(0, at), len(text))
    removed = min(max(0, removed), len(text) - at)
    if not text:
        return build(inserted, encoder), len(inserted)
    # a cut holds if the characters beside it stay, so leaves that begin or end next to the edit are in it
    first, start = _leaf(tree, max(0, at - 2))
    last, before = _leaf(tree, min(at + removed + 1, len(text) - 1))
    end = before + int(tree[last, 0])
    region = text[start:at] + inserted + text[at + removed : end]
    leaves = last - first + 1
    if len(region) > 4 * LEAF * leaves:  # outgrown its leaves
        return build(text[:at] + inserted + text[at + removed :], encoder), len(text) - removed + len(inserted)
    parts = runs(region, max(LEAF, -(-len(region) // leaves)))
    tree = tree.copy()
    tree[first : last + 1] = 0
    tree[first : first + len(parts)] = [(len(p), len(encoder.encode(p))) for p in parts]
    _sum_above(tree, first, last)
    return tree, len(region)


def token_tree(text: str | Column, tokenizer: str) -> Column:
    """Struct (``TREE``) of each text's tree; ``tokens[1]`` is its token count.  A null text counts as empty."""

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        made = [build(t, text_encoder(tokenizer)) for t in texts]
        return pd.DataFrame({"chars": [t[:, 0] for t in made], "tokens": [t[:, 1] for t in made]})

    return trees(text)


def edited_tree(text: str | Column, tree: str | Column, at: str | Column, removed: str | Column, inserted: str | Column, tokenizer: str) -> Column:
    """Struct of the tree after an edit, and ``encoded``: the characters that were encoded again.

    Null numbers count as 0 and a null ``inserted`` as empty.
    """

    @F.pandas_udf(f"{TREE}, encoded long")
    def trees(text: pd.Series, tree: pd.DataFrame, at: pd.Series, removed: pd.Series, inserted: pd.Series) -> pd.DataFrame:
        encoder, out = text_encoder(tokenizer), []
        for t, chars, tokens, a, r, new in zip(text, tree["chars"], tree["tokens"], at.fillna(0), removed.fillna(0), inserted, strict=True):
            after, encoded = edit(t, np.stack([chars, tokens], axis=1), int(a), int(r), new, encoder)
            out.append((after[:, 0], after[:, 1], encoded))
        return pd.DataFrame(out, columns=["chars", "tokens", "encoded"])

    return trees(text, tree, at, removed, inserted)
