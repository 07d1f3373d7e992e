"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes texts with the ids of the ``tokenizer.json`` file at ``path``.

    The file writes each byte as a printable character: itself where it is one,
    else the next free code point from 256 on.  Ids follow the order of merges,
    which is what tiktoken, the faster encoder, needs as ranks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t.get("special")}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as little-endian 32-bit numbers; none for a null or empty text."""
        if not text:
            return np.empty(0, "<u4")
        if any(s in text for s in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self.encoding.encode_ordinary(text), "<u4")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for the tokenizer file at ``path``."""
    return TextEncoder(path)
