"""Vectorised hashes of words and runs of words over many texts at once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once, unless a single word is longer.
_PIECE = 1 << 20
#: Letters, digits and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
#: Characters of scripts that write no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese).
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each text's words begin (and the end).

    Texts are compared in lower case; punctuation and white space only part words.
    In scripts without spaces every character is a word.
    """
    parted = [t if not t or t.isascii() else UNSPACED.sub(r" \g<0> ", t) for t in texts]
    encoded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in parted]
    data = np.frombuffer(b" ".join([*encoded, b""]) + b" ", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        until = max(int(np.searchsorted(ends, base + _PIECE, "right")), at + 1)
        length = int(ends[until - 1] - base)
        up, down = _powers(max(_PIECE, 1 << length.bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((data[base:base + length].astype(np.uint64) + np.uint64(1)) * up[:length], out=sums[1:])
        s, e = starts[at:until] - base, ends[at:until] - base
        out[at:until] = (sums[e] - sums[s]) * down[s]
        at = until
    begin = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return mix(out), np.searchsorted(starts, begin)


def shingle_hashes(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence is one shingle."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return mix(out)
