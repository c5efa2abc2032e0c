"""Words of a text as 64-bit ids, and ids of runs of consecutive words.

A word is a run of characters other than space, tab, newline, vertical tab, form feed
and carriage return: exactly what ``bytes.split()`` separates by, and ``bytes.lower()``
lower-cases exactly A-Z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64th."""
    return _powers(base, 1 << max(16, n.bit_length()))[:n]


def run_ids(ids: np.ndarray, length: int) -> np.ndarray:
    """One id for each run of ``length`` consecutive ids; empty if there are fewer."""
    n = len(ids) - length + 1
    if n <= 0 or length <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(ids * powers(BASE, len(ids)), dtype=np.uint64, out=sums[1:])
    runs = (sums[length:] - sums[:n]) * powers(INVERSE, n)
    return scramble(runs + np.uint64(length))


def span_ids(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One id for each run of ids from a start on, as ``run_ids`` gives for its length."""
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(ids * powers(BASE, len(ids)), dtype=np.uint64, out=sums[1:])
    runs = (sums[starts + lengths] - sums[starts]) * powers(INVERSE, len(ids) + 1)[starts]
    return scramble(runs + lengths.astype(np.uint64))


def shingles(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted distinct ids of the lower-cased text's runs of ``size`` words.

    A text of fewer words has one, its whole word sequence; a text without words none.
    """
    ids = word_ids((text or "").encode().lower().split())
    return np.unique(run_ids(ids, min(size, len(ids))))
