"""Hashes of words and word shingles as numpy arrays, the same on every machine."""

from __future__ import annotations

import numpy as np
import pandas as pd

U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_hashes(words: list[str]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not words:
        return np.empty(0, dtype=U64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def combine(hashes: np.ndarray, offsets: list[int], count: int) -> np.ndarray:
    """``count`` hashes; the i-th covers ``hashes[i + o]`` for each offset, in order."""
    total = np.zeros(count, dtype=U64)
    for o in offsets:
        total = (total + hashes[o:o + count]) * U64(0x9E3779B97F4A7C15)
    return mix(total)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, repeats included.

    A text with fewer words is one shingle; a blank text has none.
    """
    words = word_hashes(text.split())
    if not len(words):
        return words
    width = min(width, len(words))
    return combine(words, list(range(width)), len(words) - width + 1)
