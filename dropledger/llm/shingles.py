"""Hashed word shingles of whole texts, computed for a batch at a time.

A word is a run of letters, marks and digits; case and everything between words are
ignored. A shingle is a run of ``WORDS`` words; a shorter text is one shingle.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from dropledger.llm.batches import offsets_and_bytes, ragged

WORDS = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def letter_hashes() -> np.ndarray:
    """A hash for every code point that belongs to a word, the same for both cases; 0 for others."""
    codes = np.zeros(0x110000, np.uint64)
    for c in range(0x110000):
        if unicodedata.category(chr(c))[0] in "LMN":
            low = chr(c).lower()
            codes[c] = ord(low) if len(low) == 1 else c
    return np.where(codes > 0, mix(codes + ODD), np.uint64(0))


@lru_cache(maxsize=1)
def mark_hashes() -> np.ndarray:
    """A hash for every punctuation mark and symbol; 0 for other code points."""
    codes = np.array([c if unicodedata.category(chr(c))[0] in "PS" else 0 for c in range(0x110000)], np.uint64)
    return np.where(codes > 0, mix(codes + ODD), np.uint64(0))


def powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(column: pa.Array, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary column in a row, and each text's number of words.

    ``hashes`` has a number for every code point; a word is a run of those above 0.
    """
    offsets, data = offsets_and_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) == 0:
        return np.empty(0, np.uint64), np.zeros(len(column), np.int64)
    letters = (letter_hashes() if hashes is None else hashes)[points]
    in_word = letters != 0
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(at_byte, offsets)
    first = bounds[:-1][bounds[:-1] < len(points)]
    starts[first] = in_word[first]
    at = np.flatnonzero(starts)
    if len(at) == 0:
        return np.empty(0, np.uint64), np.zeros(len(column), np.int64)
    lengths = np.diff(np.append(at, len(points)))
    place = np.arange(at[0], len(points)) - np.repeat(at, lengths)
    letters = letters[at[0] :] * powers(ODD, int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, at - at[0])), np.diff(np.searchsorted(at, bounds))


def shingle_hashes(words: np.ndarray, sizes: np.ndarray, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of texts given by their word hashes, and each text's number of shingles."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    position, padded = np.arange(len(words)), np.append(words, np.zeros(width, np.uint64))
    total = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(powers(ODD, width)):
        total += np.where(position + i < ends, padded[i : i + len(words)], np.uint64(0)) * factor
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    return mix(total[ragged(np.cumsum(sizes) - sizes, counts)]), counts


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All different shingles of each text: the text's row, the shingle's hash (44 bits) and its count."""
    hashes, counts = shingle_hashes(*word_hashes(column))
    rows = np.repeat(np.arange(len(column), dtype=np.uint64), counts)
    keys = np.sort(rows << np.uint64(44) | hashes >> np.uint64(20))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    times = np.diff(np.append(new, len(keys)))
    return (keys[new] >> np.uint64(44)).astype(np.int64), keys[new] & np.uint64((1 << 44) - 1), times
