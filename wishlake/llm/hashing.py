"""Hashing for words, shingles and sliding windows, plus content-defined sampling with minimizers and MinHash."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from wishlake.llm.batches import run_starts

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_MINHASH_COLUMNS = 2048
# Translation table for UTF-8 bytes: lower-cases A to Z and maps non-alphanumeric ASCII to a space.
WORD_NORMALIZATION_TABLE = bytes(
    value if value >= 0x80 or bytes([value]).isalnum() else 0x20 for value in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * _FIRST
    mixed ^= mixed >> 32
    mixed *= _SECOND
    return mixed


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def word_hashes(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and hash each word. Only A to Z are lower-cased."""
    return hash_strings(text.lower().split())


def normalized_word_hashes(text: bytes) -> np.ndarray:
    """Like ``word_hashes``, but ASCII punctuation also separates words."""
    return hash_strings(text.translate(WORD_NORMALIZATION_TABLE).split())


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` items, given the hashes of all windows of ``covered`` items.

    Each step doubles the window size. The two halves may overlap in the last step, so hashes are only comparable
    between windows of the same width.
    """
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct ``width``-word shingles.

    A text with at least one word but fewer than ``width`` is a single shingle.
    """
    words = word_hashes(text)
    if 0 < len(words) < width:
        return hash_strings([words.tobytes()])
    return distinct(window_hashes(words, width))


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Hashes are compared on their upper 32 bits, and ties go to the lowest index.
    """
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


class MinHasher:
    """Computes ``keys`` LSH band keys per set, each from a separate band of ``rows`` minhashes.

    Two sets with Jaccard similarity ``s`` match on any given key with probability ``s ** rows``.
    """

    def __init__(self, keys: int, rows: int):
        self._shape = (keys, rows)
        self._salts = mix64(np.arange(1, keys * rows + 1, dtype=np.uint64) * _GOLDEN)
        self._multipliers = (self._salts >> 32).astype(np.uint32)[:, None] | np.uint32(
            1
        )

    def keys(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of band keys for each set of 64-bit hashes."""
        signatures = np.full((len(hash_sets), len(self._salts)), 2**32 - 1, np.uint32)
        for signature, hash_set in zip(signatures, hash_sets, strict=True):
            values = hash_set.astype(np.uint32)
            for start in range(0, len(values), _MINHASH_COLUMNS):
                np.minimum(
                    signature,
                    (self._multipliers * values[start : start + _MINHASH_COLUMNS]).min(
                        axis=1
                    ),
                    out=signature,
                )
        return (
            mix64(signatures + self._salts)
            .reshape(len(hash_sets), *self._shape)
            .sum(axis=2)
            .view(np.int64)
        )
