"""Per-shard Burrows-Wheeler transforms, merged by iterative interleave refinement.

The merge follows Holt and McMillan (2014). As Egidi and Manzini (2017) observed, the iteration in which two adjacent
rows diverge gives their longest common prefix (LCP) length, so the merge also yields the repeated intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix in a shard, in sorted suffix order."""

    preceding: np.ndarray
    positions: np.ndarray


def transform(symbols: np.ndarray, offset: int = 0) -> BurrowsWheelerTransform:
    """Compute a shard's BWT, sorting its suffixes by prefix doubling. Positions start at ``offset``.

    Symbols must be integers from 0 to 2**31, and each string in the shard must end in a unique sentinel.
    """
    ranks, prefix_len = symbols.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -prefix_len)
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_new_key = sorted_keys[1:] != sorted_keys[:-1]
        if is_new_key.all():
            return BurrowsWheelerTransform(symbols[order - 1], order + offset)
        ranks[order] = np.concatenate(([0], np.cumsum(is_new_key)))
        prefix_len *= 2


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards into a suffix array, sorted by the first ``depth`` symbols, and its LCP array.

    Each LCP value is relative to the previous row and capped at ``depth``. Suffixes are never compared directly: the
    *interleave* records each merged row's source shard, and each iteration stably sorts it by preceding symbol, which
    extends the sorted prefix by one symbol.
    """
    preceding = (
        np.concatenate([shard.preceding for shard in shards]).astype(np.int64) << 32
    )
    row_indices = np.arange(len(preceding))
    interleave = np.repeat(
        np.arange(len(shards), dtype=np.uint8),
        [len(shard.preceding) for shard in shards],
    )
    block_ids = np.zeros(len(row_indices), np.int32)
    lcp = np.zeros(len(row_indices), np.int32)
    for _ in range(depth):
        sorted_keys = np.sort(_apply_interleave(preceding, interleave) | row_indices)
        symbols = sorted_keys >> 32
        source_rows = sorted_keys & 0xFFFFFFFF
        interleave = interleave[source_rows]
        block_ids = block_ids[source_rows]
        same_block = (symbols[1:] == symbols[:-1]) & (block_ids[1:] == block_ids[:-1])
        if not same_block.any():
            break
        lcp[1:] += same_block
        block_ids[0] = 0
        np.cumsum(~same_block, out=block_ids[1:])
    return (
        _apply_interleave(
            np.concatenate([shard.positions for shard in shards]), interleave
        ),
        lcp,
    )


def _apply_interleave(values: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Reorder concatenated per-shard values into merged order."""
    merged = np.empty_like(values)
    merged[np.argsort(interleave, kind="stable")] = values
    return merged
