"""Minimal perfect hashing of ``n`` distinct 128-bit keys to slots 0 through ``n - 1``.

At each level, keys are hashed into a bit array. Keys without a collision set their bit, and
colliding keys are rehashed into a smaller array at the next level. A key's slot is the rank of its
bit, i.e. the number of set bits before it. This uses a little over three bits per key (Limasset et
al., "Fast and scalable minimal perfect hashing", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from daybook.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Bit arrays for all levels packed into 64-bit ``words``, with the level ``sizes`` in bits."""

    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = 64 * (_BITS_PER_KEY * len(high) // 64 + 1)
            positions = _hash_to_positions(high, low, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(is_unique)
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            bits.view("<u8"), np.array([len(level) for level in levels], np.int64)
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        bit_offset = 0
        for level, num_bits in enumerate(self.sizes.tolist()):
            if not len(pending):
                break
            positions = bit_offset + _hash_to_positions(
                high[pending], low[pending], level, num_bits
            )
            word = self.words[positions >> 6]
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = word & bit_mask > 0
            ranks = self._set_before[positions >> 6] + np.bitwise_count(
                word & (bit_mask - 1)
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            bit_offset = bit_offset + num_bits
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _hash_to_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (mix64(mix64(high + level) ^ low) % num_bits).astype(np.int64)
