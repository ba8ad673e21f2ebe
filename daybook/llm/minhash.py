"""Word shingling and circulant MinHash signatures.

Uses two permutations instead of one per signature coordinate (Li and Li, "C-MinHash", 2022). The
first permutes the shingles, and coordinate ``k`` is their minimum under the second, circularly
shifted by ``k``. All values for a shingle are therefore a contiguous slice of one lookup table, so
no rehashing is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.arrays import mix64, find_run_starts
from daybook.llm.words import Words

_UNIVERSE_SIZE = 2**21
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    The number of bands, each of ``band_rows`` coordinates, is chosen so that a pair exactly at the
    threshold shares no band with probability at most ``miss``. The false negative rate is lower
    for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError(
                "shingles and bands cannot be empty, and percent is from 1 to 100"
            )

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it is blank.
        """
        words = Words(pc.ascii_lower(texts))
        window_hashes = words.window_hashes(self.shingle_words)
        shingle_sets = []
        for start, word_count in zip(words.bounds.tolist(), words.counts.tolist()):
            if word_count >= self.shingle_words:
                sorted_hashes = np.sort(
                    window_hashes[start : start + word_count - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
            else:
                text_hash = xxhash.xxh3_64_intdigest(
                    words.hashes[start : start + word_count].tobytes()
                )
                shingle_sets.append(
                    np.array([text_hash] if word_count else [], np.uint64)
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature of length ``bands * band_rows`` for each shingle set."""
        length = self.bands * self.band_rows
        initial_perm, shifted_perms = permutations(self.seed, length)
        signatures = np.full((len(shingle_sets), length), _UNIVERSE_SIZE, np.int32)
        for signature, shingles in zip(signatures, shingle_sets):
            positions = initial_perm[shingles % _UNIVERSE_SIZE]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                batch_min = shifted_perms[
                    positions[start : start + _SHINGLE_BATCH_SIZE]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one LSH bucket hash per signature band for each shingle set."""
        banded = (
            self.signatures(shingle_sets)
            .astype(np.uint64)
            .reshape(-1, self.bands, self.band_rows)
        )
        hashes = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            hashes = mix64(hashes ^ banded[:, :, row])
        return hashes.view(np.int64)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


@lru_cache(maxsize=1)
def permutations(seed: int, num_shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose column ``k`` is the second rotated by ``k``."""
    rng = np.random.RandomState(seed)
    first, second = (rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2))
    return first, sliding_window_view(
        np.concatenate([second, second[: num_shifts - 1]]), num_shifts
    )
