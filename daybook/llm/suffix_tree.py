"""Build one subtree of a sparse word-level suffix tree and find repeats from its deep nodes.

The tree contains only suffixes that start at an anchor. A window's anchor is the start of its
minimizer (the n-gram with the smallest hash), so identical windows have it at the same offset and
adjacent windows usually share it. Every repeated window therefore passes through an internal node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import mix64, find_run_starts
from daybook.llm.words import Words


class Anchors(NamedTuple):
    """The word position and prefix hash of each anchor, and the word range its windows cover."""

    positions: np.ndarray
    prefixes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, prefix_words: int) -> Anchors:
        hashes = words.window_hashes(prefix_words)
        sliding_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        ngrams_per_window = window - prefix_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        starts = words.window_starts(window)
        positions = (sliding_min[starts] & 0xFFFFFFFF).astype(np.int64)
        run_starts = find_run_starts(positions)
        ends = starts[run_starts] + np.diff(run_starts, append=len(starts)) - 1 + window
        return cls(
            positions[run_starts],
            hashes[positions[run_starts]].view(np.int64),
            starts[run_starts],
            ends,
        )

    def digests(self, words: Words, window: int) -> np.ndarray:
        """Hash each anchor's word range using its first and last windows, which together cover it."""
        hashes = words.window_hashes(window)
        lengths = (self.ends - self.starts).astype(np.uint64)
        return (mix64(hashes[self.starts] + lengths) ^ hashes[self.ends - window]).view(
            np.int64
        )


class Subtree:
    """A compacted trie, stored as sorted leaves and their longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(
            paths.view(f"V{paths.shape[1] * paths.itemsize}").ravel()
        )
        sorted_paths = paths[self._leaves]
        mismatches = sorted_paths[1:] != sorted_paths[:-1]
        self._depths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return an id for each leaf's shallowest ancestor whose depth is at least ``depth``."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._depths < depth)
        return node_ids


def find_repeated_windows(
    contexts: pa.Array, anchor_offsets: np.ndarray, doc_keys: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix indices and word ranges of windows that also occur in an earlier document.

    Suffix ``i`` starts ``anchor_offsets[i]`` words into its context. A forward tree gives the match
    length to the right, and a backward tree over the preceding words gives it to the left. Leaves
    that share nodes whose depths add up to ``window`` share a window. Words are compared exactly.
    """
    words = Words(contexts)
    word_ids = pc.dictionary_encode(
        words.take(np.arange(len(words)))
    ).indices.to_numpy()
    suffix_starts = (words.bounds[:-1] + anchor_offsets)[:, None]
    suffix_lengths = words.counts - anchor_offsets

    def build_subtree(offsets: np.ndarray, lengths: np.ndarray) -> Subtree:
        in_bounds = np.arange(len(offsets)) < lengths[:, None]
        return Subtree(
            np.where(in_bounds, word_ids.take(suffix_starts + offsets, mode="clip"), -1)
        )

    lookbacks = np.arange(anchor_offsets.max() + 1)
    forward = build_subtree(np.arange(window), suffix_lengths)
    backward = build_subtree(-1 - lookbacks, anchor_offsets)
    starts = np.zeros(len(anchor_offsets), np.int64)
    ends = np.zeros(len(anchor_offsets), np.int64)
    for lookback in lookbacks:
        leaves = np.flatnonzero(
            (anchor_offsets >= lookback) & (suffix_lengths >= window - lookback)
        )
        node_pairs = forward.nodes_at(window - lookback) << 32 | backward.nodes_at(
            lookback
        )
        _, first_indices, group_ids = np.unique(
            node_pairs[leaves], return_index=True, return_inverse=True
        )
        min_doc_keys = doc_keys[leaves[first_indices]]
        np.minimum.at(min_doc_keys, group_ids, doc_keys[leaves])
        duplicates = leaves[doc_keys[leaves] > min_doc_keys[group_ids]]
        starts[duplicates] = anchor_offsets[duplicates] - lookback
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    repeated = np.flatnonzero(ends)
    return repeated, starts[repeated], ends[repeated]
