"""Vectorised word splitting for batches of text, using offsets and hashes instead of strings."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    buffers,
    split_at_offsets,
    mix64,
    concat_ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches the pattern and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
SPAN_TYPE = "struct<start:int,end:int>"

_PADDING = b" " * 8
_HASH_BASE = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are hashed individually.
_LONG_WORD_BYTES = 48


class Words:
    """The words (runs of ``word_bytes``) in non-null texts, indexed across the whole batch.

    Text ``i`` contains the words in the half-open range ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", _PADDING)
        data, self.text_starts = buffers(padded)
        self._data = data.tobytes()
        in_word = np.frombuffer(b"\0" + self._data.translate(word_bytes), np.bool_)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, positions: np.ndarray) -> pa.BinaryArray:
        return self._words_and_gaps.take(2 * positions.astype(np.int64))

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join the words at ``positions`` into space-separated phrases of the given lengths."""
        phrases = to_list_array(lengths_to_offsets(lengths), self.take(positions))
        return pc.binary_join(phrases, b" ").view(pa.string())

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every ``length``-word window that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash every ``length``-word window, including those that cross text boundaries."""
        return mix64(self._polynomial(length))

    def covered(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word ranges, without merging across text boundaries."""
        if not len(starts):
            return starts, ends
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_boundary = (starts[1:] > max_ends[:-1]) | (np.diff(self.text_of(starts)) > 0)
        return (
            starts[np.append(True, is_boundary)],
            max_ends[np.append(is_boundary, True)],
        )

    def from_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each text's nullable list of ``SPAN_TYPE`` to batch-wide word ranges."""
        counts = pc.list_value_length(spans).fill_null(0).to_numpy()
        offsets = np.repeat(self.bounds[:-1], counts)
        flat = spans.flatten()
        return (
            offsets + flat.field("start").to_numpy(),
            offsets + flat.field("end").to_numpy(),
        )

    def to_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Convert sorted ranges to a ``SPAN_TYPE`` list and a covered word count for each text."""
        offsets = self.bounds[self.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets], ["start", "end"]
        )
        bounds = np.searchsorted(starts, self.bounds)
        return to_list_array(bounds, spans), np.diff(
            lengths_to_offsets(ends - starts)[bounds]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        chunks = np.ndarray(
            max(len(self._data) - 7, 0), "<u8", self._data, strides=(1,)
        )
        head = chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.astype(np.uint64) * _HASH_BASE)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[self.starts[i] : self.ends[i]]
            )
        return hashes

    @cached_property
    def _words_and_gaps(self) -> pa.BinaryArray:
        return split_at_offsets(self._data, np.append(self._edges, len(self._data)))

    def _polynomial(self, length: int) -> np.ndarray:
        if length == 1:
            return self.hashes
        half = length // 2
        half_hashes = self._polynomial(half)
        combined = (
            half_hashes[:-half] * pow(_HASH_BASE, half, 2**64) + half_hashes[half:]
        )
        return (
            combined[:-1] * _HASH_BASE + self.hashes[length - 1 :]
            if length % 2
            else combined
        )
