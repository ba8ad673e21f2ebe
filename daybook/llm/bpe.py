"""Byte-level BPE as a tree reduction over a monoid.

Encodings of byte strings form a monoid: joining two gives the encoding of the concatenated strings.
A piece is therefore encoded by recursively halving it down to a few bytes and joining the results.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if
every adjacent pair is stable, meaning it re-encodes to the same two tokens in isolation. (If any
merge crossed a token boundary, the first such merge would also occur in the isolated pair.) Pairs
within each half are already stable, so only a window around the split point is re-encoded. It grows
until the pairs at both edges are stable too, which guarantees that no token outside it changes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.llm import tasks
from daybook.llm.arrays import lengths_to_offsets, buffers, split_at_offsets
from daybook.llm.chunks import ChunkEncoder
from daybook.llm.frames import text_or_empty, with_struct_fields

Tokens = tuple[int, ...]

# Pre-tokenisation pattern used with the rank files. Tokens never span two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LEAF_BYTES = 3
_LEAF_TOKENS = 2**16
# Long runs of one byte merge in powers of two, so aligned splits fall on token boundaries.
_ALIGNMENT = 64
_MAX_CACHE_ENTRIES = 2**17
_MAX_CACHE_KEY_BYTES = 24
_SLICE_BYTES = 2**22


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Each token's merge rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary ranks every single byte")
        self.ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._table = pa.array(
            map(self._bytes_of.get, range(max(self._bytes_of) + 1)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._half, self._window = _BoundedCache(self.reduce), _BoundedCache(self.merge)
        self._holds = lru_cache(_MAX_CACHE_ENTRIES)(self._pair_holds)
        self._chunks = ChunkEncoder(lambda chunks: map(self.encode_text, chunks))

    def __reduce__(self):
        return type(self), (self.ranks,)

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._chunks.encode(texts)

    def encode_text(self, text: str) -> list[int]:
        ids = []
        for match in self._split(text):
            piece = match.encode()
            token_id = self.ranks.get(piece)
            ids += self.reduce(piece) if token_id is None else (token_id,)
        return ids

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Raises on null or out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        sizes = pc.binary_length(self._table).take(flat_ids)
        if sizes.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        list_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return split_at_offsets(
            self._concatenated(flat_ids),
            lengths_to_offsets(sizes.to_numpy())[list_offsets],
        )

    def reduce(self, piece: bytes) -> Tokens:
        """Encode a piece by recursively encoding its halves and joining them."""
        if len(piece) <= _LEAF_BYTES:
            return self._window[piece]
        mid = len(piece) // 2
        mid = mid - mid % _ALIGNMENT or mid
        return self.join(self._half[piece[:mid]], self._half[piece[mid:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings, doubling each side of the window until its edge pair is stable."""
        if not left or not right or self._holds(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            head, tail = left[:-n_left], right[n_right:]
            window = self._window[
                b"".join(map(self._bytes_of.get, left[-n_left:] + right[:n_right]))
            ]
            if head and not self._holds(head[-1], window[0]):
                n_left *= 2
            elif tail and not self._holds(window[-1], tail[0]):
                n_right *= 2
            else:
                return head + window + tail

    def merge(self, piece: bytes) -> Tokens:
        """Run standard BPE on a leaf or window, merging the lowest-ranked, leftmost pair first."""
        ranks, size = self.ranks, len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = ((ranks.get(piece[i : i + 2]), i, i + 2) for i in range(size - 1))
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            mid = ends[start]
            if not 0 < mid < size or ends[mid] != end:
                continue
            ends[start], ends[mid], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := ranks.get(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return tuple(ranks[piece[start:end]] for start, end in enumerate(ends) if end)

    def _pair_holds(self, first: int, second: int) -> bool:
        return self._window[self._bytes_of[first] + self._bytes_of[second]] == (
            first,
            second,
        )

    def _concatenated(self, ids: pa.Array) -> np.ndarray:
        """Decode token ids by recursively decoding each half and concatenating the bytes."""
        if len(ids) <= _LEAF_TOKENS:
            return buffers(self._table.take(ids))[0]
        mid = len(ids) // 2
        return np.concatenate(
            [self._concatenated(ids[:mid]), self._concatenated(ids[mid:])]
        )


class _BoundedCache(dict):
    """Memoisation cache for short byte strings that is cleared when full."""

    def __init__(self, encode_fn: Callable[[bytes], Tokens]):
        self._function = encode_fn

    def __missing__(self, piece: bytes) -> Tokens:
        tokens = self._function(piece)
        if len(piece) <= _MAX_CACHE_KEY_BYTES:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[piece] = tokens
        return tokens


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` to each row, without special tokens and without a shuffle.

    The result depends only on the full text, so duplicate rows get the same tokens. Null or empty
    text produces no tokens, and empty input produces empty output.
    """
    return _apply_codec(
        docs, codec, lambda bpe, texts: [bpe.encode(texts)], "token_ids array<int>"
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null list gives empty bytes."""
    ids = col("token_ids")
    return _apply_codec(
        df, codec, lambda bpe, batch: [bpe.decode(batch)], "decoded binary", ids
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass."""

    def encode_and_decode(bpe: BytePairCodec, texts: pa.Array) -> list[pa.Array]:
        ids = bpe.encode(texts)
        return [ids, bpe.decode(ids)]

    return _apply_codec(
        docs, codec, encode_and_decode, "token_ids array<int>, decoded binary"
    )


def _apply_codec(
    df: DataFrame, codec: BytePairCodec, func, schema: str, input_col=None
) -> DataFrame:
    spark = df.sparkSession
    codec_bc = spark.sparkContext.broadcast(codec)
    column = text_or_empty() if input_col is None else input_col
    results = tasks.map_rows(
        spark,
        lambda values: func(codec_bc.value, values),
        schema,
        column,
        slice_bytes=_SLICE_BYTES,
    )
    return with_struct_fields(df, results)
