"""Cached tokenisation that avoids re-encoding repeated words.

Texts are split into chunks before the last whitespace character preceding a word, and between a
letter and a punctuation mark. The tokenizers used here never look across these boundaries, so a
text's token ids are the concatenation of its chunks' ids. Most chunks repeat, so they cache well.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import to_bytes_list, to_list_array, buffers, split_at_offsets
from daybook.llm.words import byte_class

_SPACE_BYTES = byte_class(rb"[\x20\x09-\x0D]")
# Bytes that cannot start an ASCII or Unicode whitespace character.
_NON_SPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D\xC2\xE1-\xE3]")
_LETTER_BYTES = byte_class(rb"[A-Za-z]")
_PUNCTUATION_BYTES = byte_class(rb'[!"#$%&()*,./:;?-]')
_CACHE_GENERATION_SIZE = 400_000
_MAX_CACHE_KEY_BYTES = 48
_CHUNKS_PER_CALL = 2048


class ChunkEncoder:
    """Text encoder that wraps ``encode_chunks`` with a two-generation chunk cache."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_chunks = encode_chunks
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each non-null text."""
        chunks, text_offsets = _chunks(texts)
        dict_array = pc.dictionary_encode(chunks)
        packed_ids = pa.array(
            self._packed_ids(to_bytes_list(dict_array.dictionary)), pa.binary()
        )
        id_bytes, byte_offsets = buffers(packed_ids.take(dict_array.indices))
        return to_list_array(byte_offsets[text_offsets] // 4, id_bytes.view(np.int32))

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._recent) > _CACHE_GENERATION_SIZE:
            self._recent, self._older = {}, self._recent
        packed_ids = list(map(self._recent.get, chunks))
        misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i in misses:
            packed_ids[i] = self._older.get(chunks[i])
        uncached = [i for i in misses if packed_ids[i] is None]
        for start in range(0, len(uncached), _CHUNKS_PER_CALL):
            batch = uncached[start : start + _CHUNKS_PER_CALL]
            encoded = self._encode_chunks(
                [chunks[j].decode(errors="replace") for j in batch]
            )
            for i, ids in zip(batch, encoded, strict=True):
                packed_ids[i] = array("i", ids).tobytes()
        self._recent.update(
            (chunks[j], packed_ids[j])
            for j in misses
            if len(chunks[j]) <= _MAX_CACHE_KEY_BYTES
        )
        return packed_ids


def _chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all chunks and each text's offsets into them. Only a plain space prefixes a word."""
    data, text_offsets = buffers(texts)
    raw = data.tobytes()
    is_space, is_non_space, is_letter, is_punct = (
        np.frombuffer(raw.translate(table), np.bool_)
        for table in (_SPACE_BYTES, _NON_SPACE_BYTES, _LETTER_BYTES, _PUNCTUATION_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before_word = is_space[:-1] & is_non_space[1:] & ~is_boundary[1:-1]
    is_boundary[:-2] |= before_word
    is_boundary[1:-1] |= (before_word & (data[:-1] != ord(" "))) | (
        is_letter[:-1] & is_punct[1:]
    )
    chunk_offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(raw, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )
