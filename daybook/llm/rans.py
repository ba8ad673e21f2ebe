"""Static range asymmetric numeral system coding (Duda, 2013) of token ids in independent blocks.

A block's ids are assigned round-robin to interleaved lanes. Each lane has a 63-bit state, and all
write 32-bit words to one stream (Giesen, "Interleaved entropy coders", 2014), so a step over all
lanes takes a few vectorized operations. Steps are grouped into segments. A checkpoint stores each
segment's initial states and stream position, so segments can be decoded in parallel or individually.

A block is laid out as follows, in little-endian order.

=========== ==========================================================================
header      ``rANS``, table checksum u32, ids u64, segments u32, steps u32, lanes u32
checkpoints for each segment: position u32, CRC-32 of its ids u32, a u64 for each lane
stream      u32 words
trailer     CRC-32 of all of the above, u32
=========== ==========================================================================
"""

from __future__ import annotations

import math
import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from daybook.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges

SCALE_BITS = 20

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQIII")
_TRAILER = struct.Struct("<I")
_MIN_STATE = 2**31
_LANES = 1024
_STEPS_PER_SEGMENT = 256


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


@dataclass(frozen=True)
class FrequencyTable:
    """Token id frequencies normalized to ``2 ** SCALE_BITS`` slots, shared by all blocks."""

    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts, giving every observed id at least one slot."""
        free_slots = 2**SCALE_BITS - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"a table has room for {2**SCALE_BITS} distinct ids")
        scaled = (counts > 0) + (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        )
        scaled[counts.argmax()] += 2**SCALE_BITS - scaled.sum()
        return cls(scaled)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ids as one block, padding the last segment with the most frequent id."""
        if not self.frequencies.take(ids).all():
            raise ValueError("an id has no slot in the frequency table")
        num_lanes = min(_LANES, len(ids) // _STEPS_PER_SEGMENT + 1)
        num_segments = max(1, math.ceil(len(ids) / (num_lanes * _STEPS_PER_SEGMENT)))
        num_steps = math.ceil(len(ids) / (num_lanes * num_segments))
        padded_ids = np.full(
            (num_segments, num_steps, num_lanes), self.frequencies.argmax(), "<u4"
        )
        padded_ids.reshape(-1)[: len(ids)] = ids

        checkpoints = np.zeros(num_segments, _checkpoint_dtype(num_lanes))
        states = np.full(num_lanes, _MIN_STATE)
        emitted = [np.zeros(0, np.int64)]
        words_written = 0
        for segment in reversed(range(num_segments)):
            reversed_ids = padded_ids[segment, ::-1]
            for freq, cum_freq in zip(
                self.frequencies.take(reversed_ids), self._firsts.take(reversed_ids)
            ):
                (renorm_lanes,) = (states >> (63 - SCALE_BITS) >= freq).nonzero()
                emitted.append(states[renorm_lanes])
                words_written += len(renorm_lanes)
                states[renorm_lanes] >>= 32
                quotient, remainder = np.divmod(states, freq)
                states = (quotient << SCALE_BITS) + remainder + cum_freq
            checkpoints[segment] = (
                words_written,
                zlib.crc32(padded_ids[segment]),
                states,
            )
        checkpoints["position"] = words_written - checkpoints["position"]

        header = _HEADER.pack(
            _MAGIC, self._checksum, len(ids), num_segments, num_steps, num_lanes
        )
        stream = np.concatenate(emitted[::-1]).astype("<u4")
        body = header + checkpoints.tobytes() + stream.tobytes()
        return body + _TRAILER.pack(zlib.crc32(body))

    def decode(self, block: bytes, segment: int | None = None) -> np.ndarray:
        """Decode a block, or one of its segments, into little-endian uint32 ids."""
        body = memoryview(block)[: -_TRAILER.size]
        if len(body) < _HEADER.size or block[len(body) :] != _TRAILER.pack(
            zlib.crc32(body)
        ):
            raise CorruptBlockError("the block's checksum does not match")
        magic, table_checksum, num_ids, num_segments, num_steps, num_lanes = (
            _HEADER.unpack_from(body)
        )
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(num_lanes), num_segments, _HEADER.size
        )
        stream = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")
        if segment is not None:
            checkpoints = checkpoints[[segment]]
            num_ids = max(num_ids - segment * num_steps * num_lanes, 0)

        states = checkpoints["states"].astype(np.int64).ravel()
        positions = checkpoints["position"].astype(np.int64)
        lane_bounds = num_lanes * np.arange(len(checkpoints) + 1)
        padded_ids = np.empty((len(checkpoints), num_steps, num_lanes), "<u4")
        for step in range(num_steps):
            slots = states & (2**SCALE_BITS - 1)
            ids = self._id_of_slot.take(slots).astype(np.int64)
            padded_ids[:, step] = ids.reshape(-1, num_lanes)
            states = (
                self.frequencies[ids] * (states >> SCALE_BITS)
                + slots
                - self._firsts[ids]
            )
            (renorm_lanes,) = (states < _MIN_STATE).nonzero()
            words_read = np.diff(renorm_lanes.searchsorted(lane_bounds))
            states[renorm_lanes] = (
                states[renorm_lanes] << 32
                | stream[concat_ranges(positions, words_read)]
            )
            positions += words_read
        if [zlib.crc32(segment_ids) for segment_ids in padded_ids] != checkpoints[
            "checksum"
        ].tolist():
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return padded_ids.reshape(-1)[:num_ids]

    @cached_property
    def _firsts(self) -> np.ndarray:
        return lengths_to_offsets(self.frequencies)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return get_parent_indices(self._firsts).astype(
            np.min_scalar_type(len(self.frequencies))
        )

    @cached_property
    def _checksum(self) -> int:
        return zlib.crc32(self.frequencies.astype("<u4"))


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
