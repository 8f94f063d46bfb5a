"""Static, interleaved rANS (range asymmetric numeral system) codec for blocks of token ids (Duda 2013; Giesen 2014).

Token ``i`` of a block belongs to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words. Every ``STEPS`` tokens per lane, a checkpoint records all lane states and the stream offset.
The *segments* between checkpoints can be decoded in parallel or individually.

Block layout (little-endian)::

    header       "RANS", frequency table CRC-32, tokens, lanes, steps per segment  5 x 4 bytes
    checkpoints  per segment: stream offset, CRC-32 of its ids, lane states        2 x 4 + lanes x 8 bytes
    stream       32-bit words
    trailer      CRC-32 of all of the above                                        4 bytes
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from titlemill.llm.arrays import sizes_to_offsets

LANES = 512
STEPS = 512

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIIII")
_STATE_LOWER_BOUND = 1 << 31
_PRECISION_BITS = 20


class CorruptDataError(ValueError):
    """Raised when stored tokens do not match their checksums or counts."""


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized token frequencies, indexed by token id, that sum to a power of two."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Quantize counts to frequencies, giving every observed id a frequency of at least 1."""
        counts = counts if counts.any() else np.ones(1)
        is_observed = counts > 0
        scale = 1 << max(_PRECISION_BITS, int(is_observed.sum()).bit_length() + 2)
        frequencies = (counts / counts.sum() * (scale - is_observed.sum())).astype(
            np.int64
        ) + is_observed
        frequencies[counts.argmax()] += scale - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.frequencies)[:-1].astype(np.uint64)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.frequencies.astype("<u4"))


def encode(
    ids: np.ndarray, table: FrequencyTable, lanes: int = LANES, steps: int = STEPS
) -> bytes:
    """Encode a non-empty array of ids as a block. Short blocks use fewer lanes, and the last step is padded."""
    lanes = min(lanes, -(-len(ids) // steps))
    num_segments = -(-len(ids) // (lanes * steps))
    steps = -(-len(ids) // (lanes * num_segments))
    padded_ids = np.full(
        (num_segments, steps, lanes), table.frequencies.argmax(), "<u4"
    )
    padded_ids.ravel()[: len(ids)] = ids
    checkpoints = np.zeros(num_segments, _checkpoint_dtype(lanes))
    state = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    stream, words_written = [], 0
    # rANS is last-in, first-out, so encode in reverse to let the decoder read forwards.
    for segment in reversed(range(num_segments)):
        frequencies = table.frequencies.take(padded_ids[segment])
        starts = table.starts.take(padded_ids[segment])
        if not frequencies.all():
            raise ValueError("The frequency table lacks an id of this block")
        for frequency, start in zip(frequencies[::-1], starts[::-1], strict=True):
            (renorm_lanes,) = (state >> (63 - table.bits) >= frequency).nonzero()
            overflow = state[renorm_lanes]
            stream.append(overflow)
            state[renorm_lanes] = overflow >> 32
            words_written += len(renorm_lanes)
            quotient, remainder = np.divmod(state, frequency)
            state = (quotient << table.bits) + remainder + start
        checkpoints[segment] = words_written, zlib.crc32(padded_ids[segment]), state
    checkpoints["place"] = words_written - checkpoints["place"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), lanes, steps)
    block = (
        header
        + checkpoints.tobytes()
        + np.concatenate(stream[::-1]).astype("<u4").tobytes()
    )
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the block's ids in the range ``[start, end)``, decoding only the segments that contain them."""
    if block[:4] != _MAGIC or zlib.crc32(memoryview(block)[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptDataError("A block does not match its checksum")
    _, table_checksum, num_tokens, lanes, steps = _HEADER.unpack_from(block)
    if table_checksum != table.checksum:
        raise CorruptDataError("A block was written with another frequency table")
    end = num_tokens if end is None else min(end, num_tokens)
    segment_size = lanes * steps
    checkpoints = np.frombuffer(
        block, _checkpoint_dtype(lanes), -(-num_tokens // segment_size), _HEADER.size
    )
    stream = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    selected = checkpoints[start // segment_size : -(-end // segment_size)]

    state = selected["states"].flatten()
    stream_offsets = selected["place"].astype(np.int64)
    decoded = np.empty((len(selected), steps, lanes), "<u4")
    lane_bounds = np.arange(len(selected) + 1) * lanes
    for step in range(steps):
        slot = state & ((1 << table.bits) - 1)
        ids = table.id_of_slot.take(slot.view(np.int64)).astype(np.intp)
        decoded[:, step] = ids.reshape(-1, lanes)
        state = (
            table.frequencies[ids] * (state >> table.bits) + slot - table.starts[ids]
        )
        (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
        bounds = renorm_lanes.searchsorted(lane_bounds)
        read_counts = bounds[1:] - bounds[:-1]
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | stream[
                (stream_offsets - bounds[:-1]).repeat(read_counts)
                + np.arange(len(renorm_lanes))
            ]
        )
        stream_offsets += read_counts
    if [zlib.crc32(segment) for segment in decoded] != selected["checksum"].tolist():
        raise CorruptDataError("Decoded ids do not match their checksum")
    return decoded.ravel()[start % segment_size :][: end - start]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )
