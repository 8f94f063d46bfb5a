"""NumPy and Arrow helpers used inside Spark tasks. A *ragged* array is stored as flat values plus row sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array along the last axis."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    non_empty = sizes > 0
    sums[..., non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], axis=-1
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a ragged array as raw bytes, which Spark transfers much faster than lists."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data_buffer])


def to_ragged(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype | str | type
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to flat values and row sizes. The array must not contain nulls."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, offsets_buffer, data_buffer = cells.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch["text"], chunk_bytes):
            yield batch.slice(start, end - start)


def iter_chunk_bounds(
    cells: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over the half-open ``(start, end)`` row ranges of chunks of about ``chunk_bytes`` each."""
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(cells).to_numpy() + 1)[:-1] // chunk_bytes
    )
    return pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(cells)])


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the vocabulary and the texts as a ragged array of word IDs."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    if (empty_id := vocab.index("").as_py()) >= 0:
        non_empty = word_ids != empty_id
        sizes = row_sums(non_empty.astype(np.int64), sizes)
        word_ids = word_ids[non_empty]
        vocab = pa.concat_arrays([vocab[:empty_id], vocab[empty_id + 1 :]])
        word_ids = word_ids - (word_ids > empty_id)
    return vocab, word_ids, sizes


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    padded = np.concatenate((content, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            content[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of the window starting at each position. Trailing windows are zero-padded."""
    window_hashes = np.concatenate((hashes, np.zeros(window_size - 1, np.uint64)))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_hashes = mix64(
            window_hashes[:-step] * GOLDEN_GAMMA + window_hashes[step:]
        )
        current_size += step
    return window_hashes


@dataclass(frozen=True)
class WordSpans:
    """The UTF-8 byte spans of the words in a batch of texts. Only ASCII whitespace separates words."""

    content: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordSpans:
        content, sizes = to_ragged(texts, np.uint8)
        offsets = sizes_to_offsets(sizes)
        in_word = np.concatenate(
            ([False], (content != 32) & (content - np.uint8(9) > 4), [False])
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            content, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return sizes_to_offsets(self.counts)[:-1]

    def hashes(self) -> np.ndarray:
        return hash_spans(self.content, self.starts, self.ends - self.starts)
