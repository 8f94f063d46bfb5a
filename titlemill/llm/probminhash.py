"""Weighted word shingles, ProbMinHash signatures (Ertl 2020) and exact probability Jaccard similarity.

For weights ``x`` and ``y``, the similarity is the sum over shared ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``
(Moulton and Jiang 2018). With equal weights it reduces to the Jaccard similarity of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from titlemill.llm import arrays
from titlemill.llm.arrays import GOLDEN_GAMMA, WordSpans, mix64

_ARRIVAL_BATCH_SIZE = 1 << 18
_MAX_MATRIX_CELLS = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-2


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, stored as a ragged array sorted by hash within each text."""

    hashes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
        """Build shingles of ``width`` lower-cased words. A shorter text, even an empty one, yields a single shingle."""
        words = WordSpans.of(pc.utf8_lower(texts))
        padded_starts = words.firsts + width * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        padded[arrays.concat_ranges(padded_starts, words.counts)] = words.hashes()
        sizes = np.maximum(words.counts - width + 1, 1)
        hashes = arrays.rolling_hashes(padded, width)[
            arrays.concat_ranges(padded_starts, sizes)
        ]
        offsets = arrays.sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = arrays.run_start_mask(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            np.diff(run_starts.searchsorted(offsets)),
        )

    @cached_property
    def weights(self) -> np.ndarray:
        """Sublinear weights, ``1 + ln(count)``, so that a heavily repeated line does not dominate a text."""
        return 1 + np.log(self.counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        return arrays.sizes_to_offsets(self.sizes)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit hashes per text, which are equal for texts with the same shingles and counts."""
        count_salts = self.counts.astype(np.uint64) * GOLDEN_GAMMA
        first, second = (
            arrays.row_sums(mix64(hashes + count_salts), self.sizes)
            for hashes in (self.hashes, ~self.hashes)
        )
        return first.view(np.int64), second.view(np.int64)

    def signatures(self, length: int) -> np.ndarray:
        """Compute a signature of ``length`` shingle hashes for each text.

        Two signatures match in a given slot with probability equal to the similarity of their texts.

        Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a random slot, and
        each slot keeps the shingle that arrived first. A shingle stops once its arrival time reaches the maximum over
        its text's slots, which for a long text happens after one arrival.
        """
        min_times = np.full(len(self.sizes) * length, np.inf)
        slot_hashes = np.zeros(len(min_times), np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_idx = arrays.sizes_to_row_indices(self.sizes)
        last_times, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            batch_size = max(1, min(num_drawn // 2, _ARRIVAL_BATCH_SIZE // len(hashes)))
            bits = mix64(
                hashes
                + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_GAMMA
            )
            uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
            times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
            slots = text_idx * length + (
                (bits & 0xFFFFFF).view(np.int64) * length >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_idx = np.flatnonzero(min_times[slots] == times)
            slot_hashes[slots.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, length).max(axis=1)[text_idx]
            )
            hashes = hashes[active]
            weights = weights[active]
            text_idx = text_idx[active]
            last_times = times[-1][active]
            num_drawn += batch_size
        return slot_hashes.reshape(-1, length)

    def similarity(self, left: int, right: int) -> float:
        """Compute the probability Jaccard similarity of the texts at indices ``left`` and ``right``.

        Sorting by ``x / y`` turns both inner sums into cumulative sums.
        """
        left_slice, right_slice = (
            slice(self.offsets[text_idx], self.offsets[text_idx + 1])
            for text_idx in (left, right)
        )
        match_idx = arrays.find_sorted(
            self.hashes[right_slice], self.hashes[left_slice]
        )
        x = self.weights[left_slice][match_idx >= 0]
        y = self.weights[right_slice][match_idx[match_idx >= 0]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left_slice].sum() - np.cumsum(x)
        y_prefix_sum = self.weights[right_slice].sum() - y.sum() + np.cumsum(y)
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())

    def links(self, groups: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of text pairs reaching ``threshold`` that connects ``groups`` as all such pairs would."""
        overlap = self._shared_weight()
        groups = groups.copy()
        # If two texts share fractions s and t of their weight, their similarity is at most 1 / (1/s + 1/t - 1).
        overlap_product = overlap * overlap.T
        is_candidate = np.triu(
            overlap_product
            > (threshold - _FLOAT32_TOLERANCE)
            * (overlap + overlap.T - overlap_product),
            1,
        )
        for left in np.flatnonzero(is_candidate.any(axis=1)):
            for right in np.flatnonzero(is_candidate[left] & (groups != groups[left])):
                if (
                    groups[right] != groups[left]
                    and self.similarity(left, right) >= threshold - _ROUNDING_TOLERANCE
                ):
                    groups[groups == groups[right]] = groups[left]
                    yield left, right

    def _shared_weight(self) -> np.ndarray:
        """Return a matrix where ``[a, b]`` is the fraction of text ``a``'s weight on shingles shared with ``b``."""
        num_texts = len(self.sizes)
        text_idx = arrays.sizes_to_row_indices(self.sizes)
        normalized_weights = (
            self.weights / arrays.row_sums(self.weights, self.sizes)[text_idx]
        )
        order = np.argsort(self.hashes)
        is_run_start = arrays.run_start_mask(self.hashes[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        order = order[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        block_width = max(1, _MAX_MATRIX_CELLS // num_texts)
        result = np.zeros((num_texts, num_texts), np.float32)
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.run_start_mask(columns // block_width)),
                len(columns),
            ]
        ):
            matrix = np.zeros(
                (num_texts, columns[end - 1] % block_width + 1), np.float32
            )
            matrix[text_idx[order[start:end]], columns[start:end] % block_width] = (
                normalized_weights[order[start:end]]
            )
            result += matrix @ np.sign(matrix).T
        return result


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and return one signed 64-bit hash per band."""
    hashes = np.arange(bands, dtype=np.uint64)
    for row in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        hashes = mix64(hashes * GOLDEN_GAMMA + row)
    return hashes.view(np.int64)
