"""Seeded random row ordering for exact-size splits and folds without a global sort.

Rows are ordered by a hash of their id, so the order is deterministic across partitionings and retries.
The hash is uniform, so counting rows by hash prefix locates any position. The boundary key at that
position turns "the first m rows" into a simple filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHUFFLE_HASH = "shuffle_hash"
HASH_BITS = 32

_BITS_PER_PASS = 10
_MAX_FETCHED_KEYS = 10_000


def shuffle_hash(key: str, seed: int) -> Column:
    """Return the first eight hex digits of the MD5 of ``<seed>:<key>`` as a bigint."""
    return F.expr(f"bigint(conv(substr(md5(concat('{seed}:', {key})), 1, 8), 16, 10))")


@dataclass(frozen=True)
class _HashRange:
    """A range of ``2**bits`` hashes beginning at ``start``, with the row counts in and before it."""

    start: int
    bits: int
    rows: int
    rows_before: int

    @property
    def end(self) -> int:
        return self.start + (1 << self.bits)

    def holds(self, position: int) -> bool:
        return self.rows_before < position <= self.rows_before + self.rows


class ShuffledOrder:
    """Row ordering by ``SHUFFLE_HASH``, then by the unique integer ``key``. ``rows`` is scanned more than once."""

    def __init__(
        self, rows: DataFrame, key: str, max_fetched_keys: int = _MAX_FETCHED_KEYS
    ):
        self._keys = rows.select(SHUFFLE_HASH, key)
        self._key = key
        self._max_fetched_keys = max_fetched_keys

    @property
    def size(self) -> int:
        return sum(bucket.rows for bucket in self._top_spans)

    def is_among_first(self, rows: int) -> Column:
        """Return a boolean column that is true for the first ``rows`` rows."""
        return F.expr(f"{self._part_number([rows])} = 1")

    def fold_number(self, num_folds: int) -> Column:
        """Assign rows to contiguous folds numbered from 1. If the split is uneven, the first folds get an extra row."""
        fold_size, remainder = divmod(self.size, num_folds)
        return F.expr(
            self._part_number(
                [fold_size + (fold < remainder) for fold in range(num_folds - 1)]
            )
        )

    def _part_number(self, split_sizes: Sequence[int]) -> str:
        """Build SQL for a row's 1-based split number. Rows beyond ``split_sizes`` form a final split."""
        start_positions = [
            offset + 1 for offset in accumulate(split_sizes) if offset < self.size
        ]
        boundary_checks = [
            f"int({SHUFFLE_HASH} > {first_hash} OR {SHUFFLE_HASH} = {first_hash} AND {self._key} >= {first_key})"
            for first_hash, first_key in self._keys_at(start_positions)
        ]
        return " + ".join(["1", *boundary_checks])

    @cached_property
    def _top_spans(self) -> list[_HashRange]:
        return self._subdivide([_HashRange(0, HASH_BITS, 0, 0)])

    def _keys_at(self, positions: Sequence[int]) -> list[tuple[int, int]]:
        """Return the ``(hash, key)`` at each 1-based position."""
        if not positions:
            return []
        buckets = self._top_spans
        while True:
            buckets = [
                bucket for bucket in buckets if any(map(bucket.holds, positions))
            ]
            if buckets[0].bits == 0 or all(
                bucket.rows <= self._max_fetched_keys for bucket in buckets
            ):
                break
            buckets = self._subdivide(buckets)
        sorted_keys = sorted(map(tuple, self._within(buckets).collect()))
        row_numbers = (
            bucket.rows_before + offset
            for bucket in buckets
            for offset in range(1, bucket.rows + 1)
        )
        keys_by_position = dict(zip(row_numbers, sorted_keys, strict=True))
        return [keys_by_position[position] for position in positions]

    def _subdivide(self, buckets: Sequence[_HashRange]) -> list[_HashRange]:
        bits = max(buckets[0].bits - _BITS_PER_PASS, 0)
        start_col = F.expr(f"shiftleft(shiftright({SHUFFLE_HASH}, {bits}), {bits})")
        counts = sorted(
            map(tuple, self._within(buckets).groupBy(start_col).count().collect())
        )
        sub_buckets = []
        for bucket in buckets:
            rows_before = bucket.rows_before
            for sub_start, row_count in counts:
                if bucket.start <= sub_start < bucket.end:
                    sub_buckets.append(
                        _HashRange(sub_start, bits, row_count, rows_before)
                    )
                    rows_before += row_count
        return sub_buckets

    def _within(self, buckets: Sequence[_HashRange]) -> DataFrame:
        return self._keys.filter(
            " OR ".join(
                f"{SHUFFLE_HASH} BETWEEN {b.start} AND {b.end - 1}" for b in buckets
            )
        )
