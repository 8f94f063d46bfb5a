"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by the two
unpacked pieces that best fill the resulting gap, if that leaves less unused space.

Pieces of equal length are interchangeable, so the packing plan is computed from a histogram of piece lengths. The
histogram has at most ``capacity`` entries regardless of corpus size, and yields the same sequences as a single pass
over all pieces. Each piece is then joined to its slot in the plan on its rank by length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm.corpus import MAX_BROADCAST_ROWS, materialize
from titlemill.llm.tokenizing import ID_TYPE
from titlemill.operators.ranking import add_row_numbers
from titlemill.runtime.session import create_small_df

SEQUENCE_LENGTH = 2048

_SLOT_SCHEMA = "length bigint, first bigint, last bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(tokens: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Split documents produced by ``tokenize`` into pieces of ``capacity`` tokens. The last piece may be shorter.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset within the document, ``length`` and ``ids``.
    Documents that fit are not split, and documents with null or empty ids produce no rows.
    """
    token_bytes = ID_TYPE.itemsize
    piece_bytes = capacity * token_bytes
    exploded = tokens.selectExpr(
        "doc_id",
        "ids",
        f"explode(sequence(0, int((octet_length(ids) - 1) div {piece_bytes}))) piece",
    )
    pieces = exploded.withColumn(
        "ids", F.expr(f"substring(ids, piece * {piece_bytes} + 1, {piece_bytes})")
    ).filter("octet_length(ids) > 0")
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"octet_length(ids) div {token_bytes} AS length",
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps and hold at most ``capacity`` tokens. Requires ``doc_id``, ``piece`` and ``length``. Other
    columns are passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows
    and rows with a null id are packed too. Ties in length are broken by the smaller id. Rows without a positive length
    are dropped, and a piece longer than ``capacity`` raises ``ValueError``.
    """
    nested = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    valid_pieces = materialize(
        nested.selectExpr("bigint(row.length) AS length", "row").filter("length > 0")
    )
    histogram = (
        valid_pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram:
        if length > capacity:
            raise ValueError(f"{count} pieces are longer than {capacity} tokens")
        counts[length] = count

    plan = list(_plan_slots(counts))
    slots = create_small_df(pieces.sparkSession, plan, _SLOT_SCHEMA).withColumnRenamed(
        "length", "slot_length"
    )
    ranked = add_row_numbers(
        valid_pieces, ["length", "row.doc_id", "row.piece"], "rank"
    )
    join_condition = F.expr("length = slot_length AND rank BETWEEN first AND last")
    return ranked.join(
        F.broadcast(slots) if len(plan) <= MAX_BROADCAST_ROWS else slots, join_condition
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first) div per_sequence AS sequence_id",
        "first_offset + (rank - first) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Plan sequences from a histogram, where ``counts[length]`` is the piece count for each length up to the capacity.

    Yields each packing pattern (the piece lengths in one sequence) and the number of consecutive sequences that use it.
    """
    counts = counts.copy()
    while counts.any():
        remaining, gap, pattern = counts.copy(), len(counts) - 1, Counter()
        while len(fitting_lengths := np.flatnonzero(remaining[: gap + 1])):
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(remaining[length]), gap // length)
            remaining[length] -= pattern[length]
            gap -= length * pattern[length]
        required, shortest = pattern, min(pattern)
        if (
            gap
            and pattern.total() > 1
            and sum(pair := _find_best_fit_pair(remaining, gap + shortest)) > shortest
        ):
            required = pattern + Counter(pair)
            pattern = required - Counter([shortest])
        repeats = min(
            int(counts[length] - required[length]) // per_sequence + 1
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            counts[length] -= per_sequence * repeats
        yield pattern, repeats


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum within ``free_space``, or ``()`` if no pair fits.

    Ties are broken by the most balanced pair, to save short pieces for later sequences.
    """
    lengths = np.flatnonzero(counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best]), int(shorter[best])


def _plan_slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that map rank ranges to offsets in a run of sequences with the same pattern.

    Ranks are one-based and ordered by piece length.
    """
    next_rank = (np.cumsum(counts) - counts + 1).tolist()
    sequence_id = 0
    for pattern, repeats in best_two_fit(counts):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats - 1, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
