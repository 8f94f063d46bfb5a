import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows
from titlemill.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack,
)
from titlemill.runtime.session import create_small_df


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_space = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_space
        ]
        if pairs and len(sequence) > 1:
            remaining = sorted([*remaining, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                sequence.append(length)
                remaining.remove(length)
        yield sorted(sequence)


def expand_packing_plan(lengths, capacity):
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def test_histogram_based_plan_matches_reference_packing():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 12)),
            k=rng.randint(1, 70),
        )
        assert expand_packing_plan(lengths, capacity) == list(
            reference_packing(lengths, capacity)
        )


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_plan_size_is_bounded_for_large_piece_counts():
    counts = np.append(
        0, np.random.default_rng(0).integers(10**9, size=2048) // np.arange(1, 2049)
    )
    plan = list(best_two_fit(counts))
    assert len(plan) < 4 * 2048
    assert sum(pattern.total() * repeats for pattern, repeats in plan) == counts.sum()


def test_sequences_contain_every_token_once_without_gaps(cluster_like):
    rng, capacity = random.Random(1), 32
    lengths = [
        1,
        31,
        32,
        33,
        64,
        1000,
        *[7] * 80,
        *(rng.randint(1, 40) for _ in range(100)),
    ]
    rows = [
        (i, np.arange(length, dtype="<u4") + 1000 * i)
        for i, length in enumerate(lengths)
    ]
    rows += [rows[3], (None, rows[4][1])]
    serialized_rows = [(doc_id, ids.tobytes()) for doc_id, ids in rows] + [
        (500, None),
        (501, b""),
    ]
    pieces = with_conflicting_columns(
        split_into_pieces(
            create_small_df(cluster_like, serialized_rows, "doc_id long, ids binary"),
            capacity,
        )
    )
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for doc_id, ids in rows
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows(
        pieces.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    packed = pack(pieces, capacity)
    sequences = defaultdict(list)
    assert_same_rows(packed.drop("sequence_id", "offset"), pieces)
    for row in packed.orderBy("sequence_id", "offset").collect():
        sequences[row.sequence_id].append(row)
    packed_lengths = [
        sorted(row.length for row in sequence_rows)
        for sequence_rows in sequences.values()
    ]
    assert packed_lengths == list(
        reference_packing([row[3] for row in expected], capacity)
    )
    for sequence_id, ids, doc_ids, sizes in assemble_sequences(packed).collect():
        sequence_rows = sequences.pop(sequence_id)
        assert [row.offset for row in sequence_rows] == [0, *accumulate(sizes[:-1])]
        assert (ids, Counter(doc_ids)) == (
            b"".join(row.ids for row in sequence_rows),
            Counter(row.doc_id for row in sequence_rows),
        )
    assert not sequences


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="longer than 8"):
        pack(
            create_small_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length int"
            ),
            8,
        )
