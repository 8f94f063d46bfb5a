import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from titlemill.llm.arrays import GOLDEN_GAMMA, mix64
from titlemill.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from titlemill.llm.probminhash import Shingles


def weights(text):
    tokens = (text or "").lower().encode().split()
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    union = x.keys() | y.keys() if (intersection := x.keys() & y.keys()) else ()
    denominators = {(x[i], y[i]): None for i in intersection}
    denominators = {
        (a, b): sum(max(x.get(j, 0) / a, y.get(j, 0) / b) for j in union)
        for a, b in denominators
    }
    return sum(1 / denominators[x[i], y[i]] for i in intersection)


def brute_force_clusters(rows):
    shingle_weights, labels = [weights(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and probability_jaccard(shingle_weights[a], shingle_weights[b])
            >= 0.8 - 1e-12
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for i, (doc_id, _) in enumerate(rows):
        members = [j for j in range(len(rows)) if labels[j] == labels[i]]
        representative = min(
            members, key=lambda j: (rows[j][0] is None, rows[j][0] or 0)
        )
        yield doc_id, rows[representative][0], representative == i


@pytest.fixture(scope="module")
def repetitive():
    return [random_text(i, 20 + 25 * i, vocabulary=2) for i in range(6)] + [
        "one word",
        "",
    ]


def test_similarity_and_signature_estimate_match_probability_jaccard(repetitive):
    shingles = Shingles.of(pa.array(repetitive), 5)
    signatures = shingles.signatures(4000)
    for a, b in combinations(range(len(repetitive)), 2):
        expected = probability_jaccard(weights(repetitive[a]), weights(repetitive[b]))
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_early_stopping_does_not_change_signatures(repetitive):
    for text, signature in zip(
        repetitive, Shingles.of(pa.array(repetitive), 5).signatures(16)
    ):
        shingles = Shingles.of(pa.array([text]), 5)
        bits = mix64(
            shingles.hashes + np.arange(1, 600, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        arrival_times = (
            -np.log(((bits >> 24) + 0.5) / 2**40).cumsum(axis=0) / shingles.weights
        )
        slots = (bits & 0xFFFFFF) * 16 >> 24
        min_indices = [
            np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
            for slot in range(16)
        ]
        assert signature.tolist() == shingles.hashes[min_indices].tolist()


@pytest.mark.parametrize("cell_size", [SimilarityConfig.cell_size, 4000])
def test_clusters_match_brute_force_regardless_of_cell_size(cluster_like, cell_size):
    rng = random.Random(0)
    base_words = words("crowd", 150)
    chain_words = words("chain", 200)
    texts = [
        replace_words(base_words, rng.sample(range(150), rng.randrange(6)), i)
        for i in range(90)
    ]
    # Near-duplicate pairs that differ too much from the main cluster to be linked transitively through it.
    texts += [
        replace_words(base_words, range(n, 140, 30), f"p{n}") + suffix
        for n in range(8)
        for suffix in ("", " more")
    ]
    texts += [
        replace_words(chain_words, range(0, 20 * step, 7), "chain")
        for step in range(10)
    ]
    texts += [
        random_text("edge", 84),
        random_text("edge", 104),
        random_text("under", 84),
        random_text("under", 105),
    ]
    texts += [
        "Short one",
        "short\nONE",
        "short two",
        *(random_text(i, 60) + " spam" * 900 for i in range(3)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    clusters_df = find_duplicate_clusters(
        with_conflicting_columns(make_documents(cluster_like, rows)),
        SimilarityConfig(cell_size=cell_size),
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows))
