import math

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows
from titlemill.llm import neighbours
from titlemill.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    normalize_rows,
)
from titlemill.llm.neighbours import IndexConfig, VectorIndex, exact_neighbours, recall
from titlemill.runtime.session import create_small_df


def table(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def brute_force_neighbours(points, query_ids):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 24))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.4, (3000, 24)
    )


def test_graph_finds_nearest_centroid_and_lists_are_balanced():
    points = normalize_rows(
        np.random.default_rng(0).normal(size=(20_000, 8)) + [2, 0, 0, 0, 0, 0, 0, 0]
    )
    centroids = fit_balanced_centroids(points, 200)
    nearest = (points @ centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 2 * len(points) / 200
    assert (
        np.mean(
            CentroidGraph.of(centroids).nearest(points[:2000], 8)[0][:, 0]
            == nearest[:2000]
        )
        > 0.99
    )


def test_clustered_vectors_reach_high_recall_with_few_probed_lists(spark, clustered):
    vectors = table(spark, enumerate(clustered.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    index = VectorIndex.build(vectors, IndexConfig(sample_values=24_000))
    exact_df = exact_neighbours(vectors, queries)
    assert_same_rows(exact_df, brute_force_neighbours(clustered, range(0, 3000, 20)))
    assert recall(index.search(queries), exact_df) >= 0.95
    assert (
        index.postings.select("vec_id").distinct().count()
        == 3000
        < index.postings.count()
    )
    assert (
        index.router.lists(normalize_rows(clustered), 5)
        .value_lengths()
        .to_numpy()
        .mean()
        < len(index.router.sizes) / 8
    )


def test_unclustered_vectors_with_duplicate_skew_and_small_shards(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERY_BLOCK", 16)
    points = np.random.default_rng(1).normal(size=(900, 48))
    points[::3] = points[0]
    vectors = table(cluster_like, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, IndexConfig(shard_size=60))
    assert (
        index.postings.groupBy("list", "shard").count().agg({"count": "max"}).first()[0]
        < 90
    )
    actual = index.search(vectors.filter("vec_id % 10 = 0")).collect()
    expected = list(brute_force_neighbours(points, range(0, 900, 10)))
    assert len(actual) == len(expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    assert_same_rows(
        [row for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [0.0, 1e-300]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = with_conflicting_columns(
        table(
            spark, [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 0.0])]
        )
    )
    neighbours_df = VectorIndex.build(vectors).search(
        vectors.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    tied_neighbours = [(1, 2, 0.0), (2, 3, 0.0)]
    assert_same_rows(
        neighbours_df,
        [
            (query_id, *row)
            for query_id in (1, 4)
            for row in (*tied_neighbours, (3, 5 - query_id, -1.0))
        ],
    )


def test_single_vector_has_no_neighbours(spark):
    vectors = table(spark, [(1, [1.0, 2.0])])
    assert VectorIndex.build(vectors).search(vectors).isEmpty()
