"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (after Chen et al. 2021).

Each vector is assigned to the posting list of its nearest centroid, and vectors near a cluster boundary are replicated
to adjacent lists. A query traverses the centroid graph and probes the lists whose centroid is within ``ratio`` times
the nearest centroid's distance. The required search width depends on the data, so it is tuned at build time. Oversized
lists are split into shards, and the queries of a hot list into blocks, to bound the work per task.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or if its vector is
null, zero, has a null or non-finite component, or does not have the most common dimension. When several rows share an
id, the nearest one is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlemill.llm import arrays
from titlemill.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_into_blocks,
    normalize_rows,
)
from titlemill.llm.corpus import (
    bounded_sample,
    broadcast_if_small,
    configure_workers,
    materialize,
)
from titlemill.operators.frames import union_all
from titlemill.runtime.session import create_small_df

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PAIR_DTYPE = np.dtype([("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")])
_EMPTY_PAIRS = np.empty(0, _PAIR_DTYPE)
_BEAM_WIDTH = 16
_QUERY_BLOCK = 4096
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and tuning a ``VectorIndex``.

    Centroids are fitted on a sample of about ``sample_values`` scalars, and the search is tuned on ``trials`` rows.
    The list count is four times the square root of the row count, capped at ``max_lists``, and each list is split into
    shards of about ``shard_size`` vectors. A vector is assigned to at most ``replicas`` lists, whose centroids must be
    within ``boundary`` times the distance to its nearest centroid.
    """

    sample_values: int = 4_000_000
    max_lists: int = 16_384
    shard_size: int = 4096
    replicas: int = 6
    boundary: float = 1.1
    trials: int = 400
    recall: float = 0.98


@dataclass(frozen=True)
class QueryRouter:
    """Selects the posting lists to probe for each query. ``sizes`` holds each list's size, excluding replicas."""

    graph: CentroidGraph
    sizes: np.ndarray
    beam: int = _BEAM_WIDTH
    ratio: float = math.inf

    def lists(self, points: np.ndarray, k: int) -> pa.Array:
        """Return the lists within the distance ratio, plus any more that are needed to supply ``k`` neighbours."""
        nodes, distances = self.graph.nearest(points, max(self.beam, k + 1))
        preceding_count = np.cumsum(self.sizes[nodes], axis=1) - self.sizes[nodes]
        selected = (distances <= self.ratio * distances[:, :1]) | (preceding_count <= k)
        return arrays.to_list_array(nodes[selected], selected.sum(axis=1))


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index of normalized vectors.

    ``postings`` has ``list``, ``shard``, ``vec_id`` and the ``unit`` vector as bytes. ``router`` is ``None`` if the
    index is empty.
    """

    postings: DataFrame
    router: QueryRouter | None
    dimensions: int

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig(), k: int = 5
    ) -> VectorIndex:
        """Index all valid rows and tune the search to reach ``config.recall`` on the ``k`` nearest neighbours."""
        dimensions, row_count = _most_common_dimension(vectors)
        points = _normalize_vectors(vectors, dimensions)
        if not row_count:
            return cls(
                points.selectExpr("0L AS list", "0L AS shard", "*"), None, dimensions
            )
        sample = _to_matrix(
            _collect_sample(
                points, max(1, config.sample_values // dimensions), row_count, seed=0
            )
        )
        graph = CentroidGraph.of(
            fit_balanced_centroids(
                sample, min(4 * math.isqrt(row_count), config.max_lists)
            )
        )
        assignments = materialize(
            _assign_lists(points, _PostingAssigner(graph, config))
        )

        entries = assignments.select(
            "vec_id", "unit", F.posexplode("lists").alias("choice", "list")
        )
        sizes = materialize(
            entries.groupBy("list").agg(
                F.count("*").alias("size"), F.expr("count_if(choice = 0) AS own")
            )
        )
        shard = F.expr(
            f"pmod(xxhash64(vec_id), ceil(size / {config.shard_size})) AS shard"
        )
        postings = entries.join(F.broadcast(sizes), "list").select(
            "list", shard, "vec_id", "unit"
        )
        sizes_table = sizes.toArrow()
        router = QueryRouter(
            graph,
            np.bincount(sizes_table["list"], sizes_table["own"], len(graph.centroids)),
        )
        tuning_queries = _collect_sample(points, config.trials, row_count, seed=1)
        return cls(
            postings,
            _tune_router(router, assignments, tuning_queries, k, config.recall),
            dimensions,
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return up to ``k`` approximate neighbours per valid query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the cosine similarity in double precision, and ties are broken by the smaller id. A query never
        matches its own id.
        """
        if self.router is None:
            return _rank_neighbours(
                create_small_df(queries.sparkSession, [], _PAIR_SCHEMA), k
            )
        routed = materialize(
            _assign_lists(_normalize_vectors(queries, self.dimensions), self.router, k)
        )
        probes = routed.select("vec_id", "unit", F.explode("lists").alias("list"))
        # Among identical vectors, only the k + 1 smallest ids can appear in a result, so skip comparing the rest.
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("list", "unit").orderBy("vec_id")
        )
        postings = materialize(
            self.postings.withColumn("copy_no", duplicate_rank)
            .filter(F.col("copy_no") <= k + 1)
            .drop("copy_no")
        )
        block_counts = probes.groupBy("list").agg(
            F.ceil(F.count("*") / _QUERY_BLOCK).alias("blocks")
        )
        tiles = broadcast_if_small(
            materialize(
                postings.select("list", "shard").distinct().join(block_counts, "list")
            )
        )

        def with_tile_keys(rows: DataFrame, block_expr: str) -> DataFrame:
            return rows.selectExpr(
                "list + 0 AS list",
                "shard + 0 AS shard",
                f"{block_expr} AS block",
                "vec_id",
                "unit",
            )

        query_tiles = with_tile_keys(
            probes.join(tiles, "list"), "pmod(xxhash64(vec_id), blocks)"
        )
        posting_tiles = with_tile_keys(
            postings.join(tiles, ["list", "shard"]), "explode(sequence(0L, blocks - 1))"
        )
        cogrouped = query_tiles.groupBy("list", "shard", "block").cogroup(
            posting_tiles.groupBy("list", "shard", "block")
        )
        return _rank_neighbours(
            cogrouped.applyInArrow(
                lambda left, right: _pairs_to_table(_find_nearest(left, right, k)),
                _PAIR_SCHEMA,
            ),
            k,
        )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Compute the ground truth for ``VectorIndex.search``, with one full scan per block of a few thousand queries."""
    dimensions, _ = _most_common_dimension(vectors)
    points = _normalize_vectors(vectors, dimensions)
    query_points = materialize(_normalize_vectors(queries, dimensions))
    num_blocks = max(1, math.ceil(query_points.count() / _QUERY_BLOCK))
    blocks = (
        query_points.filter(
            f"pmod(xxhash64(vec_id), {num_blocks}) = {block_id}"
        ).toArrow()
        for block_id in range(num_blocks)
    )
    return union_all(materialize(_scan(points, block, k)) for block in blocks)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    exact_count = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count()
        / exact_count
        if exact_count
        else 1.0
    )


@dataclass(frozen=True)
class _PostingAssigner:
    graph: CentroidGraph
    plan: IndexConfig

    def lists(self, points: np.ndarray) -> pa.Array:
        """Return each point's nearest list and its replica lists within the boundary ratio.

        A replica list is pruned if its centroid is closer to an already selected replica's centroid than to the
        nearest centroid, so only one list is kept in each direction.
        """
        nodes, distances = self.graph.nearest(points, _BEAM_WIDTH)
        selected = distances <= self.plan.boundary * distances[:, :1]
        for rows in split_into_blocks(
            np.arange(len(points)), nodes.shape[1] * points.shape[1]
        ):
            centroids = self.graph.centroids[nodes[rows]]
            similarity = centroids @ centroids.swapaxes(1, 2)
            for rank in range(2, nodes.shape[1]):
                occluded = similarity[:, rank, 1:rank] > similarity[:, rank, :1]
                selected[rows, rank] &= ~(occluded & selected[rows, 1:rank]).any(axis=1)
        selected &= np.cumsum(selected, axis=1) <= self.plan.replicas
        return arrays.to_list_array(nodes[selected], selected.sum(axis=1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return tuple(length_counts.orderBy(F.desc("count"), "length").first() or (0, 0))


def _normalize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(
                batch["embedding"].flatten().to_numpy().reshape(len(batch), dimensions)
            )
            unit_vectors = arrays.to_binary_array(
                points.ravel(), np.full(len(batch), dimensions)
            )
            yield pa.record_batch({"vec_id": batch["vec_id"], "unit": unit_vectors})

    configure_workers(vectors.sparkSession)
    return (
        _filter_valid_vectors(vectors)
        .filter(F.size("embedding") == dimensions)
        .mapInArrow(normalize_batches, "vec_id bigint, unit binary")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return arrays.to_ragged(rows["unit"], np.float64)[0].reshape(len(rows), -1)


def _collect_sample(points: DataFrame, size: int, rows: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of 1 to ``size`` rows that does not depend on partitioning."""
    sample_key = F.xxhash64("vec_id", "unit", F.lit(seed))
    sample = (
        bounded_sample(points, sample_key, size, rows)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else points.orderBy(sample_key).limit(1).toArrow()


def _assign_lists(
    points: DataFrame, assigner: QueryRouter | _PostingAssigner, *args: int
) -> DataFrame:
    broadcast_assigner = points.sparkSession.sparkContext.broadcast(assigner)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "lists", broadcast_assigner.value.lists(_to_matrix(batch), *args)
            )

    return points.mapInArrow(
        assign_batches, "vec_id bigint, unit binary, lists array<bigint>"
    )


def _tune_router(
    router: QueryRouter,
    assignments: DataFrame,
    queries: pa.Table,
    k: int,
    target_recall: float,
) -> QueryRouter:
    """Find the smallest beam width, then the smallest distance ratio, that reaches ``target_recall`` on ``queries``."""
    ground_truth = _scan(assignments.select("vec_id", "unit"), queries, k).select(
        "query_id", "vec_id"
    )
    true_neighbours = (
        assignments.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "vec_id", "lists")
        .distinct()
        .collect()
    )
    if not true_neighbours:
        return router
    row_by_query_id = {
        query_id: row for row, query_id in enumerate(queries["vec_id"].to_pylist())
    }
    beam = _BEAM_WIDTH
    while True:
        nodes, distances = router.graph.nearest(_to_matrix(queries), beam)
        ratios = np.full((len(queries), len(router.sizes)), np.inf)
        np.put_along_axis(ratios, nodes, distances / distances[:, :1], axis=1)
        required_ratios = sorted(
            ratios[row_by_query_id[query_id], lists].min()
            for query_id, _, lists in true_neighbours
        )
        if math.isfinite(
            ratio := required_ratios[
                math.ceil(target_recall * len(required_ratios)) - 1
            ]
        ):
            return replace(router, beam=beam, ratio=ratio + _ROUNDING_TOLERANCE)
        beam += beam // 3


def _scan(points: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Scan all ``points`` for the exact nearest neighbours of one bounded block of queries."""
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_pairs = _EMPTY_PAIRS
        for batch in batches:
            top_pairs = _top_k_pairs(
                np.concatenate(
                    (top_pairs, _find_nearest(broadcast_queries.value, batch, k))
                ),
                k,
            )
        yield from _pairs_to_table(top_pairs).to_batches()

    return _rank_neighbours(points.mapInArrow(scan_batches, _PAIR_SCHEMA), k)


def _find_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> np.ndarray:
    """Find the ``k`` nearest candidates for each query.

    Matrix multiplication may round identical vectors differently, so it is only used to build a shortlist. Scores are
    then recomputed per pair, so that duplicate vectors tie exactly regardless of where they are stored.
    """
    if not len(queries) or not len(candidates):
        return _EMPTY_PAIRS
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries)
    candidate_matrix = _to_matrix(candidates)
    results = []
    shortlist_size = min(
        k + len(candidate_ids) - len(np.unique(candidate_ids)), len(candidate_ids)
    )
    for rows in split_into_blocks(np.arange(len(query_matrix)), len(candidate_ids)):
        approx_scores = np.where(
            query_ids[rows, None] == candidate_ids,
            -np.inf,
            query_matrix[rows] @ candidate_matrix.T,
        )
        shortlist = np.argwhere(
            approx_scores
            > np.partition(approx_scores, -shortlist_size, axis=1)[:, [-shortlist_size]]
            - _ROUNDING_TOLERANCE
        )
        for left, right in (
            block.T for block in split_into_blocks(shortlist, query_matrix.shape[1])
        ):
            scores = (query_matrix[rows[left]] * candidate_matrix[right]).sum(axis=1)
            results.append(
                _top_k_pairs(
                    np.rec.fromarrays(
                        (query_ids[rows[left]], candidate_ids[right], scores),
                        _PAIR_DTYPE,
                    ),
                    k,
                )
            )
    return np.concatenate(results)


def _top_k_pairs(pairs: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest-scoring pairs per query, deduplicated by ``vec_id``."""
    pairs = pairs[np.lexsort((-pairs["score"], pairs["vec_id"], pairs["query_id"]))]
    pairs = pairs[arrays.run_start_mask(pairs["query_id"], pairs["vec_id"])]
    pairs = pairs[np.lexsort((-pairs["score"], pairs["query_id"]))]
    return pairs[
        np.arange(len(pairs)) - pairs["query_id"].searchsorted(pairs["query_id"]) < k
    ]


def _pairs_to_table(pairs: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(pairs[name]) for name in _PAIR_DTYPE.names}
    )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
