"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Texts with identical shingles are collapsed into one node. Two nodes are candidates if they share a *bucket* in any
band. Candidate pairs are never materialized. Instead, texts that share buckets are partitioned into *cells* of bounded
size, and each task verifies a *tile* of one or two cells and returns only the edges needed to connect its duplicates.

A group too large for one cell is first compared with a representative text, cell by cell. Texts connected this way are
not compared with each other again, so a huge group of true near-duplicates takes linear work. Every other pair that
shares a bucket is compared in some tile, so bucket sizes are never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm import arrays
from titlemill.llm.corpus import (
    ROW_KEY_COLUMNS,
    broadcast_if_small,
    doc_id,
    configure_workers,
    row_key,
    materialize,
    stashed,
    text_or_empty,
    to_keyed_rows,
)
from titlemill.llm.probminhash import Shingles, band_hashes
from titlemill.operators.components import connected_components
from titlemill.operators.joins import lookup_join

_CONTENT_HASH_COLUMNS = ["content", "content_check"]
_SKETCH_SCHEMA = "doc_id bigint, key bigint, variant int, content bigint, content_check bigint, size bigint, bands array<long>"
_CHUNK_BYTES = 512 << 10
# Added to each text's shingle count, so that the cell size also bounds the number of texts per cell.
_TEXT_SIZE_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss a pair exactly at the threshold 3 times in a million.

    ``cell_size``, measured in shingles, bounds task memory and does not affect which texts match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    cell_size: int = 250_000


def find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and a ``kept`` flag for every row.

    Two texts are linked if the probability Jaccard similarity of their weighted shingles reaches the threshold.
    Clusters are the connected components of those links, and one row is kept per cluster. Case and the type of
    whitespace are ignored.

    Texts shorter than a shingle match only exact duplicates. Null, empty and blank texts are duplicates of each other.
    Long texts are not truncated. Identical rows share a cluster, while rows that only share an id are evaluated
    independently. A row with a null id is kept only if its cluster has no non-null id, and then ``class_id`` is null.
    """
    return _assign_clusters(docs, likeness).select("doc_id", "class_id", "kept")


def deduplicate_documents(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``find_duplicate_clusters`` keeps for each cluster, with all its columns."""
    clusters = _assign_clusters(docs, likeness)
    keyed_rows = to_keyed_rows(docs)
    dropped_keys = broadcast_if_small(
        clusters.filter("NOT kept").select(*ROW_KEY_COLUMNS)
    )
    deduplicated = keyed_rows.join(dropped_keys, ROW_KEY_COLUMNS, "left_anti")
    repeated_keys = materialize(
        clusters.filter("kept")
        .join(dropped_keys, ROW_KEY_COLUMNS, "left_semi")
        .select(*ROW_KEY_COLUMNS)
    )
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_rows.join(repeated_keys, ROW_KEY_COLUMNS, "left_semi").dropDuplicates(
                ROW_KEY_COLUMNS
            )
        )
    return deduplicated.select("row.*")


@stashed
def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    sketches = materialize(
        _compute_sketches(docs, likeness).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    first_row = F.expr(
        "min_by(struct(row_no AS node, key, variant, size, bands), row_no) AS first"
    )
    distinct_sketches = materialize(
        sketches.groupBy(*_CONTENT_HASH_COLUMNS)
        .agg(first_row)
        .select(*_CONTENT_HASH_COLUMNS, "first.*")
    )
    components = distinct_sketches.join(
        _find_duplicate_components(distinct_sketches, docs, likeness), "node", "left"
    )
    components = components.selectExpr(
        *_CONTENT_HASH_COLUMNS, "coalesce(component, node) AS component"
    )
    clustered_rows = materialize(
        lookup_join(sketches, components, _CONTENT_HASH_COLUMNS).select(
            "doc_id", *ROW_KEY_COLUMNS, "row_no", "component"
        )
    )
    canonical_rows = clustered_rows.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, variant, row_no)) AS leader")
    )
    with_canonical = lookup_join(clustered_rows, canonical_rows, "component")
    return with_canonical.selectExpr(
        "doc_id",
        *ROW_KEY_COLUMNS,
        "leader.doc_id AS class_id",
        "leader.row_no = row_no AS kept",
    )


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            shingles = Shingles.of(chunk["text"], likeness.shingle_words)
            bands = band_hashes(
                shingles.signatures(likeness.bands * likeness.rows_per_band),
                likeness.bands,
            )
            band_lists = arrays.to_list_array(
                bands.ravel(), np.full(len(chunk), likeness.bands)
            )
            columns = [
                *chunk.drop_columns("text"),
                *shingles.fingerprints(),
                shingles.sizes + _TEXT_SIZE_OVERHEAD,
            ]
            yield pa.record_batch(
                [*columns, band_lists],
                ["doc_id", *ROW_KEY_COLUMNS, *_CONTENT_HASH_COLUMNS, "size", "bands"],
            )

    configure_workers(docs.sparkSession)
    return docs.select(doc_id(), *row_key(), text_or_empty()).mapInArrow(
        sketch_partition, _SKETCH_SCHEMA
    )


def _find_duplicate_components(
    distinct_sketches: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    node_buckets = distinct_sketches.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    bucket_members = materialize(
        lookup_join(node_buckets, broadcast_if_small(shared_buckets), "bucket")
    )
    nodes = materialize(
        _assign_primary_buckets(bucket_members).join(
            distinct_sketches.select("node", *ROW_KEY_COLUMNS, "size"), "node"
        )
    )
    candidate_keys = broadcast_if_small(nodes.select("node", *ROW_KEY_COLUMNS))
    texts = materialize(
        docs.select(*row_key(), text_or_empty())
        .join(candidate_keys, ROW_KEY_COLUMNS)
        .drop(*ROW_KEY_COLUMNS)
        .dropDuplicates(["node"])
    )

    nodes = nodes.selectExpr("node", "home", "size", "typicality", "node AS component")
    initial_edges = _verify_candidates(
        _build_representative_tiles(nodes, likeness), texts, likeness
    )
    if not initial_edges.isEmpty():
        with_components = nodes.drop("component").join(
            connected_components(initial_edges), "node", "left"
        )
        nodes = with_components.withColumn("component", F.coalesce("component", "node"))
    remaining_edges = _verify_candidates(
        _build_unresolved_pair_tiles(bucket_members, _cells(nodes, likeness)),
        texts,
        likeness,
    )
    return connected_components(initial_edges.union(remaining_edges))


def _assign_primary_buckets(bucket_members: DataFrame) -> DataFrame:
    """Assign each node a primary bucket (``home``): the largest within two hops, so near-duplicates usually share one.

    ``home`` packs the bucket size into the high bits and part of the bucket hash into the low bits. It only affects
    which nodes share a cell.
    """
    largest_bucket = F.expr(
        "max(shiftleft(least(crowd, 4000000), 40) + pmod(bucket, shiftleft(1L, 40))) AS home"
    )
    bucket_labels = (
        bucket_members.join(bucket_members.groupBy("node").agg(largest_bucket), "node")
        .groupBy("bucket")
        .agg(F.expr("max(home) home"))
    )
    grouped_by_node = lookup_join(bucket_members, bucket_labels, "bucket").groupBy(
        "node"
    )
    return grouped_by_node.agg(
        F.max("home").alias("home"), F.sum("crowd").alias("typicality")
    )


def _assign_slices(
    nodes: DataFrame, group_columns: list[str], likeness: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into roughly cell-sized slices, adding their count (``slices``) and each node's ``slice``."""
    slice_counts = nodes.groupBy(*group_columns).agg(
        F.ceil(F.sum("size") / likeness.cell_size).alias("slices")
    )
    return lookup_join(nodes, slice_counts, group_columns).withColumn(
        "slice", F.expr("pmod(xxhash64(node), slices)")
    )


def _build_representative_tiles(
    nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build one tile per slice of each primary bucket larger than a cell, adding the bucket's representative to each."""
    oversized_members = materialize(
        _assign_slices(nodes, ["home"], likeness).filter("slices > 1")
    )
    representatives = oversized_members.groupBy("home").agg(
        F.expr("max_by(node, struct(typicality, node)) AS node")
    )
    slice_representatives = lookup_join(
        oversized_members.select("home", "slice").distinct(), representatives, "home"
    )
    tile_members = oversized_members.select("home", "slice", "node").unionByName(
        slice_representatives
    )
    return tile_members.selectExpr(
        "xxhash64(home, slice) AS tile", "node", "node AS component"
    )


def _cells(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each node a ``cell`` and a ``side``. A large component gets dedicated cells, which share one ``side``."""
    component_flags = nodes.groupBy("component").agg(
        (2 * F.sum("size") > likeness.cell_size).alias("is_large")
    )
    partitioned_nodes = lookup_join(nodes, component_flags, "component").withColumn(
        "part", F.expr("IF(is_large, component, -1)")
    )
    cells = _assign_slices(partitioned_nodes, ["home", "part"], likeness).withColumn(
        "cell", F.xxhash64("home", "part", "slice")
    )
    return materialize(
        cells.selectExpr(
            "node", "component", "cell", "IF(is_large, component, cell) AS side"
        )
    )


def _build_unresolved_pair_tiles(
    bucket_members: DataFrame, cells: DataFrame
) -> DataFrame:
    """Build tiles that pair each node with every cell it shares a bucket with, except those of its own large component."""
    member_cells = bucket_members.join(cells, "node")
    bucket_cells = materialize(
        member_cells.selectExpr("bucket", "side", "cell AS other").distinct()
    )
    node_side_pairs = lookup_join(
        member_cells.drop("side"),
        bucket_cells.select("bucket", "side").distinct(),
        "bucket",
    )
    node_cell_pairs = lookup_join(
        node_side_pairs.filter("side <> component"), bucket_cells, ["bucket", "side"]
    )
    tile_expr = "xxhash64(least(cell, other), greatest(cell, other)) AS tile"
    return node_cell_pairs.selectExpr(tile_expr, "node", "component").distinct()


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Check exact similarity within each tile and return the edges ``(a, b)`` that connect its matching components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"], likeness.shingle_words)
        pairs = np.array(
            list(shingles.links(tile["component"].to_numpy(), likeness.threshold)),
            np.int64,
        )
        a, b = tile["node"].to_numpy()[pairs.reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    return materialize(
        lookup_join(tiles, texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "a bigint, b bigint")
    )
