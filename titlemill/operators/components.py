"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.joins import lookup_join
from titlemill.runtime.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each linked ``node`` in the bigint edge list ``(a, b)`` with a representative node of its ``component``.

    Each iteration finds the local components of every partition, assigns each node to one of its local
    components, and rewrites the edges to connect those components. The assignment is hash-based, so even a
    long chain shrinks by a constant factor. Edges are hash-partitioned, so high-degree nodes do not cause
    skew. The final iteration runs once the remaining edges fit in a single task.
    """
    mappings: list[DataFrame] = []
    for iteration in count():
        edges_df = materialize(
            edges_df.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_edges = edges_df.count()
        if num_edges <= edges_per_task:
            labels_df = materialize(
                _find_partition_roots(edges_df.coalesce(1)).toDF("node", "component")
            )
            break
        roots_df = _find_partition_roots(
            edges_df.repartition(math.ceil(num_edges / edges_per_task), "a", "b")
        )
        representative = F.expr(
            f"min_by(root, xxhash64(root, {iteration})) AS component"
        )
        mappings.append(materialize(roots_df.groupBy("node").agg(representative)))
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mappings[-1]), "b", mappings[-1]
        )

    for mapping_df in reversed(mappings):
        labels_df = materialize(_relabel_nodes(mapping_df, "component", labels_df))
    return labels_df


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(
        df,
        labels_df.selectExpr(f"node AS {column}", "component AS label"),
        column,
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _find_partition_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node of its partition-local connected component."""

    # Nested so that it is serialized by value and executors do not need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[root]})

    return edges_df.mapInArrow(find_roots, "node bigint, root bigint")
