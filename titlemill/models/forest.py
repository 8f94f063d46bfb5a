"""Distributed random forest regression with fully grown trees (based on Gieseke and Igel, 2018).

MLlib keeps every node in one process, which rules out deep trees. Here it only fits the *top trees* (``_trunks``): the
first few levels, which split the rows into partitions (``cells``) small enough for one task. Each *tree group*
(``grove``) shares a top tree. Tasks then grow each partition's subtrees to full depth and score that partition's rows
in the same pass, so the full trees are never stored or collected.

If a top tree leaf is oversized, large groups of rows with identical features are merged into weighted rows, and
*additional splits* (``forks``) divide the rest by feature. A partition therefore always contains all training rows in
its region of the feature space.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double
from titlemill.models.trees import TreeBuilder
from titlemill.operators.frames import union_all
from titlemill.operators.joins import lookup_join, filter_known_keys
from titlemill.runtime.scratch import materialize
from titlemill.runtime.session import create_small_df
from titlemill.runtime.shipping import ship_package

CELL_VALUES = 2_000_000

_NUM_TREE_GROUPS = 8
_MLLIB_MAX_DEPTH = 30
_TOP_TREE_THRESHOLDS = 128
# Duplicates are merged only if they exceed a quarter of a partition, so buckets this small give few false positives.
_BUCKETS_PER_PARTITION = 16
_LEAF_KEYS = ["grove", "leaf"]
_SUBTREE_RESULT_SCHEMA = (
    "row_no bigint, grove int, total double, tree int, gains array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Each tree gets its own bootstrap sample, considers all features at every split, and has no depth limit."""

    trees: int = 200
    min_leaf_rows: int = 1
    seed: int = 42

    def __str__(self) -> str:
        return f"trees-{self.trees}-leaf-{self.min_leaf_rows}-seed-{self.seed}"


class RandomForest:
    """A random forest trained on all of ``rows``, with unique key ``key``. Predicts null if there are no rows.

    Results depend only on the data and settings, not on the input partitioning or the cluster. Each ``predict`` call
    refits the same trees, so request all predictions in one call, and call ``importances`` afterwards.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        settings: ForestSettings,
    ):
        self._features = list(features)
        self._settings = settings
        self._groves = min(_NUM_TREE_GROUPS, settings.trees)
        self._x = F.expr(
            f"array({', '.join(f'double({name})' for name in features)}) AS x"
        )
        labelled_df = rows.filter(f"{label} IS NOT NULL")
        self._examples = labelled_df.select(
            F.xxhash64(key).alias("row_no"), self._x, F.expr(f"double({label}) AS y")
        )
        self._size, self._low, self._high = self._examples.agg(
            F.count("y"), F.min("y"), F.max("y")
        ).first()
        self._cell_rows = max(CELL_VALUES // len(features), 4 * settings.min_leaf_rows)
        self._tasks = math.ceil(self._size / self._cell_rows)
        self._trunks = self._grow_trunks() if self._tasks > 1 else None
        self._grown: DataFrame | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the mean over all trees, clipped to the range of the training labels."""
        if not self._size:
            return rows.selectExpr("*", "double(NULL) AS prediction")
        indexed_df = materialize(
            rows.selectExpr(
                "struct(*) AS row", "monotonically_increasing_id() AS row_no"
            )
        )
        self._grown = self._grow(
            indexed_df.select("row_no", "row.*").select("row_no", self._x)
        )
        # Use one fixed-width aggregate per tree group. Collecting a list would make Spark sort all totals twice.
        totals_sql = ", ".join(
            f"max(total) FILTER (WHERE grove = {group_id})"
            for group_id in range(self._groves)
        )
        # Sum in sorted order so that identical features produce bit-identical predictions.
        mean_sql = f"aggregate(sort_array(array({totals_sql})), 0D, (a, b) -> a + b) / {self._settings.trees}"
        clipped = F.expr(
            f"least(greatest({mean_sql}, {sql_double(self._low)}), {sql_double(self._high)}) AS prediction"
        )
        predictions_df = (
            self._grown.filter("row_no IS NOT NULL").groupBy("row_no").agg(clipped)
        )
        return indexed_df.join(predictions_df, "row_no").select("row.*", "prediction")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's squared error reduction, averaged over all trees."""
        gains = np.zeros((self._settings.trees, len(self._features)))
        if self._size:
            self._grown = self._grown or self._grow()
            subtree_gains = (
                self._grown.select("tree", F.posexplode("gains"))
                .groupBy("tree", "pos")
                .sum("col")
                .toArrow()
            )
            tree, feature, gain = (
                column.to_numpy() for column in subtree_gains.columns
            )
            gains[tree, feature] = gain
        for group_id, gain in self._trunk_gains().items():
            gains[group_id :: self._groves] += gain
        for splits_df in self._forks:
            for group_id, feature, gain in (
                splits_df.groupBy("grove", "feature").sum("gain").collect()
            ):
                gains[group_id :: self._groves, feature] += gain
        totals = gains.sum(axis=1, keepdims=True)
        importances = (gains / np.where(totals > 0, totals, 1)).sum(axis=0)
        return dict(
            zip(self._features, (importances / (importances.sum() or 1)).tolist())
        )

    def _grow_trunks(self) -> RandomForestRegressionModel:
        # Bootstrap samples are drawn in row order, so a recomputed partition must have the same order.
        sorted_df = self._examples.repartition(
            self._tasks, "row_no"
        ).sortWithinPartitions("row_no")
        estimator = RandomForestRegressor(
            labelCol="y",
            leafCol="leaves",
            numTrees=self._groves,
            minInstancesPerNode=self._cell_rows // 4,
            maxDepth=_MLLIB_MAX_DEPTH,
            maxBins=_TOP_TREE_THRESHOLDS,
            featureSubsetStrategy="all",
            seed=self._settings.seed,
        )
        return estimator.fit(sorted_df.withColumn("features", array_to_vector("x")))

    def _in_leaves(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per tree group (``grove``) and assign its top tree ``leaf``."""
        if not self._trunks:
            return rows.selectExpr(
                "*", f"explode(sequence(0, {self._groves - 1})) AS grove", "0D AS leaf"
            )
        routed_df = self._trunks.transform(
            rows.withColumn("features", array_to_vector("x"))
        )
        return routed_df.select(
            *rows.columns,
            F.posexplode(vector_to_array("leaves")).alias("grove", "leaf"),
        )

    @cached_property
    def _leaves(self) -> DataFrame:
        by_leaf = self._in_leaves(self._examples).groupBy("grove", "leaf")
        return materialize(
            by_leaf.agg(F.count("*").alias("size"), F.avg("y").alias("mean"))
        )

    def _trunk_gains(self) -> dict[int, np.ndarray]:
        """Return each top tree's between-leaf sum of squares, allocated to features by importance."""
        if not self._trunks:
            return {}
        between_ss = F.expr(
            "greatest(sum(size * mean * mean) - pow(sum(size * mean), 2) / sum(size), 0)"
        )
        importances = [
            top_tree.featureImportances.toArray() for top_tree in self._trunks.trees
        ]
        return {
            group_id: gain * importances[group_id]
            for group_id, gain in self._leaves.groupBy("grove")
            .agg(between_ss)
            .collect()
        }

    @cached_property
    def _scale(self) -> tuple[str, str]:
        """SQL expressions for the label range and for min-max scaled ``y``."""
        label_range = sql_double(self._high - self._low or 1.0)
        return label_range, f"((y - {sql_double(self._low)}) / {label_range})"

    @cached_property
    def _points(self) -> DataFrame:
        """The training rows, each with a weight ``n``.

        Each large group of rows with identical features is merged into one row that holds the mean (``y``) and
        standard deviation (``spread``) of their labels.
        """
        unit_weight_df = self._examples.selectExpr("*", "1L AS n", "0D AS spread")
        if not self._trunks:
            return unit_weight_df
        bucketed_df = self._examples.selectExpr(
            "*", f"pmod(xxhash64(x), {_BUCKETS_PER_PARTITION * self._tasks}) AS bucket"
        )
        hot_buckets_df = materialize(
            bucketed_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > self._cell_rows // 4)
        )
        if hot_buckets_df.isEmpty():
            return unit_weight_df
        label_range, scaled_y = self._scale
        mean, mean_square = (
            f"double({_exact_sum(term)}) / count(*)"
            for term in (scaled_y, f"pow({scaled_y}, 2)")
        )
        merged_df = (
            filter_known_keys(bucketed_df, hot_buckets_df, "bucket")
            .groupBy("x")
            .agg(
                F.min("row_no").alias("row_no"),
                F.count("*").alias("n"),
                F.expr(
                    f"{label_range} * sqrt(greatest({mean_square} - pow({mean}, 2), 0)) AS spread"
                ),
                F.expr(f"{sql_double(self._low)} + {label_range} * {mean} AS y"),
            )
        )
        large_groups_df = materialize(
            merged_df.filter(F.col("n") > self._cell_rows // 4)
        )
        return union_all(
            [
                lookup_join(
                    unit_weight_df, large_groups_df.select("x"), "x", "left_anti"
                ),
                large_groups_df,
            ]
        )

    @cached_property
    def _forks(self) -> list[DataFrame]:
        """Additional splits for oversized leaves, one DataFrame per level. Leaves with no valid split stay intact."""
        if (
            not self._trunks
            or self._leaves.filter(F.col("size") > self._cell_rows).isEmpty()
        ):
            return []
        splits_by_level = []
        df = self._in_leaves(self._points)
        while True:
            oversized_df = materialize(
                df.groupBy(*_LEAF_KEYS).count().filter(F.col("count") > self._cell_rows)
            )
            if oversized_df.isEmpty():
                break
            df = materialize(lookup_join(df, oversized_df, _LEAF_KEYS, "left_semi"))
            splits_by_level.append(materialize(self._best_forks(df)))
            df = _apply_splits(df, splits_by_level[-1], "inner")
        return splits_by_level

    def _best_forks(self, rows: DataFrame) -> DataFrame:
        """Return each leaf's highest-``gain`` split with at least a quarter of the rows on each side.

        Falls back to the most balanced split if none qualifies.
        """
        label_range, scaled_y = self._scale
        values_df = rows.select(
            *_LEAF_KEYS, "n", "y", F.posexplode("x").alias("feature", "value")
        )
        aggs = (
            F.count("*").alias("held"),
            F.expr(f"{_exact_sum(f'n * {scaled_y}')} AS total"),
            F.sum("n").alias("size"),
        )
        partition_by = "PARTITION BY grove, leaf, feature"
        agg_names = ("held", "total", "size")
        candidates_df = values_df.groupBy(*_LEAF_KEYS, "feature", "value").agg(*aggs)
        candidates_df = candidates_df.selectExpr(
            "*",
            f"lead(value) OVER ({partition_by} ORDER BY value) AS above",
            *(
                f"double(sum({name}) OVER ({partition_by} ORDER BY value)) AS left_{name}"
                for name in agg_names
            ),
            *(
                f"double(sum({name}) OVER ({partition_by} ORDER BY value DESC) - {name}) AS right_{name}"
                for name in agg_names
            ),
        )
        mean_diff = (
            f"{label_range} * (left_total / left_size - right_total / right_size)"
        )
        split = F.struct(
            F.expr(
                "least(left_held, right_held, (left_held + right_held) / 4) AS evenness"
            ),
            F.expr(f"pow({mean_diff}, 2) / (1 / left_size + 1 / right_size) AS gain"),
            "feature",
            F.expr(
                "IF(value / 2 + above / 2 < above, value / 2 + above / 2, value) AS threshold"
            ),
        )
        valid_df = candidates_df.filter(
            f"least(left_size, right_size) >= {max(self._settings.min_leaf_rows, 1)}"
        )
        return (
            valid_df.groupBy(*_LEAF_KEYS)
            .agg(F.max(split).alias("fork"))
            .select(*_LEAF_KEYS, "fork.*")
        )

    def _in_cells(self, rows: DataFrame) -> DataFrame:
        """Assign rows to partitions by applying ``_in_leaves`` and then all additional splits."""
        return reduce(_apply_splits, self._forks, self._in_leaves(rows))

    @cached_property
    def _cells(self) -> list[tuple[int, int]]:
        """The ``(grove, leaf)`` key of each partition, largest first to avoid straggler tasks."""
        if not self._trunks:
            return [(group_id, 0) for group_id in range(self._groves)]
        sizes_df = self._leaves
        if self._forks:
            sizes_df = (
                self._in_cells(self._points)
                .groupBy(*_LEAF_KEYS)
                .agg(F.count("*").alias("size"))
            )
        return [
            (row.grove, int(row.leaf))
            for row in sorted(
                sizes_df.select("size", *_LEAF_KEYS).collect(), reverse=True
            )
        ]

    def _grow(self, *scoring_dfs: DataFrame) -> DataFrame:
        """Fit the subtrees and score ``scoring_dfs``, returning rows of ``_SUBTREE_RESULT_SCHEMA``.

        Each row holds either a tree group's summed prediction (``total``) for one scored row, or a tree's ``gains``
        in one partition.
        """
        df = self._in_cells(union_all([self._points, *scoring_dfs])).withColumn(
            "leaf", F.expr("bigint(leaf)")
        )
        task_rows = [
            (task_id, *leaf_key) for task_id, leaf_key in enumerate(self._cells)
        ]
        tasks_df = create_small_df(
            df.sparkSession, task_rows, "task int, grove int, leaf bigint"
        )
        # Assign partition IDs explicitly, since Spark would otherwise coalesce partitions this small in bytes.
        partitioned_df = (
            df.join(F.broadcast(tasks_df), _LEAF_KEYS)
            .drop(*_LEAF_KEYS)
            .repartitionById(len(task_rows), "task")
        )
        fit_fn = partial(
            _fit_partition,
            cells=self._cells,
            settings=self._settings,
            groves=self._groves,
        )
        ship_package(df.sparkSession)
        return materialize(partitioned_df.mapInArrow(fit_fn, _SUBTREE_RESULT_SCHEMA))


def _exact_sum(term: str) -> str:
    """Return SQL for a decimal sum, whose result does not depend on row order."""
    return f"sum(CAST({term} AS decimal(28, 14)))"


def _apply_splits(rows: DataFrame, forks: DataFrame, how: str = "left") -> DataFrame:
    """Reassign each row whose ``leaf`` has a split in ``forks`` to the matching child leaf."""
    child_leaf_sql = "shiftrightunsigned(xxhash64(leaf, x[feature] > threshold), 1)"
    new_leaf = F.expr(f"IF(feature IS NULL, bigint(leaf), {child_leaf_sql})")
    return (
        lookup_join(rows, forks, _LEAF_KEYS, how)
        .withColumn("leaf", new_leaf)
        .select(*rows.columns)
    )


def _fit_partition(
    batches: Iterable[pa.RecordBatch],
    cells: Sequence[tuple[int, int]],
    settings: ForestSettings,
    groves: int,
) -> Iterator[pa.RecordBatch]:
    """Fit one partition's subtrees. Each task holds a single key from ``cells``, so no group-by sort is needed."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches).combine_chunks()
        yield from _fit_subtrees(
            table, *cells[table["task"][0].as_py()], settings, groves
        ).to_batches()


def _fit_subtrees(
    table: pa.Table, grove: int, leaf: int, settings: ForestSettings, groves: int
) -> pa.Table:
    table = table.sort_by("row_no")
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    is_scoring_row = table["y"].is_null().to_numpy()
    y, counts, stddevs = (
        table[name].drop_null().to_numpy() for name in ("y", "n", "spread")
    )
    builder = TreeBuilder(
        x[~is_scoring_row].T.copy(), y, counts, stddevs, settings.min_leaf_rows
    )
    scoring_x = x[is_scoring_row].T.copy()
    tree_ids = range(grove, settings.trees, groves)
    totals = 0
    gains = []
    for tree_id in tree_ids:
        predictions, gain = builder.grow(
            scoring_x, np.random.default_rng([settings.seed % 2**63, tree_id, leaf])
        )
        totals += predictions
        gains.append(gain)
    row_ids = table["row_no"].filter(is_scoring_row)
    scored = pa.table(
        {
            "row_no": row_ids,
            "grove": np.full(len(row_ids), grove, np.int32),
            "total": totals,
        }
    )
    return pa.concat_tables(
        [scored, pa.table({"tree": np.int32(tree_ids), "gains": gains})],
        promote_options="default",
    )
