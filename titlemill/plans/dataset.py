"""Build, save and load the training and test sets for predicting log audience size."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.parsing import nan_to_null
from titlemill.models.encoding import (
    Feature,
    get_feature_columns,
    find_indicators,
    fit_scaling_params,
    numeric_features,
    add_indicator_columns,
)
from titlemill.models.linear import LeastSquares
from titlemill.models.moments import CategoricalMoments, Moments
from titlemill.models.saving import save_scaling_params
from titlemill.models.shuffle import SHUFFLE_HASH, ShuffledOrder, shuffle_hash
from titlemill.plans.catalog import has_catalog, is_warehouse
from titlemill.plans.features import (
    create_feature_view,
    read_feature_export,
    title_features,
)
from titlemill.plans.measures import LOG_MEMBERS
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import materialize, resolve_output_folder
from titlemill.runtime.session import side_by_side, create_small_df
from titlemill.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

KEY = "anime_id"
LABEL = "log_members"
BASE_FEATURES = (
    "score",
    "genre_count",
    "producer_count",
    "studio_count",
    "voice_actor_count",
    "year",
)
EXTRA_CANDIDATE_FEATURES = ("company_count", "japanese_va_count", "episodes")
MODELLED_COLUMNS = (KEY, "score", "members", "type", "start_date", *BASE_FEATURES[1:-1])
IS_USABLE = (
    "score IS NOT NULL AND start_date IS NOT NULL AND type IS NOT NULL AND members >= 0"
)

# Excluded from the model features because its audience size does not differ significantly from the baseline type's.
BASELINE_LIKE_TYPE = "TV Special"

DATASET_FOLDER = "dataset"
_FEATURE_LIST_SCHEMA = "position int, name string, column string, level string"


@dataclass(frozen=True)
class Holdout:
    """The test fraction and random seed for a train/test split. The test row count is rounded up."""

    test_share: float = 0.2
    seed: int = 42

    def test_rows(self, row_count: int) -> int:
        return math.ceil(row_count * Fraction(str(self.test_share)))

    def __str__(self) -> str:
        test_fraction = Fraction(str(self.test_share))
        return f"holdout-{test_fraction.numerator}-of-{test_fraction.denominator}-seed-{self.seed}"

    @classmethod
    def named_in(cls, run: str) -> Holdout:
        match = re.search(r"holdout-(\d+)-of-(\d+)-seed-(-?\d+)", run)
        return cls(int(match[1]) / int(match[2]), int(match[3])) if match else cls()


class SplitMoments(NamedTuple):
    train: Moments
    test: Moments

    @property
    def both(self) -> Moments:
        return self.train + self.test


@dataclass(frozen=True)
class Dataset:
    """Titles with a ``split`` column, a label and one numeric column per feature in ``all_features``."""

    rows: DataFrame
    all_features: Sequence[Feature]

    @classmethod
    def of(
        cls, features: DataFrame, also: Sequence[str] = (), holdout: Holdout = Holdout()
    ) -> Dataset:
        """Encode and split a feature table, keeping titles with a score, start date, type and audience size.

        ``also`` lists additional numeric columns to keep.
        """
        valid_titles = features.filter(IS_USABLE).withColumns(
            {
                "year": F.year("start_date"),
                LABEL: F.expr(LOG_MEMBERS),
                SHUFFLE_HASH: shuffle_hash(KEY, holdout.seed),
            }
        )
        numeric_exprs = [
            f"double({name}) AS {name}" for name in (*BASE_FEATURES, *also, LABEL)
        ]
        df = materialize(
            valid_titles.selectExpr(KEY, SHUFFLE_HASH, "type", *numeric_exprs)
        )

        with side_by_side(df.sparkSession) as submit:
            indicators_future = submit(find_indicators, df, "type")
            order = ShuffledOrder(df, KEY)
            split = F.when(
                order.is_among_first(holdout.test_rows(order.size)), "test"
            ).otherwise("train")
        encoded = add_indicator_columns(df, "type", indicators_future.result())
        return cls(
            encoded.withColumn("split", split),
            [*numeric_features(BASE_FEATURES), *indicators_future.result()],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Dataset:
        """Load the latest saved dataset. Null and NaN features are filled with 0; labels are never imputed."""
        path = VersionedFolder(spark, folder).latest()
        metadata = spark.read.schema(_FEATURE_LIST_SCHEMA).parquet(
            f"{path}/feature_columns", f"{path}/left_out_columns"
        )
        features = [
            Feature(row.name, row.column, row.level)
            for row in sorted(metadata.collect())
        ]
        imputed = {
            name: F.coalesce(nan_to_null(name), F.lit(0.0))
            for name in get_feature_columns(features)
        }
        df = spark.read.parquet(f"{path}/train", f"{path}/test")
        return cls(df.withColumns(imputed | {LABEL: nan_to_null(LABEL)}), features)

    def save(self, folder: str, run: str = "") -> None:
        """Atomically replace the saved training set, test set and ordered feature list."""
        spark = self.rows.sparkSession

        def build_metadata(features: Sequence[Feature]) -> DataFrame:
            entries = [
                (self.all_features.index(feature), *feature) for feature in features
            ]
            return create_small_df(spark, entries, _FEATURE_LIST_SCHEMA).coalesce(1)

        outputs = {
            "train": self.train,
            "test": self.test,
            "feature_columns": build_metadata(self.features),
            "left_out_columns": build_metadata(
                [
                    feature
                    for feature in self.all_features
                    if feature not in self.features
                ]
            ),
        }
        with VersionedFolder(spark, folder).writing(run=run) as path, side_by_side(
            spark
        ) as submit:
            for name, df in outputs.items():
                submit(df.write.parquet, f"{path}/{name}")

    @property
    def features(self) -> list[Feature]:
        """The features that the models use."""
        return [
            feature
            for feature in self.all_features
            if feature.level != BASELINE_LIKE_TYPE
        ]

    @property
    def columns(self) -> list[str]:
        return get_feature_columns(self.features)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @cached_property
    def moments(self) -> SplitMoments:
        """The moments of all numeric columns for each split, computed in a single pass."""
        by_split = self.moments_by(F.col("split"))
        return SplitMoments(by_split["train"], by_split["test"])

    def moments_by(self, group: Column) -> CategoricalMoments:
        """Compute the moments of all numeric columns for each value of ``group`` in a single pass."""
        indicators = {
            feature.level: feature.column
            for feature in self.all_features
            if feature.level is not None
        }
        numeric_columns = [
            name
            for name, dtype in self.rows.drop(*indicators.values()).dtypes
            if dtype == "double"
        ]
        return CategoricalMoments(self.rows, numeric_columns, group, "type", indicators)

    @cached_property
    def least_squares(self) -> LeastSquares:
        """The linear model of log audience size, fitted on the training set."""
        return LeastSquares(self.moments.train, self.columns, LABEL)

    def name_of(self, column: str) -> str:
        """Return the display name used in reports for a column or model term."""
        return next(
            (feature.name for feature in self.all_features if feature.column == column),
            column,
        )


def make_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Build and save training and test sets from the feature view, and return the saved rows.

    Model jobs can use ``output`` as their source to skip dataset preparation.
    """
    dataset = save_dataset(
        title_features(spark, source), resolve_output_folder(spark, output), holdout
    )
    levels = [
        feature.level for feature in dataset.features if feature.level is not None
    ]
    type_feature = F.when(
        F.col("type").isin(levels), F.concat(F.lit("type_"), "type")
    ).alias("type_feature")
    return dataset.rows.select(KEY, "split", *BASE_FEATURES, type_feature, LABEL)


def standardize_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardize numeric features in both splits, and save the training means and standard deviations used."""
    dataset = open_dataset(spark, source)
    scaling_params = fit_scaling_params(dataset.moments.train, BASE_FEATURES)
    save_scaling_params(
        spark, scaling_params, resolve_output_folder(spark, output, "scales")
    )
    return dataset.rows.select(
        KEY,
        "split",
        *(
            params.standardized().alias(f"{params.feature}_z")
            for params in scaling_params
        ),
    )


def load_saved_dataset(spark: SparkSession, source: str) -> Dataset | None:
    """Load the dataset saved in ``source``, or return None if it is missing or stale relative to the warehouse."""
    run = _get_dataset_folder(spark, source).latest_run()
    if run is None:
        return None
    if is_warehouse(spark, source) and run != make_dataset_run_name(
        spark, source, Holdout.named_in(run)
    ):
        log.warning(
            "The sets saved in %s are older than its warehouse and are not used", source
        )
        return None
    return Dataset.load(spark, _get_dataset_folder(spark, source).path)


def load_saved_holdout(spark: SparkSession, source: str) -> Holdout:
    """Return the holdout settings of the latest dataset in ``source``, falling back to the defaults."""
    return Holdout.named_in(_get_dataset_folder(spark, source).latest_run() or "")


def load_model_features(
    spark: SparkSession, source: str, also: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table if ``source`` contains a catalog; otherwise read ``source`` as a feature CSV."""
    if has_catalog(spark, source):
        return title_features(spark, source)
    return read_feature_export(spark, source, [*MODELLED_COLUMNS, *also])


def open_dataset(spark: SparkSession, source: str, also: Sequence[str] = ()) -> Dataset:
    """Load the saved dataset if it is up to date, or build one in scratch storage from ``load_model_features``.

    ``also`` lists the ``EXTRA_CANDIDATE_FEATURES`` that the caller needs.
    """
    saved = load_saved_dataset(spark, source)
    return saved or Dataset.of(
        load_model_features(spark, source, also),
        also,
        load_saved_holdout(spark, source),
    )


def save_dataset(
    features: DataFrame, output: str, holdout: Holdout = Holdout()
) -> Dataset:
    """Split a feature table into training and test sets, save them in ``output``, and read them back."""
    spark = features.sparkSession
    extra_features = [
        name for name in EXTRA_CANDIDATE_FEATURES if name in features.columns
    ]
    path = _get_dataset_folder(spark, output).path
    Dataset.of(create_feature_view(features), extra_features, holdout).save(
        path, make_dataset_run_name(spark, output, holdout)
    )
    return Dataset.load(spark, path)


def make_dataset_run_name(spark: SparkSession, folder: str, holdout: Holdout) -> str:
    """Build a run name from the holdout settings and current warehouse state, if any, to detect stale datasets."""
    return (
        f"{Warehouse(spark, folder).state()}-{holdout}"
        if is_warehouse(spark, folder)
        else str(holdout)
    )


def _get_dataset_folder(spark: SparkSession, folder: str) -> VersionedFolder:
    return VersionedFolder(spark, filesystem.join(folder, DATASET_FOLDER))
