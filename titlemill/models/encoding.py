"""Encode and scale table columns as numeric model features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double
from titlemill.models.moments import Moments


class Feature(NamedTuple):
    """A feature's display ``name``, its ``column`` and, for an indicator, the category ``level`` it encodes.

    Indicator columns are numbered because Spark column names are case-insensitive, so ``TV`` and ``tv`` would collide.
    """

    name: str
    column: str
    level: str | None = None


def numeric_features(names: Iterable[str]) -> list[Feature]:
    return [Feature(name, name) for name in names]


def get_feature_columns(features: Iterable[Feature]) -> list[str]:
    return [feature.column for feature in features]


def find_indicators(rows: DataFrame, category: str) -> list[Feature]:
    """Return an indicator per level of a string column in code-point order, dropping the first as the baseline."""
    levels_df = rows.select(category).filter(f"{category} IS NOT NULL").distinct()
    levels = sorted(level for (level,) in levels_df.collect())
    return [
        Feature(f"{category}_{level}", f"{category}_{index}", level)
        for index, level in enumerate(levels)
        if index
    ]


def add_indicator_columns(
    rows: DataFrame, category: str, features: Iterable[Feature]
) -> DataFrame:
    """Add a 0/1 column for each indicator in ``features``. Other levels and nulls are encoded as all zeros."""
    indicators = [feature for feature in features if feature.level is not None]
    return rows.withColumns(
        {
            f.column: F.equal_null(category, F.lit(f.level)).cast("double")
            for f in indicators
        }
    )


class ScalingParams(NamedTuple):
    """The mean and standard deviation used to standardize a feature. Both are ``None`` if fitted on no rows."""

    feature: str
    mean: float | None = None
    deviation: float | None = None

    def standardized(self) -> Column:
        if self.mean is None:
            return F.expr("double(NULL)")
        return F.expr(
            f"({self.feature} - {sql_double(self.mean)}) / {sql_double(self.deviation)}"
        )


def fit_scaling_params(
    train_moments: Moments, columns: Sequence[str]
) -> list[ScalingParams]:
    """Return each column's mean and population standard deviation, using a deviation of 1 for constant columns."""
    moments = train_moments.select(columns)
    return list(
        map(ScalingParams, columns, moments.mean.tolist(), moments.scale.tolist())
        if moments.n
        else map(ScalingParams, columns)
    )
