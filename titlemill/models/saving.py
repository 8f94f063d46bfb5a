"""Save and load scoring artifacts: linear models with their ordered features, and scaling parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from titlemill.models.encoding import Feature, ScalingParams
from titlemill.models.linear import INTERCEPT, LinearModel
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import load_csv, save_report
from titlemill.sources.parquet_files import load_parquet, save_parquet

_TERMS_SCHEMA = "position int, name string, column string, level string, weight double"
_SCALING_PARAMS_SCHEMA = "feature string, mean double, deviation double"


def save_linear_model(
    spark: SparkSession,
    model: LinearModel,
    features: Sequence[Feature],
    path: str,
    run: str = "",
) -> None:
    """Write one row per term, starting with the intercept. Features excluded from the fit have a null weight."""
    terms = [(0, INTERCEPT, None, None, model.intercept)]
    terms += [
        (position, *feature, model.weights.get(feature.column))
        for position, feature in enumerate(features, 1)
    ]
    save_parquet(
        create_small_df(spark, terms, _TERMS_SCHEMA).coalesce(1), path, run=run
    )


def load_linear_model(
    spark: SparkSession, path: str
) -> tuple[LinearModel, list[Feature]]:
    intercept, *terms = sorted(load_parquet(spark, path, _TERMS_SCHEMA).collect())
    weights = {term.column: term.weight for term in terms if term.weight is not None}
    return LinearModel(intercept.weight, weights), [
        Feature(term.name, term.column, term.level) for term in terms
    ]


def save_scaling_params(
    spark: SparkSession, scaling_params: Sequence[ScalingParams], path: str
) -> None:
    save_report(create_small_df(spark, scaling_params, _SCALING_PARAMS_SCHEMA), path)


def load_scaling_params(spark: SparkSession, path: str) -> list[ScalingParams]:
    return [
        ScalingParams(*row)
        for row in load_csv(spark, path, _SCALING_PARAMS_SCHEMA).collect()
    ]
