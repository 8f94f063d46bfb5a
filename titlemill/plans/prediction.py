"""Audience predictions on the test set and random forest feature importance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.models.forest import RandomForest, ForestSettings
from titlemill.models.linear import fit_ridge
from titlemill.plans.dataset import KEY, LABEL, Dataset, open_dataset
from titlemill.plans.regression import RIDGE_ALPHA
from titlemill.plans.residuals import (
    PREDICTED_VS_ACTUAL_BINS,
    build_predicted_vs_actual_grid,
)
from titlemill.runtime.scratch import materialize, resolve_output_folder
from titlemill.runtime.session import side_by_side, create_small_df
from titlemill.sources.csv_files import save_report

STANDARD_FOREST = ForestSettings(trees=200, min_leaf_rows=1)
LARGE_FOREST = ForestSettings(trees=400, min_leaf_rows=2)
RESPONSE_SCORES = (6.0, 6.5, 7.0, 7.5, 8.0, 8.5)
TOP_FEATURES = 10


def linear_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return OLS and ridge predictions for the test set."""
    dataset = open_dataset(spark, source)
    ridge = fit_ridge(dataset.moments.train, dataset.columns, LABEL, RIDGE_ALPHA)
    models = {"ols_prediction": dataset.least_squares.model, "ridge_prediction": ridge}
    return dataset.test.select(
        KEY, LABEL, *(model.prediction().alias(name) for name, model in models.items())
    )


def forest_predictions(
    spark: SparkSession, source: str, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Fit a random forest on the training set and return its predictions for the test set."""
    dataset = open_dataset(spark, source)
    return (
        train_forest(dataset, settings)
        .predict(dataset.test)
        .select(KEY, LABEL, "prediction")
    )


def forest_importance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Rank features by random forest feature importance."""
    dataset = open_dataset(spark, source)
    importance_df = build_importance_table(dataset, train_forest(dataset, settings))
    save_report(
        importance_df.select("feature", "importance"),
        resolve_output_folder(spark, output, "rf_feature_importance"),
    )
    return importance_df


def forest_score_response(
    spark: SparkSession, source: str, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Compute OLS and random forest partial dependence on ``score`` over the test set, to reveal threshold effects."""
    dataset = open_dataset(spark, source)
    # Titles that differ only in score get the same predictions, so predict once per group and weight by count.
    grouped_df = dataset.test.groupBy(
        *(name for name in dataset.columns if name != "score")
    ).count()
    score_grid_df = grouped_df.withColumn(
        "score", F.explode(F.lit(list(RESPONSE_SCORES)))
    )
    with side_by_side(spark) as submit:
        predictions_future = submit(
            lambda: train_forest(dataset, settings).predict(score_grid_df)
        )
        prediction_cols = dataset.least_squares.model.prediction(), F.col("prediction")
    means_df = (
        predictions_future.result()
        .groupBy("score")
        .agg(*(F.sum(F.col("count") * col) / F.sum("count") for col in prediction_cols))
    )
    means_by_score = {score: means for score, *means in means_df.collect()}
    rows = [
        (
            Decimal(score),
            dataset.moments.test.n,
            *means_by_score.get(score, (None, None)),
        )
        for score in RESPONSE_SCORES
    ]
    return create_small_df(
        spark,
        rows,
        "score decimal(4,2), test_rows bigint, ols_mean double, forest_mean double",
    )


def forest_actual_vs_predicted(
    spark: SparkSession,
    source: str,
    bins: int = PREDICTED_VS_ACTUAL_BINS,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Return a 2D histogram of actual log audience vs. random forest predictions for the test set."""
    return build_predicted_vs_actual_grid(
        materialize(forest_predictions(spark, source, settings)), bins
    )


def train_forest(dataset: Dataset, settings: ForestSettings) -> RandomForest:
    return RandomForest(dataset.train, KEY, dataset.columns, LABEL, settings)


def build_importance_table(dataset: Dataset, forest: RandomForest) -> DataFrame:
    """Return the features ranked by descending importance."""
    importances = {
        dataset.name_of(column): importance
        for column, importance in forest.importances().items()
    }
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_df(
        dataset.rows.sparkSession,
        [
            (name, importances[name], rank, rank <= TOP_FEATURES)
            for rank, name in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, place int, in_top_ten boolean",
    )
