"""End-to-end modelling studies. Each writes its reports as CSV to ``output``."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.models.diagnostics import normal_qq_points
from titlemill.models.encoding import get_feature_columns
from titlemill.models.forest import ForestSettings
from titlemill.models.linear import (
    RegressionMetrics,
    LeastSquares,
    fit_ridge,
    evaluate_predictions,
)
from titlemill.operators.charts import histogram, kernel_density
from titlemill.operators.frames import count_rows, union_all
from titlemill.plans.catalog import has_catalog
from titlemill.plans.dataset import (
    KEY,
    LABEL,
    MODELLED_COLUMNS,
    Dataset,
    load_model_features,
    save_dataset,
    load_saved_holdout,
    load_saved_dataset,
    make_dataset_run_name,
)
from titlemill.plans.features import (
    FEATURES,
    export_features,
    read_feature_export,
    build_warehouse_features,
)
from titlemill.plans.loads import load_tables
from titlemill.plans.prediction import (
    LARGE_FOREST,
    STANDARD_FOREST,
    build_importance_table,
    train_forest,
)
from titlemill.plans.regression import (
    RIDGE_ALPHA,
    build_coefficient_table,
    build_vif_table,
    search_ridge,
    build_statistics_table,
)
from titlemill.plans.residuals import (
    build_predicted_vs_actual_grid,
    build_residual_grid,
    build_residual_test_table,
    compute_training_residuals,
)
from titlemill.plans.schema import TABLES
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import (
    materialize,
    resolve_output_folder,
    get_scratch_root,
)
from titlemill.runtime.session import side_by_side, create_small_df
from titlemill.sources.csv_files import load_csv, save_csv, save_report, scan_csv
from titlemill.sources.exports import ExportReader
from titlemill.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_SCORES_SCHEMA = "model string, train_rows bigint, test_rows bigint, test_r2 double, test_rmse double"
_REFINEMENT_SCHEMA = "model string, train_rows bigint, terms int, r2 double, adj_r2 double, aic double, bic double"
_RANKING_SCHEMA = "place int, model string, alpha double, test_rows bigint, test_r2 double, test_rmse double"
_MANIFEST_SCHEMA = "stage string, output_name string, row_count bigint"


def train_and_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forest: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Train OLS, ridge and random forest models on the saved training set and evaluate them on the test set.

    If ``source`` has no up-to-date train/test split, one is first built from its features and saved to ``output``.
    """
    folder = resolve_output_folder(spark, output)
    holdout = load_saved_holdout(spark, source)
    dataset = load_saved_dataset(spark, source) or save_dataset(
        load_model_features(spark, source), folder, holdout
    )
    return _train_models(dataset, forest, folder)


def refine_ols(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the explanatory study: compare an OLS fit using all title types with one that drops the weak type.

    Saves the comparison, both coefficient tables, the variance inflation factors, and the refined model's residuals.
    ``source`` is a feature CSV, or a catalog whose features are exported first.
    """
    folder = resolve_output_folder(spark, output)
    return _run_explanatory_study(_load_exported_dataset(spark, source, folder), folder)


def compare_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forest: ForestSettings = LARGE_FOREST,
) -> DataFrame:
    """Run the predictive study: rank OLS, tuned ridge and a larger random forest on the same holdout set.

    Saves the ranking, a copy rounded to three decimal places, the forest's feature importances, and each model's
    test set predictions. ``source`` is a feature CSV, or a catalog whose features are exported first.
    """
    folder = resolve_output_folder(spark, output)
    ranking, _ = _run_predictive_study(
        _load_exported_dataset(spark, source, folder), forest, folder
    )
    return ranking


def study_from_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forest: ForestSettings = LARGE_FOREST,
) -> DataFrame:
    """Run both studies using only a feature CSV, and return the saved predictions for each title.

    Saves all outputs of ``refine_ols`` and ``compare_models``, training residual diagnostics, and actual vs.
    predicted grids for the test set. Ridge and random forest predictions cover test titles only. ``source`` is a
    CSV file or folder, or a catalog whose features are exported first.
    """
    folder = resolve_output_folder(spark, output)
    dataset = _load_exported_dataset(spark, source, folder)
    residuals = compute_training_residuals(dataset)
    diagnostics = {
        "residual_tests": lambda: build_residual_test_table(dataset),
        "residuals_vs_fitted": lambda: build_residual_grid(residuals),
        "residual_qq": lambda: normal_qq_points(
            residuals, KEY, dataset.least_squares.n
        ),
        "residual_histogram": lambda: histogram(residuals, "residual", "titles"),
        "residual_density": lambda: kernel_density(residuals, "residual"),
    }
    with side_by_side(spark) as submit:
        submit(_run_explanatory_study, dataset, folder)
        submit(_save_tables, spark, diagnostics, folder)
        _, test_predictions = _run_predictive_study(dataset, forest, folder)

    predictions = union_all(
        [residuals.selectExpr(KEY, "split", LABEL, "fitted AS ols"), test_predictions]
    ).selectExpr(
        KEY,
        "coalesce(split, 'test') AS split",
        LABEL,
        "ols AS ols_prediction",
        f"{LABEL} - ols AS residual",
        "ridge AS ridge_prediction",
        "random_forest AS forest_prediction",
    )
    table_builders = {
        "ols_actual_vs_predicted": lambda: build_predicted_vs_actual_grid(
            test_predictions.withColumnRenamed("ols", "prediction")
        ),
        "forest_actual_vs_predicted": lambda: build_predicted_vs_actual_grid(
            test_predictions.withColumnRenamed("random_forest", "prediction")
        ),
        "title_predictions": lambda: predictions,
    }
    _save_tables(spark, table_builders, folder)
    return load_csv(
        spark, filesystem.join(folder, "title_predictions"), predictions.schema
    )


def run_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forest: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Run the pipeline from raw exports to model reports, and return a manifest of the stored outputs.

    Each stage reads the previous stage's stored output, and is skipped if it has already completed for that
    input with the same settings. Feeds and columns are validated before anything is written.
    """
    get_scratch_root(spark)
    exports = ExportReader(spark, source)
    exports.validate()
    folder = resolve_output_folder(spark, output)

    warehouse = Warehouse(spark, folder)
    load_counts = load_tables(exports, warehouse, TABLES)
    warehouse[FEATURES].replace(build_warehouse_features(warehouse), warehouse.state())
    holdout = load_saved_holdout(spark, folder)
    dataset = load_saved_dataset(spark, folder) or save_dataset(
        warehouse[FEATURES].read(), folder, holdout
    )
    run_name = f"{make_dataset_run_name(spark, folder, holdout)}-{forest}"
    if (
        VersionedFolder(spark, filesystem.join(folder, "model_scores")).latest_run()
        != run_name
    ):
        _train_models(dataset, forest, folder, run_name)

    outputs = {
        ("build_features", FEATURES.name): warehouse[FEATURES].read(),
        ("make_dataset", "train"): dataset.train,
        ("make_dataset", "test"): dataset.test,
    }
    for name in ("ols_summary", "rf_feature_importance"):
        report_folder = VersionedFolder(spark, filesystem.join(folder, name))
        outputs["train_and_report", name] = scan_csv(spark, report_folder.latest())
    manifest = [
        *(
            ("load_warehouse", spec.name, counts.stored)
            for spec, counts in load_counts.items()
        ),
        *(
            (stage, name, row_count)
            for (stage, name), row_count in count_rows(outputs).items()
        ),
        ("make_dataset", "feature_columns", len(dataset.features)),
    ]
    return create_small_df(spark, manifest, _MANIFEST_SCHEMA)


def _load_exported_dataset(spark: SparkSession, source: str, folder: str) -> Dataset:
    if has_catalog(spark, source):
        return Dataset.of(export_features(spark, source, folder))
    return Dataset.of(read_feature_export(spark, source, MODELLED_COLUMNS))


def _run_explanatory_study(dataset: Dataset, folder: str) -> DataFrame:
    spark = dataset.rows.sparkSession
    initial = LeastSquares(
        dataset.moments.train, get_feature_columns(dataset.all_features), LABEL
    )
    refined = dataset.least_squares
    comparison = []
    for name, fit in (("initial", initial), ("refined", refined)):
        stats = fit.statistics()
        comparison.append(
            (name, fit.n, fit.terms, stats.r2, stats.adj_r2, stats.aic, stats.bic)
        )

    reports = {
        "ols_refinement": create_small_df(spark, comparison, _REFINEMENT_SCHEMA),
        "initial_coefficients": build_coefficient_table(dataset, initial),
        "refined_coefficients": build_coefficient_table(dataset, refined),
        "variance_inflation": build_vif_table(dataset),
    }
    _save_reports(spark, reports, folder)
    residuals = compute_training_residuals(dataset).select(
        KEY, LABEL, "fitted", "residual"
    )
    save_csv(residuals, filesystem.join(folder, "refined_residuals"))
    return reports["ols_refinement"]


def _run_predictive_study(
    dataset: Dataset, settings: ForestSettings, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Run and save the predictive study. Return the ranking and the test predictions, with one column per model."""
    spark = dataset.rows.sparkSession
    ridge_search = search_ridge(dataset)
    forest = train_forest(dataset, settings)
    linear_models = {"ols": dataset.least_squares.model, "ridge": ridge_search.model}
    scored = forest.predict(dataset.test).withColumns(
        {name: model.prediction() for name, model in linear_models.items()}
    )
    predictions = materialize(
        scored.selectExpr(KEY, LABEL, *linear_models, "prediction AS random_forest")
    )
    scores = {
        name: model.accuracy(dataset.moments.test, LABEL)
        for name, model in linear_models.items()
    }
    scores = _sort_scores(
        scores
        | {"random_forest": evaluate_predictions(predictions, "random_forest", LABEL)}
    )
    _log_scores(scores, places=3)

    alphas = {"ridge": ridge_search.best_alpha}
    ranking = create_small_df(
        spark,
        [
            (rank, name, alphas.get(name), *scores[name])
            for rank, name in enumerate(scores, 1)
        ],
        _RANKING_SCHEMA,
    )
    importances = build_importance_table(dataset, forest)
    reports = {
        "model_comparison": ranking,
        "model_comparison_rounded": ranking.withColumns(
            {name: F.bround(name, 3) for name in ("test_r2", "test_rmse")}
        ),
        "forest_importances": importances.select("feature", "importance"),
        "top_importances": importances.filter("in_top_ten").select(
            "feature", "importance"
        ),
    }
    _save_reports(spark, reports, folder)
    save_csv(predictions, filesystem.join(folder, "test_predictions"))
    return ranking, predictions


def _train_models(
    dataset: Dataset, settings: ForestSettings, folder: str, run_name: str = ""
) -> DataFrame:
    spark = dataset.rows.sparkSession
    with side_by_side(spark) as submit:
        forest_future = submit(train_forest, dataset, settings)
        forest_score_future = submit(
            lambda: evaluate_predictions(
                forest_future.result().predict(dataset.test), "prediction", LABEL
            )
        )
        ols_reports = {
            "ols_summary": build_coefficient_table(dataset, dataset.least_squares),
            "ols_fit_stats": build_statistics_table(dataset),
            "residual_tests": build_residual_test_table(dataset),
        }
    importances = build_importance_table(dataset, forest_future.result()).select(
        "feature", "importance"
    )
    _save_reports(
        spark, ols_reports | {"rf_feature_importance": importances}, folder, run_name
    )

    train_moments, test_moments = dataset.moments
    scores = {
        "ols": dataset.least_squares.model.accuracy(test_moments, LABEL),
        "ridge": fit_ridge(train_moments, dataset.columns, LABEL, RIDGE_ALPHA).accuracy(
            test_moments, LABEL
        ),
        "random_forest": forest_score_future.result(),
    }
    _log_scores(scores, places=4)
    scores_df = create_small_df(
        spark,
        [(name, train_moments.n, *score) for name, score in scores.items()],
        _SCORES_SCHEMA,
    )
    # Save this report last, as it is the completion marker for all the others.
    save_report(scores_df, filesystem.join(folder, "model_scores"), run_name)
    return scores_df


def _save_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    run_name: str = "",
) -> None:
    with side_by_side(spark) as submit:
        for name, df in reports.items():
            submit(save_report, df, filesystem.join(folder, name), run_name)


def _save_tables(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], folder: str
) -> None:
    """Build tables of any size concurrently and save each as CSV."""
    with side_by_side(spark) as submit:
        for name in tables:
            submit(
                lambda name: save_csv(tables[name](), filesystem.join(folder, name)),
                name,
            )


def _sort_scores(
    scores: Mapping[str, RegressionMetrics],
) -> dict[str, RegressionMetrics]:
    def sort_key(name: str) -> tuple[float, str]:
        return math.inf if scores[name].r2 is None else -scores[name].r2, name

    return {name: scores[name] for name in sorted(scores, key=sort_key)}


def _log_scores(scores: Mapping[str, RegressionMetrics], places: int) -> None:
    for name, score in scores.items():
        r2, rmse = (
            "undefined" if metric is None else f"{metric:.{places}f}"
            for metric in (score.r2, score.rmse)
        )
        log.info("%s: test R2 %s, test RMSE %s", name, r2, rmse)
