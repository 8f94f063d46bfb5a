"""Residual diagnostics for the OLS model of log audience: on the training set, on the test set, and by studio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.binning import EqualWidthBins
from titlemill.models.diagnostics import (
    run_residual_tests,
    normal_qq_points,
    add_influence_measures,
)
from titlemill.operators.charts import (
    count_grid_cells,
    histogram,
    kernel_density,
    get_value_ranges,
)
from titlemill.operators.joins import lookup_join
from titlemill.plans.catalog import open_catalog
from titlemill.plans.dataset import KEY, LABEL, Dataset, open_dataset
from titlemill.plans.schema import IS_STUDIO
from titlemill.runtime.scratch import resolve_output_folder
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import save_report

RESIDUAL_BINS = 40
PREDICTED_VS_ACTUAL_BINS = 30


def ols_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Return the fitted value and residual for each title in the training set."""
    return compute_training_residuals(open_dataset(spark, source)).select(
        KEY, LABEL, "fitted", "residual"
    )


def residual_tests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test the training residuals for normality and serial correlation."""
    report_df = build_residual_test_table(open_dataset(spark, source))
    save_report(report_df, resolve_output_folder(spark, output, "residual_tests"))
    return report_df


def residuals_vs_fitted(
    spark: SparkSession, source: str, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Return a 2D histogram of training residuals vs. fitted values, to show non-linearity and heteroscedasticity."""
    return build_residual_grid(
        compute_training_residuals(open_dataset(spark, source)), bins
    )


def residual_qq(spark: SparkSession, source: str) -> DataFrame:
    """Return Q-Q plot points pairing each sorted training residual with its theoretical normal quantile."""
    dataset = open_dataset(spark, source)
    return normal_qq_points(
        compute_training_residuals(dataset), KEY, dataset.least_squares.n
    )


def residual_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of the training residuals with automatically sized bins."""
    return histogram(
        compute_training_residuals(open_dataset(spark, source)), "residual", "titles"
    )


def residual_density(spark: SparkSession, source: str) -> DataFrame:
    """Return a kernel density estimate of the training residuals."""
    return kernel_density(
        compute_training_residuals(open_dataset(spark, source)), "residual"
    )


def influential_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return the influential training titles, defined as those whose Cook's distance exceeds 4/n."""
    dataset = open_dataset(spark, source)
    fit = dataset.least_squares
    influential_df = add_influence_measures(dataset.train, fit).filter(
        f"cooks_distance * {fit.n} > 4"
    )
    return influential_df.select(KEY, "leverage", "residual", "cooks_distance")


def actual_vs_predicted(
    spark: SparkSession, source: str, bins: int = PREDICTED_VS_ACTUAL_BINS
) -> DataFrame:
    """Return a 2D histogram of actual vs. predicted log audience for the test set, with a shared axis range."""
    dataset = open_dataset(spark, source)
    return build_predicted_vs_actual_grid(
        _add_prediction_errors(dataset, dataset.test), bins
    )


def error_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Report test set error metrics by type, by decade, and overall."""
    dataset = open_dataset(spark, source)
    errors_df = _add_prediction_errors(dataset, dataset.test).selectExpr(
        LABEL,
        "error",
        "type",
        "string(floor(year / 10) * 10) AS decade",
        "'all' AS all",
    )
    segments_df = errors_df.unpivot(
        [LABEL, "error"], ["type", "decade", "all"], "dimension", "segment"
    )
    r2_expr = f"IF(min({LABEL}) < max({LABEL}), 1 - try_divide(avg(error * error), var_pop({LABEL})), NULL)"
    return segments_df.groupBy("dimension", "segment").agg(
        F.count("*").alias("titles"),
        F.avg("error").alias("mean_error"),
        F.expr("sqrt(avg(error * error))").alias("rmse"),
        F.expr(r2_expr).alias("r2"),
    )


def studios_beating_model(
    spark: SparkSession, source: str, min_titles: int = 10
) -> DataFrame:
    """Report the mean residual per studio. Positive values indicate a larger audience than predicted."""
    dataset = open_dataset(spark, source)
    catalog = open_catalog(spark, source, check_titles=False)
    credits_df = lookup_join(
        catalog.credits.filter(IS_STUDIO),
        _add_prediction_errors(dataset, dataset.rows),
        KEY,
    )
    studios_df = credits_df.groupBy("company_id").agg(
        F.count("*").alias("titles"),
        F.avg("error").alias("avg_residual"),
        F.expr("stddev_samp(error) / sqrt(count(*)) AS std_err"),
    )
    return catalog.companies.select("company_id", "name").join(
        studios_df.filter(f"titles >= {min_titles}"), "company_id"
    )


def compute_training_residuals(dataset: Dataset) -> DataFrame:
    fit = dataset.least_squares
    return dataset.train.withColumns(
        {"fitted": fit.model.prediction(), "residual": fit.residual()}
    )


def build_residual_test_table(dataset: Dataset) -> DataFrame:
    return create_small_df(
        dataset.rows.sparkSession,
        [run_residual_tests(compute_training_residuals(dataset), KEY)],
        "n bigint, skew double, kurtosis double, jarque_bera double, jarque_bera_p double, omnibus double, "
        "omnibus_p double, durbin_watson double",
    )


def build_residual_grid(rows: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    axes = {
        name: EqualWidthBins(*bounds, bins)
        for name, bounds in get_value_ranges(rows, "fitted", "residual").items()
    }
    lower_edges = [
        axis.edge(f"{name}_bin - 1").alias(f"{name}_low") for name, axis in axes.items()
    ]
    return count_grid_cells(rows, axes, "titles").select(
        "fitted_bin", "residual_bin", *lower_edges, "titles"
    )


def build_predicted_vs_actual_grid(
    predictions_df: DataFrame, bins: int = PREDICTED_VS_ACTUAL_BINS
) -> DataFrame:
    """Build a 2D histogram of label vs. ``prediction``, with bins spanning their combined range."""
    pairs_df = predictions_df.filter("prediction IS NOT NULL").selectExpr(
        f"{LABEL} AS actual", "prediction AS predicted"
    )
    min_values, max_values = zip(
        *get_value_ranges(pairs_df, "actual", "predicted").values()
    )
    axis = EqualWidthBins(min(min_values), max(max_values), bins)
    grid_df = count_grid_cells(pairs_df, {"actual": axis, "predicted": axis}, "titles")
    return grid_df.withColumns(
        {"axis_min": F.lit(axis.low), "axis_max": F.lit(axis.high)}
    )


def _add_prediction_errors(dataset: Dataset, rows: DataFrame) -> DataFrame:
    """Add OLS ``prediction`` and ``error`` columns to ``rows``. The result is empty if no model could be fitted."""
    predictions_df = rows.withColumn(
        "prediction", dataset.least_squares.model.prediction()
    )
    return predictions_df.filter("prediction IS NOT NULL").selectExpr(
        "*", f"{LABEL} - prediction AS error"
    )
