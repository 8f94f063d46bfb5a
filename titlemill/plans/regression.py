"""Linear regression models of audience and score, with feature selection diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.models.encoding import get_feature_columns
from titlemill.models.linear import INTERCEPT, LeastSquares, LinearModel, fit_ridge
from titlemill.models.selection import (
    HIGH_VIF_THRESHOLD,
    RidgeSearch,
    run_backward_elimination,
    compute_vifs,
    compute_intercept_vif,
    prune_collinear,
)
from titlemill.models.shuffle import ShuffledOrder
from titlemill.models.trend import fit_grouped_ols
from titlemill.operators.rollup import count_members
from titlemill.plans.catalog import open_catalog
from titlemill.plans.dataset import (
    BASE_FEATURES,
    EXTRA_CANDIDATE_FEATURES,
    IS_USABLE,
    KEY,
    LABEL,
    Dataset,
    open_dataset,
)
from titlemill.plans.features import company_relation
from titlemill.plans.measures import LOG_MEMBERS
from titlemill.runtime.scratch import resolve_output_folder
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import save_report

RIDGE_ALPHA = 10.0
RIDGE_ALPHAS = (0.1, 1.0, 10.0, 50.0, 100.0)

# Hinge, interaction and quadratic terms for effects that a purely linear model would miss.
NON_LINEAR_TERMS = {
    "high_score": "greatest(score - 7.5D, 0)",
    "score_by_producers": "score * producer_count",
    "year_curve": "pow(year - 2010, 2)",
}


def ols_coefficients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit OLS on log audience and report each coefficient with its standard error, t-test and confidence interval."""
    dataset = open_dataset(spark, source)
    report_df = build_coefficient_table(dataset, dataset.least_squares)
    save_report(report_df, resolve_output_folder(spark, output, "ols_coefficients"))
    return report_df


def ols_fit_stats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report goodness-of-fit statistics for the OLS model of log audience."""
    report_df = build_statistics_table(open_dataset(spark, source))
    save_report(report_df, resolve_output_folder(spark, output, "ols_fit_stats"))
    return report_df


def variance_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Compute VIFs for all features, including every type indicator, over the combined training and test sets."""
    return build_vif_table(open_dataset(spark, source))


def ridge_coefficients(
    spark: SparkSession, source: str, alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """Fit the ridge model of log audience on the unscaled features."""
    dataset = open_dataset(spark, source)
    return _build_weight_table(
        dataset, fit_ridge(dataset.moments.train, dataset.columns, LABEL, alpha)
    )


def ridge_grid_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune the ridge penalty by cross-validation on standardized features and save the refitted coefficients."""
    dataset = open_dataset(spark, source)
    search = search_ridge(dataset)
    save_report(
        _build_weight_table(dataset, search.model),
        resolve_output_folder(spark, output, "tuned_ridge_coefficients"),
    )
    cv_results = [
        (
            Decimal(f"{alpha:.1f}"),
            fold,
            score.rows,
            score.r2,
            search.mean_r2(alpha),
            alpha == search.best_alpha,
        )
        for alpha, fold_scores in search.scores.items()
        for fold, score in enumerate(fold_scores, start=1)
    ]
    schema = "alpha decimal(4,1), fold int, fold_rows bigint, r2 double, mean_r2 double, is_best boolean"
    return create_small_df(spark, cv_results, schema)


def tuned_ridge_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the unscaled and standardized coefficients of the cross-validated ridge model."""
    dataset = open_dataset(spark, source)
    search = search_ridge(dataset)
    scales = dict(
        zip(dataset.columns, dataset.moments.train.select(dataset.columns).scale)
    )
    terms = [(INTERCEPT, search.model.intercept, None)]
    terms += [
        (dataset.name_of(name), weight, weight * scales[name])
        for name, weight in search.model.weights.items()
    ]
    rows = [(position, *term, search.best_alpha) for position, term in enumerate(terms)]
    return create_small_df(
        spark,
        rows,
        "place int, term string, coef double, standardized_coef double, alpha double",
    )


def score_model(spark: SparkSession, source: str) -> DataFrame:
    """Regress score, instead of audience, on the production, genre, cast, year and type features."""
    dataset = open_dataset(spark, source)
    fit = LeastSquares(
        dataset.moments.train,
        [name for name in dataset.columns if name != "score"],
        "score",
    )
    test_metrics = fit.model.accuracy(dataset.moments.test, "score")
    rows = [
        (
            dataset.name_of(term),
            stats.coef,
            stats.std_err,
            test_metrics.r2,
            test_metrics.rmse,
        )
        for term, stats in fit.coefficients().items()
    ]
    return create_small_df(
        spark,
        rows,
        "term string, coef double, std_err double, test_r2 double, test_rmse double",
    )


def ols_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Test whether a score hinge, a score-producer interaction and a quadratic year term improve the fit."""
    base_dataset = open_dataset(spark, source)
    non_linear_cols = {name: F.expr(term) for name, term in NON_LINEAR_TERMS.items()}
    dataset = replace(base_dataset, rows=base_dataset.rows.withColumns(non_linear_cols))
    base_fit = dataset.least_squares
    extended_fit = LeastSquares(
        dataset.moments.train, [*dataset.columns, *non_linear_cols], LABEL
    )

    rows = []
    for name, fit in (("base", base_fit), ("extended", extended_fit)):
        test_metrics = fit.model.accuracy(dataset.moments.test, LABEL)
        rows.append(
            (
                name,
                fit.terms,
                fit.r2,
                test_metrics.r2,
                test_metrics.rmse,
                fit.f_against(base_fit),
            )
        )
    schema = "model string, terms int, train_r2 double, test_r2 double, test_rmse double, f_value double"
    return create_small_df(spark, rows, schema)


def ols_by_type_and_year(
    spark: SparkSession, source: str, min_titles: int = 10
) -> DataFrame:
    """Regress log audience on score and producer count per type and year, to show how the coefficients vary."""
    catalog = open_catalog(spark, source, check_titles=False)
    usable_df = catalog.titles.filter(IS_USABLE).selectExpr(
        KEY, "type", "year(start_date) AS year", "score", "members"
    )
    features_df = count_members(usable_df, KEY, [company_relation(catalog.credits)])
    fits_df = fit_grouped_ols(
        features_df,
        ["type", "year"],
        "score",
        "producer_count",
        LOG_MEMBERS,
        min_titles,
    )
    return fits_df.withColumnsRenamed(
        {"n": "titles", "first_coef": "score_coef", "second_coef": "producer_coef"}
    )


def backtest_by_year(
    spark: SparkSession, source: str, min_train_rows: int = 100
) -> DataFrame:
    """Run an expanding-window backtest, predicting each year's titles with OLS fitted only on prior years.

    ``baseline_rmse`` is the RMSE of predicting the training mean. Per-year moments are computed in a single
    pass, and each model is fitted from their cumulative sum.
    """
    dataset = open_dataset(spark, source)
    moments_by_year = dataset.moments_by(F.expr("int(year)"))
    train_moments, rows = moments_by_year[None], []
    for year in moments_by_year.groups:
        test_moments = moments_by_year[year]
        metrics = [None] * 5
        if train_moments.n >= max(min_train_rows, 1):
            fit, baseline = (
                LeastSquares(train_moments, columns, LABEL)
                for columns in (dataset.columns, [])
            )
            _, r2, rmse = fit.model.accuracy(test_moments, LABEL)
            metrics = [
                fit.terms,
                fit.model.mean_error(test_moments, LABEL),
                rmse,
                r2,
                baseline.model.accuracy(test_moments, LABEL).rmse,
            ]
        rows.append((year, train_moments.n, test_moments.n, *metrics))
        train_moments += test_moments
    metrics_schema = (
        "mean_error double, test_rmse double, test_r2 double, baseline_rmse double"
    )
    return create_small_df(
        spark,
        rows,
        f"year int, train_rows bigint, test_rows bigint, terms int, {metrics_schema}",
    )


def backward_elimination(spark: SparkSession, source: str) -> DataFrame:
    """Start from every candidate feature, and drop the least significant until all are significant."""
    dataset = open_dataset(spark, source, also=EXTRA_CANDIDATE_FEATURES)
    candidates = list(
        dict.fromkeys(
            [
                *dataset.columns,
                *get_feature_columns(dataset.all_features),
                *EXTRA_CANDIDATE_FEATURES,
            ]
        )
    )
    results = run_backward_elimination(dataset.moments.train, candidates, LABEL)
    rows = [
        (dataset.name_of(name), step, last_stats.coef, last_stats.p_value)
        for name, (step, last_stats) in results.items()
    ]
    return create_small_df(
        spark, rows, "feature string, dropped_in_round int, coef double, p_value double"
    )


def prune_collinear_features(spark: SparkSession, source: str) -> DataFrame:
    """Drop collinear numeric features one at a time until all variance inflation factors are below the threshold."""
    extra_features = ("company_count", "japanese_va_count")
    results = prune_collinear(
        open_dataset(spark, source, also=extra_features).moments.both,
        [*BASE_FEATURES, *extra_features],
    )
    rows = [(name, step, vif) for name, (step, vif) in results.items()]
    return create_small_df(
        spark, rows, "feature string, dropped_in_round int, vif double"
    )


def search_ridge(
    dataset: Dataset, alphas: Sequence[float] = RIDGE_ALPHAS, num_folds: int = 5
) -> RidgeSearch:
    """Cross-validate the ridge penalties on consecutive folds of the training set in a single pass."""
    fold_col = ShuffledOrder(dataset.train, KEY).fold_number(num_folds)
    moments_by_fold = replace(dataset, rows=dataset.train).moments_by(fold_col)
    return RidgeSearch(
        [moments_by_fold[fold] for fold in range(1, num_folds + 1)],
        dataset.columns,
        LABEL,
        alphas,
    )


def build_coefficient_table(dataset: Dataset, fit: LeastSquares) -> DataFrame:
    coefficients = fit.coefficients().items()
    return create_small_df(
        dataset.rows.sparkSession,
        [
            (position, dataset.name_of(term), *stats)
            for position, (term, stats) in enumerate(coefficients)
        ],
        "place int, term string, coef double, std_err double, t_value double, p_value double, "
        "ci_low double, ci_high double",
    )


def build_statistics_table(dataset: Dataset) -> DataFrame:
    return create_small_df(
        dataset.rows.sparkSession,
        [dataset.least_squares.statistics()],
        "n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_value double, f_p_value double, "
        "log_likelihood double, aic double, bic double, condition_number double",
    )


def build_vif_table(dataset: Dataset) -> DataFrame:
    columns = get_feature_columns(dataset.all_features)
    rows = [(INTERCEPT, compute_intercept_vif(dataset.moments.both, columns), False)]
    for name, vif in compute_vifs(dataset.moments.both, columns).items():
        rows.append(
            (dataset.name_of(name), vif, vif is None or vif >= HIGH_VIF_THRESHOLD)
        )
    return create_small_df(
        dataset.rows.sparkSession, rows, "feature string, vif double, is_high boolean"
    )


def _build_weight_table(dataset: Dataset, model: LinearModel) -> DataFrame:
    terms = [
        (INTERCEPT, model.intercept),
        *((f.name, model.weights.get(f.column)) for f in dataset.features),
    ]
    rows = [(position, *term) for position, term in enumerate(terms)]
    return create_small_df(
        dataset.rows.sparkSession, rows, "place int, term string, coef double"
    )
