"""Compare the linear model jobs with a matrix algebra reference implementation on the same data."""

import math

import pytest

from tests.brute_force import BASE, Study
from tests.catalogue import title, write_parquet
from tests.support import assert_same_rows, selected_jobs, submit_jobs
from titlemill.jobs import JOBS
from titlemill.models.encoding import numeric_features
from titlemill.models.saving import load_scaling_params
from titlemill.plans.dataset import Dataset, Holdout
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import load_csv

MODEL_JOBS = [name for name in JOBS if hasattr(Study, name)]


@pytest.fixture(scope="module")
def results(request, spark, populated):
    return submit_jobs(spark, populated, selected_jobs(request))


@pytest.fixture(scope="module")
def study(populated):
    return Study(populated)


@pytest.fixture(scope="module")
def saved_sets(spark, populated, tmp_path_factory):
    """Return a directory where the train and test sets were saved twice, the second time with the default holdout."""
    output_dir = tmp_path_factory.mktemp("sets")
    even_split_df = JOBS["make_dataset"](
        spark, populated, output_dir, Holdout(test_share=0.5, seed=1)
    )
    assert even_split_df.filter("split = 'test'").count() == math.ceil(
        even_split_df.count() / 2
    )
    JOBS["make_dataset"](spark, populated, output_dir)
    return output_dir


def test_saved_dataset_reproduces_results_without_source_exports(
    spark, saved_sets, study
):
    jobs = [
        "variance_inflation",
        "backward_elimination",
        "ridge_grid_search",
        "residual_tests",
        "error_by_segment",
    ]
    for name, future in submit_jobs(spark, saved_sets, jobs).items():
        assert_same_rows(future.result().rows, getattr(study, name)(), tolerance=1e-7)


@pytest.mark.parametrize(
    "report", ["ols_coefficients", "ols_fit_stats", "residual_tests"]
)
def test_saved_reports_match_returned_dataframes(spark, saved_sets, tmp_path, report):
    report_df = JOBS[report](spark, saved_sets, tmp_path)
    assert (
        load_csv(spark, tmp_path / report, report_df.schema).collect()
        == report_df.collect()
    )


def test_grid_search_saves_refit_coefficients(spark, saved_sets, study, tmp_path):
    JOBS["ridge_grid_search"](spark, saved_sets, tmp_path)
    refit_df = load_csv(
        spark,
        tmp_path / "tuned_ridge_coefficients",
        "place int, term string, coef double",
    )
    assert_same_rows(
        refit_df, [row[:3] for row in study.tuned_ridge_coefficients()], tolerance=1e-7
    )


def test_high_cardinality_type_column_gets_one_term_per_level(spark, tmp_path):
    titles = [title(n, type=f"kind {n // 3:04}", members=n // 3) for n in range(4500)]
    dataset_df = JOBS["make_dataset"](
        spark, write_parquet({"anime": titles}, tmp_path / "exports"), tmp_path
    )
    assert dataset_df.select("type_feature").distinct().count() == 1500
    coefs = {
        row.term: row.coef
        for row in JOBS["ols_coefficients"](spark, tmp_path).collect()
    }
    type_coefs = {
        int(term[-4:]): coef
        for term, coef in coefs.items()
        if term.startswith("type_") and coef is not None
    }
    assert len(coefs) == 1 + len(BASE) + 1499 and len(type_coefs) > 1450
    assert type_coefs == pytest.approx(
        {level: math.log1p(level) for level in type_coefs}
    )


def test_saved_scaling_params_come_from_training_set(
    spark, saved_sets, study, tmp_path
):
    JOBS["standardize_features"](spark, saved_sets, tmp_path)
    expected = [
        (name, study.train[name].mean(), study.train[name].std(ddof=0)) for name in BASE
    ]
    assert_same_rows(load_scaling_params(spark, tmp_path / "scales"), expected)


def test_load_fills_invalid_features_with_zero_but_not_labels(spark, tmp_path):
    rows = [("train", "7.5", 1.0), ("train", "high", math.nan), ("test", None, None)]
    df = create_small_df(spark, rows, "split string, score string, log_members double")
    Dataset(df, numeric_features(["score"])).save(tmp_path)
    assert_same_rows(
        Dataset.load(spark, tmp_path).rows,
        [("train", 7.5, 1.0), ("train", 0.0, None), ("test", 0.0, None)],
    )
