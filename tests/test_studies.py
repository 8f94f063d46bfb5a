"""End-to-end tests for the studies, and tests for models trained on degenerate data."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.brute_force import LABEL, Study, predict_linear, r2_and_rmse, ridge
from tests.catalogue import to_csv_text, title, write_parquet
from tests.support import (
    assert_same_rows,
    find_commit_markers,
    query,
    collect_rows,
    submit_jobs,
    stopping_before,
)
from titlemill.jobs import JOBS
from titlemill.models.forest import ForestSettings
from titlemill.plans import dataset, loads, prediction, regression, residuals, studies
from titlemill.plans.features import FEATURES
from titlemill.plans.schema import TABLES
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import load_csv
from titlemill.sources.exports import DATE_FIX_FEED

SMALL_FOREST = ForestSettings(trees=3)
DATASET_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in {m.__name__ for m in (prediction, regression, residuals)}
]


def test_interrupted_study_resumes_with_same_outputs(spark, awkward, tmp_path):
    with stopping_before("rf_feature_importance/"), pytest.raises(InterruptedError):
        studies.run_study(spark, awkward, tmp_path, SMALL_FOREST)
    manifest = collect_rows(studies.run_study(spark, awkward, tmp_path, SMALL_FOREST))
    stages = [*(spec.name for spec in TABLES), "feature_anime", "dataset"]
    assert [len(find_commit_markers(tmp_path / name)) for name in stages] == [1] * 12
    commit_markers = find_commit_markers(tmp_path)
    assert (
        collect_rows(studies.run_study(spark, awkward, tmp_path, SMALL_FOREST))
        == manifest
    )
    assert find_commit_markers(tmp_path) == commit_markers

    study = Study(awkward)
    row_counts = dict(
        query(awkward, "load_warehouse").project("table_name, stored_rows").fetchall()
    )
    split_sizes = (len(study.train), len(study.test))
    num_features = len(study.features)
    assert {name: row_count for _, name, row_count in manifest} == row_counts | {
        "feature_anime": row_counts["anime_dim"],
        "train": split_sizes[0],
        "test": split_sizes[1],
        "feature_columns": num_features,
        "ols_summary": num_features + 1,
        "rf_feature_importance": num_features,
    }
    importance_df = load_csv(
        spark, tmp_path / "rf_feature_importance", "feature string, importance double"
    )
    importances = [row.importance for row in importance_df.collect()]
    assert importances == sorted(importances, reverse=True)

    linear_predictions = {
        "ols": study.fit.predict(study.test),
        "ridge": predict_linear(ridge(study.train, study.features, 10), study.test),
    }
    scores = studies.train_and_report(spark, tmp_path, forest=SMALL_FOREST).where(
        "model <> 'random_forest'"
    )
    assert_same_rows(
        scores,
        [
            (name, *split_sizes, *r2_and_rmse(study.test[LABEL], p))
            for name, p in linear_predictions.items()
        ],
    )


def test_settings_and_warehouse_changes_invalidate_saved_outputs(spark, tmp_path):
    small_source, large_source = (
        write_parquet({"anime": [title(n) for n in range(size)]}, tmp_path / str(size))
        for size in (10, 30)
    )
    study_dir = tmp_path / "study"
    for settings in (SMALL_FOREST, ForestSettings(trees=4)):
        studies.run_study(spark, small_source, study_dir, settings)
    assert [
        len(find_commit_markers(study_dir / name))
        for name in ("dataset", "model_scores")
    ] == [1, 2]
    dataset.make_dataset(spark, study_dir, study_dir, dataset.Holdout(test_share=0.1))
    loads.load_titles(spark, large_source, study_dir)
    assert regression.ols_fit_stats(spark, study_dir).first().n == 27


def test_study_with_missing_inputs_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        studies.run_study(spark, tmp_path, tmp_path / "output")
    assert not list(tmp_path.iterdir())


def test_refine_ols_writes_reports_and_rejected_date_fixes(spark, awkward, tmp_path):
    studies.refine_ols(spark, awkward, tmp_path)
    study = Study(awkward, "export_features")
    stats_schema = (
        "std_err double, t_value double, p_value double, ci_low double, ci_high double"
    )
    reports = {
        "refined_coefficients": (
            f"place int, term string, coef double, {stats_schema}",
            study.ols_coefficients(),
        ),
        "variance_inflation": (
            "feature string, vif double, is_high boolean",
            study.variance_inflation(),
        ),
        "refined_residuals": (
            f"anime_id bigint, {LABEL} double, fitted double, residual double",
            study.ols_residuals(),
        ),
    }
    for name, (schema, expected) in reports.items():
        assert_same_rows(
            load_csv(spark, tmp_path / name, schema), expected, tolerance=1e-7
        )

    rejected_condition = (
        "anime_id IS NULL OR coalesce(start_date, '') NOT IN ('2009-04-01', '1999-1-2')"
    )
    rejected_df = load_csv(
        spark,
        tmp_path / "unusable_date_fixes",
        f"{DATE_FIX_FEED.schema}, reason string",
    )
    assert_same_rows(
        rejected_df.drop("reason"),
        query(awkward, "date_fixes").filter(rejected_condition),
    )


def test_compare_models_ranking_matches_saved_predictions(spark, awkward, tmp_path):
    ranking = sorted(
        studies.compare_models(spark, awkward, tmp_path, SMALL_FOREST).collect()
    )
    schema = f"anime_id bigint, {LABEL} double, ols double, ridge double, random_forest double"
    study = Study(awkward, "export_features")
    saved = load_csv(spark, tmp_path / "test_predictions", schema).toPandas()
    saved = saved.set_index("anime_id").loc[study.test.anime_id]
    alpha = next(study.tuned_ridge_coefficients())[-1]
    assert list(saved.ols) == pytest.approx(study.fit.predict(study.test))
    assert list(saved.ridge) == pytest.approx(
        predict_linear(
            ridge(study.train, study.features, alpha, scaled=True), study.test
        )
    )
    assert {row.model: row.alpha for row in ranking} == {
        "ols": None,
        "ridge": alpha,
        "random_forest": None,
    }
    assert [row.test_r2 for row in ranking] == sorted(
        (row.test_r2 for row in ranking), reverse=True
    )
    for row in ranking:
        assert (row.test_r2, row.test_rmse) == pytest.approx(
            r2_and_rmse(saved[LABEL], saved[row.model])
        )
    schema = "place int, model string, alpha double, test_rows bigint, test_r2 double, test_rmse double"
    rounded = [
        (*row[:4], round(row.test_r2, 3), round(row.test_rmse, 3)) for row in ranking
    ]
    assert (
        collect_rows(load_csv(spark, tmp_path / "model_comparison_rounded", schema))
        == rounded
    )
    assert_same_rows(
        residuals.ols_residuals(spark, tmp_path), study.ols_residuals(), tolerance=1e-7
    )


def test_both_studies_run_from_feature_csv_only(spark, awkward, tmp_path):
    study = Study(awkward, "export_features")
    exported = query(awkward, "export_features")
    reordered = [row[::-1] for row in (exported.columns, *exported.fetchall())]
    (tmp_path / "features.csv").write_bytes(to_csv_text(reordered).encode())
    actual = studies.study_from_export(
        spark, tmp_path / "features.csv", tmp_path, SMALL_FOREST
    )
    tuned_ridge = ridge(
        study.train,
        study.features,
        next(study.tuned_ridge_coefficients())[-1],
        scaled=True,
    )
    expected = []
    for split, rows in (("train", study.train), ("test", study.test)):
        for anime_id, label, ols_pred, ridge_pred in zip(
            rows.anime_id,
            rows[LABEL],
            study.fit.predict(rows),
            predict_linear(tuned_ridge, rows),
        ):
            expected.append(
                (
                    anime_id,
                    split,
                    label,
                    ols_pred,
                    label - ols_pred,
                    ridge_pred if split == "test" else None,
                )
            )
    assert_same_rows(actual.drop("forest_prediction"), expected, tolerance=1e-7)
    assert actual.where("(forest_prediction IS NULL) = (split = 'test')").isEmpty()
    reports = {
        "residual_density": (
            "point int, x double, density double",
            study.residual_density(),
        ),
        "residual_qq": (
            "place int, theoretical double, residual double",
            study.residual_qq(),
        ),
        "residual_histogram": (
            "bin int, low double, high double, n int",
            study.residual_histogram(),
        ),
        "residuals_vs_fitted": (
            "a int, b int, a_low double, b_low double, n int",
            study.residuals_vs_fitted(),
        ),
        "ols_actual_vs_predicted": (
            "a int, b int, n int, low double, high double",
            study.actual_vs_predicted(),
        ),
    }
    for name, (schema, rows) in reports.items():
        assert_same_rows(load_csv(spark, tmp_path / name, schema), rows, tolerance=1e-7)


def test_feature_csv_missing_required_columns_writes_nothing(spark, tmp_path):
    (tmp_path / "features.csv").write_text("anime_id,score\n1,7.5\n")
    with pytest.raises(ValueError, match="lacks the columns genre_count, members"):
        studies.study_from_export(spark, tmp_path / "features.csv", tmp_path / "output")
    assert not (tmp_path / "output").exists()


def run_on_titles(spark, source, monkeypatch, titles, jobs) -> dict[str, list[tuple]]:
    """Run jobs on a feature table built from ``(score, members)`` pairs and return each job's rows."""
    rows = [
        (n, "t", Decimal(score), members, "TV", 1, date(2000, 1, 1), 1, *[0] * 6)
        for n, (score, members) in enumerate(titles)
    ]
    monkeypatch.setattr(
        dataset,
        "title_features",
        lambda session, _: create_small_df(session, rows, FEATURES.schema),
    )
    return {
        job: future.result().rows
        for job, future in submit_jobs(spark, source, jobs).items()
    }


@pytest.mark.parametrize(
    "titles",
    [[], [(7, 5)], [(7, 5), (8, 6), (9, 9)], [(7, 5)] * 15],
    ids=["none", "one", "three", "alike"],
)
def test_degenerate_data_returns_nulls_without_errors(
    spark, empty, monkeypatch, titles
):
    outputs = run_on_titles(spark, empty, monkeypatch, titles, DATASET_JOBS)
    assert all(
        math.isfinite(value)
        for rows in outputs.values()
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert outputs["ols_fit_stats"][0][5:10] == (None,) * 5
    assert outputs["residual_tests"][0][1:] == (None,) * 7
    assert outputs["influential_titles"] == outputs["residual_density"] == []
    if len(titles) == 1:
        assert outputs["forest_predictions"] == [(0, math.log(6), None)]
        assert (
            outputs["actual_vs_predicted"]
            == outputs["error_by_segment"]
            == outputs["ridge_grid_search"]
            == []
        )
    if len(titles) == 15:
        assert {row[2] for row in outputs["forest_predictions"]} == {
            outputs["forest_predictions"][0][1]
        }
        assert {row[1] for row in outputs["forest_importance"]} == {0}
        assert {row[0] for row in outputs["ridge_grid_search"] if row[-1]} == {
            Decimal("0.1")
        }


def test_forest_fits_step_function_while_ols_stays_linear(spark, empty, monkeypatch):
    titles = [(score / 4, 10**6 if score > 28 else 0) for score in range(24, 36)] * 10
    outputs = run_on_titles(
        spark,
        empty,
        monkeypatch,
        titles,
        ["forest_score_response", "forest_actual_vs_predicted"],
    )
    _, test_rows, ols_means, forest_means = zip(
        *sorted(outputs["forest_score_response"])
    )
    assert forest_means == pytest.approx([0] * 3 + [math.log1p(10**6)] * 3, abs=0.2)
    assert np.diff(ols_means, 2) == pytest.approx(0, abs=1e-9)
    assert {row[:2] for row in outputs["forest_actual_vs_predicted"]} == {
        (1, 1),
        (30, 30),
    }
    assert (
        sum(row[2] for row in outputs["forest_actual_vs_predicted"])
        == test_rows[0]
        == 24
    )


def test_studies_run_on_empty_catalogue(spark, empty):
    jobs = [
        "train_and_report",
        "compare_models",
        "refine_ols",
        "stream_predictions",
        "bootstrap_trend_band",
    ]
    outputs = {
        job: future.result().rows
        for job, future in submit_jobs(spark, empty, jobs).items()
    }
    assert [len(outputs[job]) for job in jobs] == [3, 3, 2, 0, 0]
    assert {row[-2:] for rows in outputs.values() for row in rows} == {(None, None)}
