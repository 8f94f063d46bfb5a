"""Compare the random forest jobs with a reference forest of fully grown trees on the sample titles."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.brute_force import LABEL, Study, fit_reference_forest, r2_and_rmse
from tests.support import assert_same_rows, final_plan, collect_rows, submit_jobs
from titlemill.models import forest
from titlemill.models.forest import RandomForest, ForestSettings
from titlemill.plans import prediction, studies
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import load_csv


@pytest.fixture(scope="module", params=["given label", "low noise"])
def sample(request, sample_data, tmp_path_factory) -> tuple[Study, str]:
    """Return the reference study of the sample titles and the path to their feature CSV."""
    study = Study(str(sample_data / "sf0.01"))
    pdf = study.rows.assign(
        start_date=[f"{int(year)}-01-01" for year in study.rows.year]
    )
    if request.param == "low noise":
        log_members = (
            study.fit.predict(pdf)
            + 5
            + np.random.default_rng(0).normal(0, 0.2, len(pdf))
        )
        pdf["members"] = np.expm1(log_members).astype(int)
    pdf[LABEL] = np.log1p(pdf.members)
    study.test, study.train = pdf[: len(study.test)], pdf[len(study.test) :]
    path = tmp_path_factory.mktemp("features") / "features.csv"
    pdf.to_csv(
        path,
        index=False,
        columns=[name for name in pdf if not name.startswith("type_")],
    )
    return study, str(path)


def evaluate_reference_forest(study: Study, min_leaf: int, scores=()):
    """Return the reference forest's test RMSE, importances by feature name, and mean prediction at each of ``scores``."""
    eval_sets = [study.test, *(study.test.assign(score=score) for score in scores)]
    x_train, *x_eval = (
        pdf[study.features].to_numpy(float) for pdf in (study.train, *eval_sets)
    )
    predicted, importances = fit_reference_forest(
        x_train, study.train[LABEL].to_numpy(), np.vstack(x_eval), 60, min_leaf
    )
    test_preds, *preds_per_score = np.split(predicted, len(x_eval))
    means = [preds.mean() for preds in preds_per_score]
    return (
        r2_and_rmse(study.test[LABEL], test_preds)[1],
        dict(zip(study.features, importances)),
        means,
    )


def test_standard_forest_matches_reference(spark, sample):
    study, source = sample
    jobs = [
        "forest_predictions",
        "forest_importance",
        "forest_score_response",
        "train_and_report",
    ]
    results = {
        job: future.result().rows
        for job, future in submit_jobs(spark, source, jobs).items()
    }
    reference_rmse, importances, response = evaluate_reference_forest(
        study, 1, prediction.RESPONSE_SCORES
    )

    _, actual, predicted = np.array(results["forest_predictions"]).T
    assert r2_and_rmse(actual, predicted)[1] <= 1.05 * reference_rmse
    assert (
        study.train[LABEL].min() <= predicted.min()
        and predicted.max() <= study.train[LABEL].max()
    )
    metrics_by_model = {row[0]: row[-2:] for row in results["train_and_report"]}
    assert metrics_by_model["random_forest"] == pytest.approx(
        r2_and_rmse(actual, predicted)
    )
    assert [
        row[-1] for row in sorted(results["forest_score_response"])
    ] == pytest.approx(response, abs=0.2)

    ranked = sorted(results["forest_importance"], key=lambda row: (-row[1], row[0]))
    assert {row[0]: row[1] for row in ranked} == pytest.approx(importances, abs=0.02)
    assert sum(row[1] for row in ranked) == pytest.approx(1)
    assert [row[2:] for row in ranked] == [
        (rank, rank <= 10) for rank in range(1, len(ranked) + 1)
    ]


def test_large_forest_matches_reference(spark, sample, tmp_path):
    study, source = sample
    ranking_df = studies.compare_models(spark, source, tmp_path)
    reference_rmse, importances, _ = evaluate_reference_forest(study, 2)
    assert (
        ranking_df.filter("model = 'random_forest'").first().test_rmse
        <= 1.05 * reference_rmse
    )
    top_features = collect_rows(
        load_csv(
            spark, tmp_path / "top_importances", "feature string, importance double"
        )
    )
    assert dict(top_features) == pytest.approx(
        {name: importances[name] for name, _ in top_features}, abs=0.02
    )
    assert [value for _, value in top_features] == pytest.approx(
        sorted(importances.values())[::-1][:10], abs=0.02
    )


@pytest.fixture(scope="module")
def points(spark):
    """Return regression data with a smooth label, where a third of the rows share one feature vector."""
    rng = np.random.default_rng(0)
    x = rng.uniform(-2, 2, (7000, 3)).round(2)
    x[::3] = 0.5
    y = 2 * x[:, 0] + x[:, 1] ** 2 + rng.normal(0, 0.2, len(x))
    return create_small_df(
        spark,
        zip(range(len(x)), *x.T, y),
        "id int, a double, b double, c double, y double",
    )


def test_splitting_trees_across_tasks_preserves_accuracy(points, monkeypatch):
    def fit_and_evaluate():
        model = RandomForest(
            points.filter("id >= 1500"), "id", "abc", "y", ForestSettings(trees=48)
        )
        actual, predicted = np.array(
            collect_rows(
                model.predict(points.filter("id < 1500")).select("y", "prediction")
            )
        ).T
        assert len(actual) == 1500
        return r2_and_rmse(actual, predicted)[1], model.importances()

    rmse, importances = fit_and_evaluate()
    monkeypatch.setattr(forest, "CELL_VALUES", 3 * 1000)
    assert fit_and_evaluate() == (
        pytest.approx(rmse, rel=0.05),
        pytest.approx(importances, abs=0.03),
    )


def test_rare_categories_in_skewed_data_are_predicted_from_all_neighbours(
    spark, monkeypatch
):
    """No rare category is frequent enough for a top-level split, and together they exceed the cell size limit."""
    categories = [0] * 1000 + [*range(1, 13)] * 20
    features = [f"is_{category}" for category in range(1, 13)]
    rows = [
        (i, category, float(category or i % 2 - 0.5))
        for i, category in enumerate(categories)
    ]
    df = create_small_df(spark, rows, "id int, kind int, y double")
    df = df.selectExpr(
        "*",
        *(
            f"int(kind = {category}) AS {name}"
            for category, name in enumerate(features, 1)
        ),
    )
    importances = RandomForest(
        df, "id", features, "y", ForestSettings(trees=48)
    ).importances()

    monkeypatch.setattr(forest, "CELL_VALUES", 12 * 210)
    model = RandomForest(df, "id", features, "y", ForestSettings(trees=48))
    predicted = collect_rows(
        model.predict(df.filter("id BETWEEN 999 AND 1011")).select("kind", "prediction")
    )
    assert dict(predicted) == pytest.approx(
        {category: category for category in range(13)}, abs=0.01
    )
    assert model.importances() == pytest.approx(importances, abs=0.02)
    assert (
        model._in_cells(model._points)
        .groupBy("grove", "leaf")
        .count()
        .filter("count > 210")
        .isEmpty()
    )


def test_predictions_depend_on_seed_but_not_on_partitioning(points):
    def fit_and_predict(num_partitions, settings):
        df = points.filter("id < 600").repartition(num_partitions)
        return RandomForest(df.filter("id >= 100"), "id", "abc", "y", settings).predict(
            df.filter("id < 100")
        )

    settings = ForestSettings(trees=10)
    baseline_df = fit_and_predict(1, settings)
    assert_same_rows(baseline_df, fit_and_predict(5, settings), tolerance=0)
    assert baseline_df.filter("id % 3 = 0").select("prediction").distinct().count() == 1
    assert set(collect_rows(baseline_df)) != set(
        collect_rows(fit_and_predict(1, replace(settings, seed=1)))
    )


@pytest.fixture
def spread_out(points, monkeypatch):
    """Return a forest on unskewed data, with several cells (training partitions) per grove (tree group)."""
    monkeypatch.setattr(forest, "CELL_VALUES", 3 * 1000)
    return RandomForest(
        points.filter("id % 3 > 0 AND id < 2400"),
        "id",
        "abc",
        "y",
        ForestSettings(trees=2),
    )


def test_unskewed_data_skips_row_merging_and_counts_leaf_sizes_once(spread_out):
    with (
        mock.patch.object(
            forest, "_exact_sum", wraps=forest._exact_sum
        ) as exact_sum_spy,
        mock.patch.object(
            spread_out, "_in_leaves", wraps=spread_out._in_leaves
        ) as in_leaves_spy,
    ):
        assert sum(spread_out.importances().values()) == pytest.approx(1)
    assert (exact_sum_spy.call_count, in_leaves_spy.call_count) == (0, 2)


def test_schedules_one_task_per_cell_largest_first(spread_out, points):
    cell_sizes = {
        (cell.grove, cell.leaf): cell.size for cell in spread_out._leaves.collect()
    }
    assert len(cell_sizes) > 2
    assert [cell_sizes[cell] for cell in spread_out._cells] == sorted(
        cell_sizes.values(), reverse=True
    )
    assert spread_out.predict(points).filter("prediction IS NOT NULL").count() == 7000
    assert len(spread_out._grown.inputFiles()) == len(cell_sizes)


def test_training_plan_groups_cells_without_sorting(spread_out):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        trained_df = spread_out._grow()
    assert sorted(row.tree for row in trained_df.collect()) == sorted(
        grove for grove, _ in spread_out._cells
    )
    assert "Sort" not in final_plan(write_spy.call_args.args[0]._df)


def test_averages_tree_group_totals_without_collect_list(spread_out, points):
    predictions_df = spread_out.predict(points.filter("id < 50"))
    totals_df = (
        spread_out._grown.filter("row_no IS NOT NULL").groupBy("row_no").sum("total")
    )
    assert_same_rows(
        predictions_df.select("prediction"),
        [(total / 2,) for _, total in totals_df.collect()],
        tolerance=0,
    )
    assert not any(
        node in final_plan(predictions_df)
        for node in ("ObjectHashAggregate", "SortAggregate")
    )
