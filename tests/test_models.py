"""Tests for data splits, moments and model fitting on inputs with known results."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from titlemill.models import encoding, selection
from titlemill.models.linear import (
    LeastSquares,
    LinearModel,
    fit_ridge,
    evaluate_predictions,
)
from titlemill.models.moments import (
    CategoricalMoments,
    compute_moments,
    pairwise_correlations,
)
from titlemill.models.shuffle import SHUFFLE_HASH, ShuffledOrder, shuffle_hash
from titlemill.models.trend import fit_grouped_ols
from titlemill.runtime.session import create_small_df


@pytest.fixture(scope="module")
def five_points(spark):
    points_df = create_small_df(
        spark, zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]), "x int, y int"
    )
    df = points_df.selectExpr(
        "*",
        "0.1D AS flat",
        "0 AS zero",
        "x * 0.3D AS scaled",
        "7 - x * 0.3D AS shifted",
    )
    return compute_moments(df, df.columns)


def test_least_squares_matches_textbook_example(five_points):
    fit = LeastSquares(five_points, ["flat", "x", "shifted"], "y")
    coefs = fit.coefficients()
    fit_stats = fit.statistics()
    assert coefs["x"][:4] == pytest.approx(
        (0.6, 0.282843, 2.121320, 0.124027), abs=1e-6
    )
    assert coefs["const"].coef == pytest.approx(2.2)
    assert coefs["flat"] == coefs["shifted"] == (None,) * 6
    assert fit_stats[:7] == pytest.approx(
        (5, 1, 3, 0.6, 0.466667, 4.5, 0.124027), abs=1e-6
    )
    assert fit.model.accuracy(five_points, "y") == pytest.approx(
        (5, 0.6, 0.692820), abs=1e-6
    )


def test_perfect_fit_has_undefined_test_statistics_and_likelihood(five_points):
    fit = LeastSquares(five_points, ["x"], "shifted")
    assert fit.coefficients()["x"] == pytest.approx((-0.3, 0, None, None, -0.3, -0.3))
    assert fit.statistics()[3:10] == (1, 1, None, None, None, None, None)


@pytest.mark.parametrize(
    ("scaled", "slope", "intercept"), [(False, 0.3, 3.1), (True, 0.2, 3.4)]
)
def test_ridge_shrinks_slopes_but_not_the_intercept(
    five_points, scaled, slope, intercept
):
    model = fit_ridge(five_points, ["x", "flat"], "y", alpha=10, scaled=scaled)
    assert (model.intercept, model.weights) == (
        pytest.approx(intercept),
        {"x": pytest.approx(slope), "flat": 0},
    )


def test_r2_of_constant_label_is_one_or_zero(five_points):
    assert LinearModel(0.1).accuracy(five_points, "flat") == (5, 1, 0)
    assert LinearModel(1.1).accuracy(five_points, "flat") == (5, 0, pytest.approx(1))


def test_metrics_are_undefined_with_null_prediction(spark):
    df = create_small_df(
        spark, [(1.0, 2.0), (3.0, 0.0), (5.0, None)], "y double, guessed double"
    )
    assert evaluate_predictions(df.dropna(), "guessed", "y") == pytest.approx(
        (2, -4, 5**0.5)
    )
    assert evaluate_predictions(df, "guessed", "y") == (3, None, None)


def test_vif_is_undefined_only_for_collinear_terms(five_points):
    vifs = selection.compute_vifs(five_points, ["x", "y", "scaled", "zero"])
    assert vifs == pytest.approx({"x": None, "y": 2.5, "scaled": None, "zero": None})
    assert selection.compute_intercept_vif(
        five_points, ["x", "scaled", "zero"]
    ) == pytest.approx(5.5)
    assert selection.compute_intercept_vif(five_points, ["x", "shifted"]) is None
    assert selection.compute_intercept_vif(five_points, ["x", "flat"]) is None


def test_feature_selection_keeps_informative_feature(spark):
    rng = np.random.default_rng(0)
    random_df = create_small_df(
        spark,
        rng.normal(size=(400, 4)).tolist(),
        "signal double, noise double, blur double, error double",
    )
    df = random_df.selectExpr(
        "*",
        "2 * signal AS copy",
        "signal + blur / 10 AS twin",
        "3 * signal + error AS y",
    )
    moments = compute_moments(df, df.columns)
    eliminated = selection.run_backward_elimination(
        moments, ["signal", "copy", "noise"], "y"
    )
    assert {name: step for name, (step, _) in eliminated.items()} == {
        "signal": None,
        "copy": 0,
        "noise": 1,
    }
    pruned = selection.prune_collinear(moments, ["signal", "copy", "twin"])
    assert pruned == {
        "signal": (None, 1),
        "copy": (0, None),
        "twin": (1, pytest.approx(100, rel=0.3)),
    }


def test_moments_are_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 10_000, 1, 7).selectExpr(
        "1e9 + id % 10 AS x", "id % 10 * 2 + id % 2 AS y", "NULL AS blank"
    )
    x = np.arange(10_000) % 10
    correlations = {
        (a, b): (n, r) for a, b, n, r in pairwise_correlations(df, df.columns)
    }
    assert correlations["x", "y"] == (
        10_000,
        pytest.approx(np.corrcoef(x, 2 * x + x % 2)[0, 1], rel=1e-7),
    )
    assert correlations["x", "blank"] == (0, None)


def test_grouped_ols_drops_collinear_features(spark):
    points = [(x / 10, x * x) for x in range(10)]
    groups = {
        "full": [(a, b, 1 + 2 * a + 3 * b) for a, b in points],
        "flat first": [(0.1, b, 1 + 3 * b) for _, b in points],
        "redundant second": [(a, 3 * a + 1, 1 + 2 * a) for a, _ in points],
        "flat label": [(a, b, 0.7) for a, b in points],
        "small": [(a, b, a) for a, b in points[1:]],
    }
    df = create_small_df(
        spark,
        [(g, *row) for g, group in groups.items() for row in group],
        "g string, u double, v double, w double",
    )
    assert_same_rows(
        fit_grouped_ols(df, ["g"], "u", "v", "w", min_rows=10),
        [
            ("full", 10, 1.0, 2.0, 3.0, 1.0),
            ("flat first", 10, 1.0, None, 3.0, 1.0),
            ("redundant second", 10, 1.0, 2.0, None, 1.0),
            ("flat label", 10, 0.7, 0.0, 0.0, None),
            ("small", 9, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("max_fetched_keys", [0, 10_000])
def test_splits_and_folds_follow_hash_order_exactly(spark, max_fetched_keys):
    ids = random.Random(8).sample(range(-(10**12), 10**12), 9_999)
    sorted_ids = sorted(
        ids, key=lambda key: (hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], key)
    )
    df = create_small_df(spark, [(key,) for key in ids], "id bigint").withColumn(
        SHUFFLE_HASH, shuffle_hash("id", 42)
    )
    order = ShuffledOrder(df, "id", max_fetched_keys)
    actual_df = df.select("id", order.is_among_first(2_000), order.fold_number(5))
    assert_same_rows(
        actual_df,
        [(key, i < 2_000, i // 2_000 + 1) for i, key in enumerate(sorted_ids)],
    )


def test_hash_collisions_are_ordered_by_key(spark):
    df = spark.range(-3, 3).selectExpr("id", f"77L AS {SHUFFLE_HASH}")
    assert sorted(
        row.id for row in df.filter(ShuffledOrder(df, "id").is_among_first(2)).collect()
    ) == [-3, -2]


def test_indicator_encoding_is_case_sensitive(spark):
    df = create_small_df(spark, [("tv",), ("TV",), ("Movie",), (None,)], "kind string")
    indicators = encoding.find_indicators(df, "kind")
    assert [feature.name for feature in indicators] == ["kind_TV", "kind_tv"]
    assert collect_rows(encoding.add_indicator_columns(df, "kind", indicators)) == [
        ("tv", 0, 1),
        ("TV", 1, 0),
        ("Movie", 0, 0),
        (None, 0, 0),
    ]


def test_categorical_moments_match_explicit_indicator_columns(spark):
    rng = np.random.default_rng(0)
    levels = rng.integers(200, size=4000)
    x = rng.normal(2000, 9, 4000)
    y = x / 100 + np.sin(levels) + rng.normal(size=4000)
    df = create_small_df(
        spark, zip(map(str, levels), x, y), "kind string, x double, y double"
    ).repartition(3)
    indicators = {str(level): f"is_{level}" for level in range(1, 201)}
    moments = CategoricalMoments(df, ["x", "y"], F.lit(0), "kind", indicators)[0]
    design = np.column_stack([np.ones(4000), x, levels[:, None] == np.arange(1, 200)])
    fit = LeastSquares(moments, ["x", *indicators.values()], "y")
    assert [fit.model.intercept, *fit.model.weights.values()] == pytest.approx(
        np.linalg.lstsq(design, y)[0]
    )
    expected_vifs = np.diag(np.linalg.inv(np.corrcoef(design[:, 1:].T)))
    assert list(
        selection.compute_vifs(moments, fit.features).values()
    ) == pytest.approx([*expected_vifs, None])
