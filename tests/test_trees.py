"""Tests for building individual regression trees and distributing them across tasks."""

from unittest import mock

import numpy as np
import pytest

from titlemill.models import trees


@pytest.mark.parametrize("span", [8, 10_000], ids=["dense", "sorted"])
def test_weights_and_errors_are_summed_together_by_key(span):
    keys, sums = trees._sum_by(
        np.array([5, 0, 5, 2]), span, np.array([1 + 0.5j, 2 - 1j, 3 + 0.25j, 1 + 0j])
    )
    assert keys.tolist() == [0, 2, 5]
    assert sums.tolist() == [2 - 1j, 1, 4 + 0.75j]


def test_tree_fits_all_in_bag_rows_without_searching_single_row_nodes():
    x = np.arange(200.0)[None]
    y = np.random.default_rng(0).normal(size=200)
    builder = trees.TreeBuilder(x, y, np.ones(200, int), np.zeros(200), 1)
    in_bag, _, _ = builder._resample(np.random.default_rng(1))
    with mock.patch.object(trees, "_sum_by", wraps=trees._sum_by) as sum_by_spy:
        predictions, _ = builder.grow(x, np.random.default_rng(1))
    assert predictions[in_bag] == pytest.approx(y[in_bag])
    assert all(
        1 not in np.bincount(call.args[0] >> 8) for call in sum_by_spy.call_args_list
    )


@pytest.mark.parametrize("rows", [3, 256, 70_000])
def test_tree_predicts_nearest_in_bag_label_in_single_pass(rows):
    x = np.arange(float(rows))[None]
    y = np.arange(rows) + np.random.default_rng(0).normal(size=rows)
    builder = trees.TreeBuilder(x, y, np.ones(rows, int), np.zeros(rows), 1)
    in_bag, _, _ = builder._resample(np.random.default_rng(1))
    with mock.patch.object(trees, "_predict", wraps=trees._predict) as predict_spy:
        predictions, _ = builder.grow(x + 0.25, np.random.default_rng(1))
    nearest = in_bag[np.searchsorted((in_bag[:-1] + in_bag[1:]) / 2, x[0] + 0.25)]
    assert np.array_equal(predictions, y[nearest])
    assert predict_spy.call_count == 1


@pytest.fixture(params=[1, 2], ids=["leaves of one", "leaves of two"])
def mixed_grower(request) -> tuple[trees.TreeBuilder, np.ndarray]:
    """Return a tree builder with feature cardinalities from one to thousands, and points to score."""
    rng = np.random.default_rng(0)
    x = np.stack(
        [rng.integers(cardinality, size=4000) for cardinality in (1, 2, 13, 256, 10**9)]
    ).astype(float)
    y = (x[1] + x[2] / 4 + np.sin(x[3] / 20) + rng.normal(size=4000)).round(1)
    return (
        trees.TreeBuilder(
            x[:, :3000], y[:3000], np.ones(3000, int), np.zeros(3000), request.param
        ),
        x,
    )


def test_deep_levels_are_not_sorted_again(mixed_grower):
    builder, points = mixed_grower
    with mock.patch.object(trees, "_sum_by", wraps=trees._sum_by) as sum_by_spy:
        builder.grow(points, np.random.default_rng(1))
    assert sum_by_spy.called
    assert all(
        span <= trees._DENSE_SPAN_FACTOR * len(keys)
        for (keys, span, _), _ in sum_by_spy.call_args_list
    )


def test_inherited_bins_and_sorting_build_same_tree(mixed_grower, monkeypatch):
    builder, points = mixed_grower
    inherited_result = builder.grow(points, np.random.default_rng(1))
    monkeypatch.setattr(trees, "_INHERITED_SPAN", 2**40)
    assert all(
        map(
            np.array_equal,
            inherited_result,
            builder.grow(points, np.random.default_rng(1)),
        )
    )


def test_single_row_nodes_are_not_binned_at_any_depth(mixed_grower):
    builder, points = mixed_grower
    with mock.patch.object(
        trees._FeatureBins,
        "descend",
        autospec=True,
        side_effect=trees._FeatureBins.descend,
    ) as descend_spy:
        builder.grow(points, np.random.default_rng(1))
    assert (
        np.concatenate(
            [np.bincount(call.args[1].owners) for call in descend_spy.call_args_list]
        ).min()
        == 2
    )


def make_low_cardinality_grower(
    min_leaf_rows: int = 1, copies: int = 1
) -> tuple[trees.TreeBuilder, np.ndarray]:
    """Return a tree builder on many rows of low-cardinality features tiled ``copies`` times, and points to score."""
    rng = np.random.default_rng(0)
    x = np.stack(
        [rng.integers(cardinality, size=6000) for cardinality in (1, 2, 2, 7, 30)]
    ).astype(float)
    y = 3 * x[1] + 2 * x[2] + x[3] / 4 + np.sin(x[4] / 5) + rng.normal(size=6000)
    x = np.tile(x, (copies, 1))
    return trees.TreeBuilder(
        x, y, np.ones(6000, int), np.zeros(6000), min_leaf_rows
    ), rng.permuted(x, axis=1)


@pytest.mark.parametrize("min_leaf_rows", [1, 2, 500])
@pytest.mark.parametrize("copies", [1, 2], ids=["clear", "tied"])
def test_binned_split_search_runs_only_for_near_ties_and_deep_levels(
    monkeypatch, min_leaf_rows, copies
):
    builder, points = make_low_cardinality_grower(min_leaf_rows, copies)
    with mock.patch.object(
        builder, "_best_splits", wraps=builder._best_splits
    ) as best_splits_spy:
        predictions, gains = builder.grow(points, np.random.default_rng(1))
    nodes_in_first_search = len(best_splits_spy.call_args_list[0].args[0].sizes)
    assert nodes_in_first_search >= 8 if copies == 1 else nodes_in_first_search == 1

    monkeypatch.setattr(trees, "_CLEAR_LEAD", np.inf)
    binned_result = builder.grow(points, np.random.default_rng(1))
    assert np.array_equal(predictions, binned_result[0])
    assert gains == pytest.approx(binned_result[1], rel=1e-12)


def test_split_search_skips_features_that_become_constant():
    builder, points = make_low_cardinality_grower()
    with mock.patch.object(
        builder, "_best_splits", wraps=builder._best_splits
    ) as best_splits_spy:
        builder.grow(points, np.random.default_rng(1))
    assert set(best_splits_spy.call_args_list[1].args[2]) == {3, 4}


def test_binary_feature_fast_path_and_general_bins_build_same_tree(
    mixed_grower, monkeypatch
):
    builder, points = mixed_grower
    fast_path_result = builder.grow(points, np.random.default_rng(1))
    monkeypatch.setattr(trees, "_TwoBins", trees._FeatureBins)
    assert all(
        map(
            np.array_equal,
            fast_path_result,
            builder.grow(points, np.random.default_rng(1)),
        )
    )
