"""Feature selection and ridge penalty tuning. Every refit reuses the same moments instead of rescanning the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import add
from statistics import fmean

import numpy as np

from titlemill.models.linear import (
    RELATIVE_TOLERANCE,
    RegressionMetrics,
    Coefficient,
    LeastSquares,
    LinearModel,
    fit_ridge,
    find_independent_columns,
)
from titlemill.models.moments import Moments

HIGH_VIF_THRESHOLD = 5.0
SIGNIFICANCE_LEVEL = 0.05


def compute_vifs(moments: Moments, features: Sequence[str]) -> dict[str, float | None]:
    """Return each feature's variance inflation factor (VIF), or ``None`` if it is constant or perfectly collinear."""
    independent = find_independent_columns(moments, features)
    rank = len(independent)
    reordered = moments.select(list(dict.fromkeys([*independent, *features])))
    correlations = (
        reordered.scatter
        / np.outer(reordered.scale, reordered.scale)
        / max(moments.n, 1)
    )
    inverse = np.linalg.inv(correlations[:rank, :rank])
    vifs = np.maximum(np.diag(inverse) * np.diag(correlations)[:rank], 1)
    # A feature needed to express a redundant feature is itself a linear combination of that feature and the rest.
    dependency_mask = (
        inverse @ correlations[:rank, rank:]
    ) ** 2 > RELATIVE_TOLERANCE * vifs[:, None]
    finite_vifs = {
        name: vif
        for name, vif, mask in zip(independent, vifs.tolist(), dependency_mask)
        if not mask.any()
    }
    return {name: finite_vifs.get(name) for name in features}


def compute_intercept_vif(moments: Moments, features: Sequence[str]) -> float | None:
    """Return the VIF of the intercept (a column of ones), or ``None`` if it is a linear combination of the features."""
    if not moments.n:
        return None
    independent = find_independent_columns(moments, features)
    for name in set(features) - set(independent):
        intercept = fit_ridge(moments, independent, name, alpha=0).intercept
        feature_moments = moments.select([name])
        if intercept**2 > RELATIVE_TOLERANCE * (
            feature_moments.mean[0] ** 2 + feature_moments.scatter[0, 0] / moments.n
        ):
            return None
    design = moments.select(independent)
    return 1 + moments.n * float(
        design.mean @ np.linalg.solve(design.scatter, design.mean)
    )


def run_backward_elimination(
    moments: Moments,
    candidates: Sequence[str],
    label: str,
    significance: float = SIGNIFICANCE_LEVEL,
) -> dict[str, tuple[int | None, Coefficient]]:
    """Repeatedly drop the least significant candidate until all are significant. Ties drop the later candidate.

    Returns, for each candidate, the step at which it was dropped (0 if redundant from the start, ``None`` if
    retained) and its coefficient in the last fit that included it.
    """
    results: dict[str, tuple[int | None, Coefficient]] = dict.fromkeys(
        candidates, (0, Coefficient())
    )
    remaining = find_independent_columns(moments, candidates)
    for step in count(1):
        coef_table = LeastSquares(moments, remaining, label).coefficients()
        results |= {name: (None, coef_table[name]) for name in remaining}
        insignificant = [
            name for name in remaining if (coef_table[name].p_value or 0) > significance
        ]
        if not insignificant:
            return results
        to_drop = max(
            reversed(insignificant), key=lambda name: coef_table[name].p_value
        )
        results[to_drop] = (step, coef_table[to_drop])
        remaining.remove(to_drop)


def prune_collinear(
    moments: Moments, candidates: Sequence[str], threshold: float = HIGH_VIF_THRESHOLD
) -> dict[str, tuple[int | None, float | None]]:
    """Repeatedly drop the highest-VIF candidate until all VIFs are below ``threshold``. Ties drop the later candidate.

    Returns, for each candidate, the step at which it was dropped (0 if redundant from the start, ``None`` if
    retained) and its VIF in the last step that included it.
    """
    results: dict[str, tuple[int | None, float | None]] = dict.fromkeys(
        candidates, (0, None)
    )
    remaining = find_independent_columns(moments, candidates)
    for step in count(1):
        vifs = compute_vifs(moments, remaining)
        results |= {name: (None, vif) for name, vif in vifs.items()}
        filled_vifs = {name: vif or np.inf for name, vif in vifs.items()}
        max_vif = max(filled_vifs.values(), default=0)
        if max_vif < threshold:
            return results
        to_drop = [
            name for name, vif in filled_vifs.items() if vif >= max_vif * (1 - 1e-9)
        ][-1]
        results[to_drop] = (step, vifs[to_drop])
        remaining.remove(to_drop)


class RidgeSearch:
    """Cross-validated grid search for standardized ridge regression. Scaling is refitted without each held-out fold.

    ``best_alpha`` is the smallest penalty that achieves the best score within rounding error, and ``model`` is
    refitted on all folds with that penalty. If any fold has fewer than two rows, nothing is scored or fitted.
    """

    def __init__(
        self,
        folds: Sequence[Moments],
        features: Sequence[str],
        label: str,
        alphas: Sequence[float],
    ):
        def fit(alpha: float, held_out: Moments | None = None) -> LinearModel:
            train_moments = reduce(
                add, (fold for fold in folds if fold is not held_out)
            )
            return fit_ridge(train_moments, features, label, alpha, scaled=True)

        self.scores: dict[float, list[RegressionMetrics]] = {}
        self.best_alpha: float | None = None
        self.model = LinearModel()
        if all(fold.n >= 2 for fold in folds):
            self.scores = {
                alpha: [fit(alpha, fold).accuracy(fold, label) for fold in folds]
                for alpha in alphas
            }
            best_r2 = max(map(self.mean_r2, alphas))
            self.best_alpha = min(
                alpha for alpha in alphas if self.mean_r2(alpha) >= best_r2 - 1e-12
            )
            self.model = fit(self.best_alpha)

    def mean_r2(self, alpha: float) -> float:
        return fmean(score.r2 for score in self.scores[alpha])
