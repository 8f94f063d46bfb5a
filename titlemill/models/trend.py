"""Linear trend lines with confidence bands, and two-feature regressions per group."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double
from titlemill.functions.distributions import t_critical
from titlemill.models.linear import RELATIVE_TOLERANCE, LeastSquares
from titlemill.models.moments import compute_moments
from titlemill.runtime.session import create_small_df

_BAND_SCHEMA = (
    "point_no int, x double, fitted double, band_low double, band_high double"
)

# The probability that a Poisson(1) draw exceeds this is below the resolution of a 64-bit hash.
_MAX_DRAWS = 20
_DRAWS_PER_TASK = 1_000_000_000


class TrendLine:
    """Least-squares fit of ``y`` on ``x``, evaluated at evenly spaced points over the range of ``x``.

    With fewer than three rows or a constant ``x``, there is no line and the confidence bands are empty.
    """

    def __init__(self, rows: DataFrame, x: str, y: str, num_points: int = 100):
        self._rows, self._x, self._y = rows, x, y
        self._moments = compute_moments(rows, [x, y])
        self._fit = LeastSquares(self._moments, [x], y)
        self._exists = self._fit.n >= 3 and bool(self._fit.fitted)
        if self._exists:
            self._grid = np.linspace(
                self._moments.low[0], self._moments.high[0], num_points
            )
            self._line = (
                self._fit.model.intercept + self._fit.model.weights[x] * self._grid
            )

    def classical_band(self) -> DataFrame:
        """Return the fitted line with a 95% confidence band for the mean, assuming constant residual variance."""
        if not self._exists:
            return create_small_df(self._rows.sparkSession, [], _BAND_SCHEMA)
        variances = [
            self._fit.residual_variance * self._fit.leverage_at([x]) for x in self._grid
        ]
        margin = t_critical(self._fit.n - 2) * np.sqrt(variances)
        return self._band(self._line - margin, self._line + margin)

    def bootstrap_band(
        self, key: str, num_resamples: int = 1000, seed: int = 42
    ) -> DataFrame:
        """Return the fitted line with a 95% percentile bootstrap band. ``key`` must uniquely identify each row."""
        if not self._exists:
            return create_small_df(self._rows.sparkSession, [], _BAND_SCHEMA)
        n, sum_x, sum_y, sum_xx, sum_xy = np.array(
            self._resampled_sums(key, num_resamples, seed).collect()
        ).T
        slopes = (sum_xy - sum_x * sum_y / n) / (sum_xx - sum_x * sum_x / n)
        mean_x, mean_y = self._moments.mean
        lines = mean_y + sum_y / n + slopes * (self._grid[:, None] - mean_x - sum_x / n)
        return self._band(*np.percentile(lines, [2.5, 97.5], axis=1))

    def _resampled_sums(self, key: str, num_resamples: int, seed: int) -> DataFrame:
        """Compute the sufficient statistics to refit the line for each resample in which ``x`` is not constant.

        The Poisson bootstrap gives each row a Poisson(1) weight, so tasks need no coordination. Weights are
        derived from a hash to make task retries deterministic, and are pre-aggregated within each partition.
        """
        mean_x, mean_y = map(sql_double, self._moments.mean)
        num_tasks = max(
            self._rows.sparkSession.sparkContext.defaultParallelism,
            self._fit.n * num_resamples // _DRAWS_PER_TASK,
        )
        centred_df = self._rows.repartition(num_tasks, key).selectExpr(
            f"xxhash64({seed}, {key}) AS row_hash",
            f"{self._x} - {mean_x} AS x",
            f"{self._y} - {mean_y} AS y",
        )
        draws_df = (
            centred_df.selectExpr(
                "*", f"explode(sequence(1, {num_resamples})) AS resample"
            )
            .selectExpr("resample", "x", "y", "xxhash64(row_hash, resample) AS chance")
            .selectExpr("resample", "x", "y", f"{_poisson_draw_sql('chance')} AS times")
        )
        sums = [
            F.expr(f"sum(times * {term})") for term in ("1", "x", "y", "x * x", "x * y")
        ]
        x_varies = F.expr(
            "min(IF(times > 0, x, NULL)) < max(IF(times > 0, x, NULL)) AS varies"
        )
        return (
            draws_df.groupBy("resample")
            .agg(*sums, x_varies)
            .filter("varies")
            .drop("resample", "varies")
        )

    def _band(self, lower: np.ndarray, upper: np.ndarray) -> DataFrame:
        points = zip(range(len(self._grid)), self._grid, self._line, lower, upper)
        return create_small_df(self._rows.sparkSession, points, _BAND_SCHEMA)


def fit_grouped_ols(
    rows: DataFrame, by: Sequence[str], x1: str, x2: str, label: str, min_rows: int
) -> DataFrame:
    """Regress ``label`` on two features per group, using a single aggregation and a closed-form solution.

    Returns ``n``, ``intercept``, ``first_coef``, ``second_coef`` and ``r2``. All but ``n`` are null for groups
    smaller than ``min_rows``. A coefficient is null if its feature is constant in the group, and ``second_coef``
    is also null if ``x2`` is collinear with ``x1``.
    """
    values_df = rows.selectExpr(
        *by, f"double({x1}) AS a", f"double({x2}) AS b", f"double({label}) AS y"
    )
    agg_exprs = ["count(*) AS n", *(f"avg({v}) AS mean_{v}" for v in "aby")]
    for u, v in ("aa", "ab", "bb", "ay", "by", "yy"):
        agg_exprs.append(
            f"IF(min({u}) < max({u}) AND min({v}) < max({v}), covar_pop({u}, {v}), 0) AS s_{u}{v}"
        )
    coefficients_df = (
        values_df.groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", "coalesce(try_divide(s_ab, s_aa), 0) AS overlap")
        .selectExpr("*", "s_bb - overlap * s_ab AS own_b")
        .selectExpr(
            "*",
            f"IF(own_b > {RELATIVE_TOLERANCE} * s_bb, (s_by - overlap * s_ay) / own_b, NULL) AS w_b",
        )
        .selectExpr("*", "try_divide(s_ay - coalesce(w_b, 0) * s_ab, s_aa) AS w_a")
    )
    result_exprs = {
        "intercept": "mean_y - coalesce(w_a, 0) * mean_a - coalesce(w_b, 0) * mean_b",
        "first_coef": "w_a",
        "second_coef": "w_b",
        "r2": "try_divide(coalesce(w_a, 0) * s_ay + coalesce(w_b, 0) * s_by, s_yy)",
    }
    select_exprs = [
        f"IF(n >= {min_rows}, {expr}, NULL) AS {name}"
        for name, expr in result_exprs.items()
    ]
    return coefficients_df.selectExpr(*by, "n", *select_exprs)


def _poisson_draw_sql(hash_col: str) -> str:
    """Build SQL that maps a uniform 64-bit integer to a Poisson(1) draw by inverse transform sampling."""
    weights = [Fraction(1, math.factorial(k)) for k in range(_MAX_DRAWS + 1)]
    thresholds = [
        int(cumulative / sum(weights) * 2**64) - 2**63
        for cumulative in accumulate(weights[:-1])
    ]
    branches = " ".join(
        f"WHEN {hash_col} < {threshold}L THEN {k}D"
        for k, threshold in enumerate(thresholds)
    )
    return f"CASE {branches} ELSE {_MAX_DRAWS}D END"
