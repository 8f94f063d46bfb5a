"""Least-squares and ridge regression, solved from moments aggregated in Spark."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double
from titlemill.functions.distributions import f_upper_tail, t_critical, t_two_sided
from titlemill.models.moments import Moments, moments_by

INTERCEPT = "const"

# An unexplained fraction of variance up to this size is treated as rounding error, i.e. a perfect fit.
RELATIVE_TOLERANCE = 1e-11

# P-values below this are reported as 0.
MIN_P_VALUE = 1e-12


class RegressionMetrics(NamedTuple):
    rows: int
    r2: float | None = None
    rmse: float | None = None


class Coefficient(NamedTuple):
    coef: float | None = None
    std_err: float | None = None
    t_value: float | None = None
    p_value: float | None = None
    ci_low: float | None = None
    ci_high: float | None = None


class FitStatistics(NamedTuple):
    n: int
    df_model: int | None = None
    df_resid: int | None = None
    r2: float | None = None
    adj_r2: float | None = None
    f_value: float | None = None
    f_p_value: float | None = None
    log_likelihood: float | None = None
    aic: float | None = None
    bic: float | None = None
    condition_number: float | None = None


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per column. A model fitted on no rows has neither and predicts null."""

    intercept: float | None = None
    weights: Mapping[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        if self.intercept is None:
            return F.expr("double(NULL)")
        terms = [
            f"{sql_double(weight)} * `{name}`" for name, weight in self.weights.items()
        ]
        return F.expr(_balanced_sum_sql([sql_double(self.intercept), *terms]))

    def mean_error(self, rows: Moments, label: str) -> float:
        """Return the mean residual (label minus prediction)."""
        *feature_means, label_mean = rows.select([*self.weights, label]).mean
        return float(
            label_mean
            - self.intercept
            - np.dot(list(self.weights.values()), feature_means)
        )

    def accuracy(self, rows: Moments, label: str) -> RegressionMetrics:
        """Return the RMSE and R-squared, the latter relative to the label mean of ``rows``.

        With a constant label, R-squared is 1 for perfect predictions and 0 otherwise.
        """
        if self.intercept is None or not rows.n:
            return RegressionMetrics(rows.n)
        moments = rows.select([*self.weights, label])
        error_weights = np.array([*self.weights.values(), -1.0])
        mse = float(
            max(error_weights @ moments.scatter @ error_weights, 0) / rows.n
            + self.mean_error(rows, label) ** 2
        )
        variance = float(moments.scatter[-1, -1] / rows.n)
        is_perfect = math.sqrt(mse) <= RELATIVE_TOLERANCE * max(
            abs(moments.mean[-1]), 1
        )
        return RegressionMetrics(
            rows.n,
            1 - mse / variance if variance else float(is_perfect),
            math.sqrt(mse),
        )


class LeastSquares:
    """The ordinary least-squares fit of ``label`` on an intercept and ``features``.

    Features that are constant or a linear combination of earlier features are excluded from ``fitted``.
    """

    def __init__(self, rows: Moments, features: Sequence[str], label: str):
        self.features = list(features)
        self.label = label
        self.fitted = find_independent_columns(rows, features)
        self.n = rows.n
        self.terms = len(self.fitted) + 1 if rows.n else 0
        self.model = fit_ridge(rows, self.fitted, label, alpha=0)

        self._design = rows.select(self.fitted)
        self._factor = np.linalg.cholesky(self._design.scatter)
        self._whitener = np.linalg.inv(self._factor)
        *cross_products, self.sst = map(
            float, rows.select([*self.fitted, label]).scatter[-1]
        )
        residual_ss = self.sst - float(np.sum((self._whitener @ cross_products) ** 2))
        self.ssr = (
            residual_ss
            if residual_ss > RELATIVE_TOLERANCE * self.sst and self.n > self.terms
            else 0.0
        )

    @property
    def r2(self) -> float | None:
        return 1 - self.ssr / self.sst if self.sst else None

    @property
    def residual_variance(self) -> float | None:
        return self.ssr / (self.n - self.terms) if self.n > self.terms else None

    def coefficients(self) -> dict[str, Coefficient]:
        """Return the coefficient table, with ``INTERCEPT`` first and then every feature.

        Includes classical standard errors, two-sided t-tests and 95% confidence intervals.
        """
        coef_table = dict.fromkeys([INTERCEPT, *self.features], Coefficient())
        estimates = {INTERCEPT: self.model.intercept, **self.model.weights}
        if self.residual_variance is None:
            return coef_table | {
                term: Coefficient(coef) for term, coef in estimates.items()
            }
        dof = self.n - self.terms
        t_crit = t_critical(dof)
        variance_factors = [
            self.leverage_at(np.zeros(len(self.fitted))),
            *np.sum(self._whitener**2, axis=0),
        ]
        for (term, coef), variance_factor in zip(estimates.items(), variance_factors):
            std_err = math.sqrt(self.residual_variance * variance_factor)
            t_value = coef / std_err if std_err else None
            p_value = zero_small_p_value(t_two_sided(t_value, dof)) if std_err else None
            coef_table[term] = Coefficient(
                coef,
                std_err,
                t_value,
                p_value,
                coef - t_crit * std_err,
                coef + t_crit * std_err,
            )
        return coef_table

    def statistics(self) -> FitStatistics:
        """Return the summary statistics of the fit, with ``None`` for any that are undefined."""
        n, k = self.n, self.terms
        if not n:
            return FitStatistics(0)
        stats = FitStatistics(
            n, k - 1, n - k, self.r2, condition_number=self._condition_number()
        )
        if self.sst and n > k:
            stats = stats._replace(adj_r2=1 - (1 - self.r2) * (n - 1) / (n - k))
        if self.ssr and k > 1:
            f_value = (self.sst - self.ssr) / (k - 1) / self.residual_variance
            stats = stats._replace(
                f_value=f_value,
                f_p_value=zero_small_p_value(f_upper_tail(f_value, k - 1, n - k)),
            )
        if self.ssr:
            deviance = n * (math.log(2 * math.pi * self.ssr / n) + 1)
            stats = stats._replace(
                log_likelihood=-deviance / 2,
                aic=deviance + 2 * k,
                bic=deviance + k * math.log(n),
            )
        return stats

    def f_against(self, nested: LeastSquares) -> float | None:
        """Return the partial F statistic for the terms this fit adds to a nested model fitted on the same rows."""
        extra_terms = self.terms - nested.terms
        return (
            max(nested.ssr - self.ssr, 0) / extra_terms / self.residual_variance
            if extra_terms > 0 and self.ssr
            else None
        )

    def residual(self) -> Column:
        """Return label minus fitted value for the training rows, or exactly 0 if the fit is perfect."""
        return F.col(self.label) - self.model.prediction() if self.ssr else F.lit(0.0)

    def leverage_at(self, point: Sequence[float]) -> float:
        """Return the variance of the fitted value at ``point``, in units of the residual variance."""
        return 1 / self.n + float(
            np.sum((self._whitener @ (np.asarray(point) - self._design.mean)) ** 2)
        )

    def leverage(self) -> Column:
        """Return ``leverage_at`` as a column expression. For training rows, this is the hat matrix diagonal."""
        centred = [
            f"(`{name}` - {sql_double(mean)})"
            for name, mean in zip(self.fitted, self._design.mean)
        ]
        squares = []
        for index, whitener_row in enumerate(self._whitener):
            products = [
                f"{sql_double(weight)} * {value}"
                for weight, value in zip(whitener_row[: index + 1], centred)
            ]
            squares.append(f"pow({_balanced_sum_sql(products)}, 2)")
        return F.expr(_balanced_sum_sql([sql_double(1 / self.n), *squares]))

    def _condition_number(self) -> float:
        # A triangular factor of the uncentred design matrix has the same singular values,
        # so using it avoids squaring the condition number.
        factor = np.zeros((self.terms, self.terms))
        factor[0] = math.sqrt(self.n) * np.array([1.0, *self._design.mean])
        factor[1:, 1:] = self._factor.T
        return float(np.linalg.cond(factor))


def fit_ridge(
    rows: Moments,
    features: Sequence[str],
    label: str,
    alpha: float,
    scaled: bool = False,
) -> LinearModel:
    """Fit ridge regression, minimizing the sum of squared errors plus ``alpha`` times the sum of squared weights.

    The intercept is not penalized. If ``scaled``, the penalty applies to the weights of the standardized
    features; the returned model always takes features in their original units.
    """
    if not rows.n:
        return LinearModel()
    moments = rows.select([*features, label])
    scale = moments.scale[:-1]
    penalty = alpha * (np.ones_like(scale) if scaled else scale**-2)
    penalized_gram = moments.scatter[:-1, :-1] / np.outer(scale, scale) + np.diag(
        penalty
    )
    weights = np.linalg.solve(penalized_gram, moments.scatter[:-1, -1] / scale) / scale
    return LinearModel(
        float(moments.mean[-1] - weights @ moments.mean[:-1]),
        dict(zip(features, weights.tolist())),
    )


def evaluate_predictions(
    rows: DataFrame, prediction_col: str, label: str
) -> RegressionMetrics:
    """Compute R-squared and RMSE for any model's prediction column. Both are ``None`` if any prediction is null."""
    filled_df = rows.selectExpr(
        f"coalesce({prediction_col}, 0) AS guess",
        f"{prediction_col} IS NULL AS missing",
        label,
    )
    by_missing = moments_by(filled_df, ["guess", label], "missing")
    identity_model = (
        LinearModel() if by_missing[True].n else LinearModel(0.0, {"guess": 1.0})
    )
    return identity_model.accuracy(by_missing[False] + by_missing[True], label)


def find_independent_columns(rows: Moments, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that are neither constant nor a linear combination of earlier ones."""
    scatter = rows.select(columns).scatter
    factor, independent = np.zeros_like(scatter), []
    for index, name in enumerate(columns):
        factor_block = factor[: len(independent), index:]
        residual_scatter = scatter[index, index:] - factor_block[:, 0] @ factor_block
        if (
            residual_scatter[0] > RELATIVE_TOLERANCE * scatter[index, index]
            and len(independent) < rows.n - 1
        ):
            factor[len(independent), index:] = residual_scatter / math.sqrt(
                residual_scatter[0]
            )
            independent.append(name)
    return independent


def zero_small_p_value(p_value: float) -> float:
    return p_value if p_value >= MIN_P_VALUE else 0.0


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, so nesting depth is logarithmic in the number of terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
