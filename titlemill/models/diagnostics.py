"""Residual diagnostics for regression models."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double
from titlemill.functions.distributions import normal_quantile
from titlemill.models.linear import LeastSquares, zero_small_p_value
from titlemill.models.shuffle import HASH_BITS, SHUFFLE_HASH
from titlemill.operators.ranking import add_row_numbers

_MIN_OMNIBUS_ROWS = 8


class ResidualTests(NamedTuple):
    n: int
    skew: float | None = None
    kurtosis: float | None = None
    jarque_bera: float | None = None
    jarque_bera_p: float | None = None
    omnibus: float | None = None
    omnibus_p: float | None = None
    durbin_watson: float | None = None


def run_residual_tests(df: DataFrame, key: str) -> ResidualTests:
    """Test the ``residual`` column for normality, and for serial correlation in shuffle-hash order."""
    n, skew, excess_kurtosis, ssr = df.selectExpr(
        "count(*)",
        "skewness(residual)",
        "kurtosis(residual)",
        "sum(residual * residual)",
    ).first()
    if skew is None:
        return ResidualTests(n)
    jarque_bera = n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    omnibus = (
        _skewness_z_score(skew, n) ** 2 + _kurtosis_z_score(excess_kurtosis + 3, n) ** 2
        if n >= _MIN_OMNIBUS_ROWS
        else None
    )
    return ResidualTests(
        n=n,
        skew=skew,
        kurtosis=excess_kurtosis + 3,
        jarque_bera=jarque_bera,
        jarque_bera_p=zero_small_p_value(math.exp(-jarque_bera / 2)),
        omnibus=omnibus,
        omnibus_p=(
            None if omnibus is None else zero_small_p_value(math.exp(-omnibus / 2))
        ),
        durbin_watson=_sum_squared_residual_diffs(df, key, n) / ssr,
    )


def normal_qq_points(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return each of the ``n`` residuals with its ascending rank (``place``) and theoretical normal quantile."""
    ranked_df = add_row_numbers(df.select(key, "residual"), ["residual", key], "place")
    # Use the probability of the nearer tail to keep the quantiles exactly symmetric.
    tail_prob_df = ranked_df.selectExpr(
        "*", f"least(place, {n + 1} - place) / {n + 1} AS share"
    )
    theoretical = F.expr(f"IF(2 * place > {n + 1}, -1, 1)") * normal_quantile("share")
    return tail_prob_df.select("place", theoretical.alias("theoretical"), "residual")


def add_influence_measures(df: DataFrame, fit: LeastSquares) -> DataFrame:
    """Add ``leverage``, ``residual`` and ``cooks_distance`` to the training rows, with nulls where undefined."""
    if not fit.residual_variance:
        return df.withColumns(
            dict.fromkeys(
                ["leverage", "residual", "cooks_distance"], F.expr("double(NULL)")
            )
        )
    scale = sql_double(fit.terms * fit.residual_variance)
    distance_sql = f"IF(abs(1 - leverage) > 1e-9, pow(residual / (1 - leverage), 2) * leverage / {scale}, NULL)"
    influence_df = df.withColumns(
        {"leverage": fit.leverage(), "residual": fit.residual()}
    )
    return influence_df.withColumn("cooks_distance", F.expr(distance_sql))


def _sum_squared_residual_diffs(df: DataFrame, key: str, n: int) -> float:
    """Return the sum of squared differences between consecutive residuals (the Durbin-Watson numerator).

    Rows are split by hash prefix into 64 to 65,536 evenly sized buckets of at most about a million rows.
    Each bucket sums its own differences and returns its first and last residuals, which are used to
    compute the differences across bucket boundaries.
    """
    prefix_bits = min(max((n >> 20).bit_length(), 6), 16)
    bucketed_df = df.selectExpr(
        "*", f"shiftright({SHUFFLE_HASH}, {HASH_BITS - prefix_bits}) AS stretch"
    )
    window = Window.partitionBy("stretch").orderBy(SHUFFLE_HASH, key)
    lag_lead_df = bucketed_df.withColumns(
        {
            "before": F.lag("residual").over(window),
            "after": F.lead("residual").over(window),
        }
    )
    bucket_stats_df = lag_lead_df.groupBy("stretch").agg(
        F.expr("coalesce(sum(pow(residual - before, 2)), 0) AS steps"),
        F.expr("max(residual) FILTER (WHERE before IS NULL) AS first"),
        F.expr("max(residual) FILTER (WHERE after IS NULL) AS last"),
    )
    buckets = sorted(bucket_stats_df.collect())
    return sum(row.steps for row in buckets) + sum(
        (b.first - a.last) ** 2 for a, b in pairwise(buckets)
    )


def _skewness_z_score(skew: float, n: int) -> float:
    """Return the z-score of the sample skewness (D'Agostino, 1970)."""
    standardized = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Compute the excess kurtosis of the sample skewness directly to avoid losing precision for large n.
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared_minus_1 = 2 * excess_kurtosis / (math.sqrt(4 + 2 * excess_kurtosis) + 2)
    return math.asinh(standardized * math.sqrt(w_squared_minus_1 / 2)) / math.sqrt(
        math.log1p(w_squared_minus_1) / 2
    )


def _kurtosis_z_score(kurtosis: float, n: int) -> float:
    """Return the z-score of the sample kurtosis (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    cube_root = math.cbrt((1 - 2 / dof) / (1 + standardized * math.sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / math.sqrt(2 / (9 * dof))
