"""Means and co-moments, the sufficient statistics for linear models.

A single aggregation determines every least-squares and ridge fit on any subset of the columns, their errors
on held-out rows, and all variance inflation factors. Only the k-by-k summary is collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means, minima, maxima and centred sums of products (``scatter``) for a set of numeric columns."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        k = len(columns)
        return cls(
            tuple(columns),
            0,
            np.zeros(k),
            np.zeros((k, k)),
            np.full(k, np.inf),
            np.full(k, -np.inf),
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def select(self, columns: Sequence[str]) -> Moments:
        index_by_name = {name: index for index, name in enumerate(self.columns)}
        idx = [index_by_name[name] for name in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    @property
    def scale(self) -> np.ndarray:
        """The divisor for standardization: the population standard deviation, or 1 for a constant column."""
        stddev = np.sqrt(np.diag(self.scatter) / max(self.n, 1))
        return np.where(stddev > 0, stddev, 1.0)

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or ``None`` if either column is constant."""
        (s_aa, s_ab), (_, s_bb) = self.select([a, b]).scatter
        return (
            float(np.clip(s_ab / np.sqrt(s_aa * s_bb), -1, 1))
            if s_aa > 0 and s_bb > 0
            else None
        )


def compute_moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, which must not contain nulls."""
    return moments_by(rows, columns, F.lit(0))[0]


def moments_by(
    rows: DataFrame, columns: Sequence[str], group: Column | str
) -> dict[Hashable, Moments]:
    """Compute the moments of ``columns`` per value of a low-cardinality ``group``, such as a fold ID.

    Missing groups return empty moments. Each row is exploded once per column and aggregated against all columns,
    so the query plan grows linearly rather than quadratically in k and stays within whole-stage code generation.
    """
    aliases = [f"x{index}" for index in range(len(columns))]
    values_df = rows.select(
        group, *(F.expr(f"double(`{name}`)") for name in columns)
    ).toDF("grp", *aliases)
    covariances = ", ".join(f"covar_pop(value, {name})" for name in aliases)
    stats_df = (
        values_df.selectExpr(
            "*", f"posexplode(array({', '.join(aliases)})) AS (line, value)"
        )
        .groupBy("grp", "line")
        .agg(
            *map(
                F.expr,
                [
                    "count(*)",
                    "avg(value)",
                    f"array({covariances})",
                    "min(value)",
                    "max(value)",
                ],
            )
        )
    )
    stats_by_group = defaultdict(list)
    for group_value, _, *stats in sorted(stats_df.collect(), key=lambda row: row.line):
        stats_by_group[group_value].append(stats)
    moments_by_group = {
        group_value: _build_moments(columns, stats)
        for group_value, stats in stats_by_group.items()
    }
    return defaultdict(lambda: Moments.empty(columns), moments_by_group)


class CategoricalMoments:
    """Moments of ``columns`` and of a category's 0/1 indicators, for each of a small number of ``groups``.

    Indicators are mutually exclusive, so their moments can be derived from each level's count and means. Only
    ``columns`` are aggregated, and the cost per row does not depend on the number of levels. ``indicators`` maps
    each level to its indicator column name.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        group: Column,
        category: str,
        indicators: Mapping[str, str],
    ):
        self._columns = columns
        self._indicators = indicators
        self._parts: dict[Hashable, dict[str, Moments]] = defaultdict(dict)
        for (group_value, level), moments in moments_by(
            rows, columns, F.struct(group, category)
        ).items():
            self._parts[group_value][level] = moments
        self.groups = sorted(self._parts)

    def __getitem__(self, group: Hashable) -> Moments:
        """Return the moments for ``group``, or empty moments if it is missing."""
        empty = Moments.empty(self._columns)
        all_columns = (*self._columns, *self._indicators.values())
        total = sum(self._parts[group].values(), empty)
        if not total.n:
            return Moments.empty(all_columns)
        level_moments = [
            self._parts[group].get(level, empty) for level in self._indicators
        ]
        counts = np.array([m.n for m in level_moments], float)
        cross_scatter = np.array(
            [m.n * (m.mean - total.mean) for m in level_moments]
        ).reshape(-1, len(self._columns))
        indicator_scatter = np.diag(counts) - np.outer(counts, counts / total.n)
        return Moments(
            all_columns,
            total.n,
            np.append(total.mean, counts / total.n),
            np.block(
                [[total.scatter, cross_scatter.T], [cross_scatter, indicator_scatter]]
            ),
            np.append(total.low, counts == total.n),
            np.append(total.high, counts > 0),
        )


def pairwise_correlations(
    rows: DataFrame, columns: Sequence[str]
) -> list[tuple[str, str, int, float | None]]:
    """Return ``(a, b, n, r)`` for every ordered pair of columns, over the n rows where both are non-null.

    Intended for a small number of columns. Rows are aggregated once per null pattern, and each pair merges the
    patterns in which both of its columns are non-null.
    """
    mask_sql = " + ".join(
        f"IF(`{name}` IS NULL, 0, {1 << bit})" for bit, name in enumerate(columns)
    )
    filled_df = rows.selectExpr(
        f"{mask_sql} AS pattern",
        *(f"coalesce(double(`{n}`), 0) AS `{n}`" for n in columns),
    )
    by_pattern = moments_by(filled_df, columns, "pattern")
    pairs = []
    for bit_a, a in enumerate(columns):
        for bit_b, b in enumerate(columns):
            matching = (
                moments
                for mask, moments in by_pattern.items()
                if mask >> bit_a & mask >> bit_b & 1
            )
            pair_moments = sum(matching, Moments.empty(columns))
            pairs.append((a, b, pair_moments.n, pair_moments.correlation(a, b)))
    return pairs


def _build_moments(columns: Sequence[str], column_stats: list[list]) -> Moments:
    counts, mean, covariance, low, high = (
        np.array(stat, dtype=float) for stat in zip(*column_stats)
    )
    # Merging partial aggregates introduces rounding error, so force exact values for constant columns.
    is_varying = high > low
    scatter = (
        (covariance + covariance.T) / 2 * counts[0] * np.outer(is_varying, is_varying)
    )
    return Moments(
        tuple(columns),
        int(counts[0]),
        np.where(is_varying, mean, low),
        scatter,
        low,
        high,
    )
