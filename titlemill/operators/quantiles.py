"""Exact quantiles and box plot statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here they stay distributed:
values are counted and ranked by cumulative count, and only those adjacent to a target rank
contribute to the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double
from titlemill.operators.joins import lookup_join
from titlemill.operators.ranking import add_running_total
from titlemill.runtime.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


class Distribution:
    """Distribution of a column's non-null values as doubles, overall or per group. All-null groups are omitted.

    The constructor materializes the value counts, so the methods do not rescan ``rows``.
    """

    def __init__(self, rows: DataFrame, value_col: str, by: Sequence[str] = ()):
        self._by = [f"grp.{name} AS {name}" for name in by]
        group_expr = f"struct({', '.join(by)})" if by else "0"
        values = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
            f"{group_expr} AS grp", f"double({value_col}) AS value"
        )
        value_counts = values.groupBy("grp", "value").agg(F.count("*").alias("weight"))
        self._values = add_running_total(value_counts, "grp", "value", "weight")

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each group's size ``n`` and each named quantile p, interpolated at position p(n - 1)."""
        return self._quantiles(probabilities).selectExpr(*self._by, "n", *probabilities)

    def fences(self) -> DataFrame:
        """Return each group's outlier thresholds (Tukey fences) as ``fence_low`` and ``fence_high``."""
        return self._fences().selectExpr(*self._by, "fence_low", "fence_high")

    def box(self) -> DataFrame:
        """Return each group's ``n``, quartiles, whiskers (min and max within the fences) and ``outliers`` count.

        Without grouping columns, the result has exactly one row, even if there are no values.
        """
        values = lookup_join(self._values, self._fences(), "grp")
        within_fences = "value BETWEEN fence_low AND fence_high"
        stat_exprs = {
            "n": "coalesce(sum(weight), 0)",
            **{name: f"max({name})" for name in QUARTILES},
            "whisker_low": f"min(value) FILTER (WHERE {within_fences})",
            "whisker_high": f"max(value) FILTER (WHERE {within_fences})",
            "outliers": f"coalesce(sum(weight) FILTER (WHERE NOT {within_fences}), 0)",
        }
        grouped = values.groupBy("grp") if self._by else values.groupBy()
        box_stats = grouped.agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in stat_exprs.items())
        )
        return box_stats.selectExpr(*self._by, *stat_exprs)

    def _quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        def build_value_expr(position: str) -> str:
            return f"min(value) FILTER (WHERE reached > {position})"

        def build_quantile_expr(probability: float) -> str:
            position, group_position = (
                f"{sql_double(probability)} * ({n} - 1)"
                for n in ("total", "max(total)")
            )
            lower = build_value_expr(f"floor({position})")
            upper = build_value_expr(f"ceil({position})")
            return f"{lower} + ({upper} - {lower}) * ({group_position} - floor({group_position}))"

        quantile_exprs = [
            F.expr(f"{build_quantile_expr(p)} AS {name}")
            for name, p in probabilities.items()
        ]
        return self._values.groupBy("grp").agg(
            F.max("total").alias("n"), *quantile_exprs
        )

    def _fences(self) -> DataFrame:
        """Materialize the fences so Spark knows their size and, if they are small, avoids shuffling the values."""
        margin = f"{sql_double(IQR_MULTIPLIER)} * (q3 - q1)"
        fence_exprs = f"q1 - {margin} AS fence_low", f"q3 + {margin} AS fence_high"
        return materialize(
            self._quantiles(QUARTILES).selectExpr("grp", *QUARTILES, *fence_exprs)
        )
