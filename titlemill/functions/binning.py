"""Binning of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def bucketize(name: str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the first edge greater than the value. Other values and nulls get the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one label more than it has edges")
    cases = [
        F.when(F.expr(f"`{name}` < {edge}"), F.lit(label))
        for edge, label in zip(edges, labels)
    ]
    return F.coalesce(*cases, F.lit(labels[-1]))


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins from ``low`` to ``high``, numbered from 1.

    Each bin includes its lower edge; the last also includes its upper edge. A zero-width range maps all values to bin 1.
    """

    low: float
    high: float
    count: int

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count

    def number_of(self, name: str) -> Column:
        """Return the bin number for each value of the named column."""
        if self.width == 0:
            return F.lit(1)
        bin_index = (
            f"floor((`{name}` - {sql_double(self.low)}) / {sql_double(self.width)})"
        )
        return F.expr(f"CAST(least({bin_index} + 1, {self.count}) AS INT)")

    def edge(self, index_sql: str) -> Column:
        """Return the bin edge at the index given as a SQL expression: ``low`` for 0, ``high`` for ``count``."""
        edge_sql = f"{sql_double(self.low)} + ({index_sql}) * {sql_double(self.width)}"
        return F.expr(
            f"IF(({index_sql}) = {self.count}, {sql_double(self.high)}, {edge_sql})"
        )
