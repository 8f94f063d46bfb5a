"""Approximate aggregations using fixed-size sketches, for tables too large to count exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches are first merged in batches of this many scan tasks, so that no single task has to merge them all.
_TASKS_PER_MERGE = 1_000


def approximate_percentiles(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the group size ``n`` and percentile per group and ``pct``. Rank error is at most ``n / accuracy``."""
    percentiles_sql = ", ".join(map(str, percentiles))
    probabilities_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    estimates = rows.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        F.expr(
            f"percentile_approx({value_col}, array({probabilities_sql}), {accuracy}) AS found"
        ),
    )
    exploded = estimates.selectExpr(
        *by,
        "n",
        f"inline(arrays_zip(array({percentiles_sql}), found)) AS (pct, {value_col})",
    )
    return exploded.select(*by, "pct", "n", value_col)


def heavy_hitters(
    rows: DataFrame, value_col: str, by: Sequence[str], support: float
) -> DataFrame:
    """Find every value that makes up at least a fraction ``support`` of its group's ``column_rows``.

    Values below half of that threshold are never returned. The error in ``approx_rows`` is at most
    ``support / 4`` of ``column_rows``. Only sketches are shuffled, never raw values.
    """
    # A frequent-items sketch that tracks m items has an error below 3.5 / m of the row count.
    max_items_tracked = math.ceil(3.5 / (support / 4))
    values = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partial_sketches = values.groupBy(*by, F.expr(f"task DIV {_TASKS_PER_MERGE}")).agg(
        F.count("*").alias("part_rows"),
        F.expr(f"approx_top_k_accumulate({value_col}, {max_items_tracked}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / support)}) AS top"
    return (
        partial_sketches.groupBy(*by)
        .agg(F.sum("part_rows").alias("column_rows"), F.expr(top_k_expr))
        .selectExpr(*by, f"inline(top) AS ({value_col}, approx_rows)", "column_rows")
        .filter(f"approx_rows >= column_rows * {0.75 * support}")
    )
