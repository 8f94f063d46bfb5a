"""Aggregations for charts: grid counts, histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.binning import EqualWidthBins, sql_double
from titlemill.operators.quantiles import Distribution
from titlemill.runtime.session import create_small_df


def get_value_ranges(df: DataFrame, *columns: str) -> dict[str, tuple[float, float]]:
    """Return ``(min, max)`` for each column, or ``(0, 0)`` if it has no non-null values."""
    ranges = df.agg(
        *(
            F.expr(f"array(coalesce(min({c}), 0), coalesce(max({c}), 0))")
            for c in columns
        )
    ).first()
    return {column: (low, high) for column, (low, high) in zip(columns, ranges)}


def count_grid_cells(
    df: DataFrame, axes: Mapping[str, EqualWidthBins], count_col: str
) -> DataFrame:
    """Count the rows in each non-empty grid cell, with one ``<column>_bin`` column per axis."""
    bin_cols = [
        bins.number_of(column).alias(f"{column}_bin") for column, bins in axes.items()
    ]
    return df.groupBy(*bin_cols).agg(F.count("*").alias(count_col))


def histogram(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return ``bin_no``, ``bin_low``, ``bin_high`` and a count for every bin, including empty bins.

    The bin width is the smaller of the Freedman-Diaconis and Sturges widths.
    """
    spark = df.sparkSession
    stats = (
        Distribution(df, column)
        .quantiles({"low": 0, "q1": 0.25, "q3": 0.75, "high": 1})
        .first()
    )
    if stats is None:
        return create_small_df(
            spark,
            [],
            f"bin_no int, bin_low double, bin_high double, {count_col} bigint",
        )
    num_bins = 1 + math.log2(stats.n)
    if stats.q3 > stats.q1:
        num_bins = max(
            num_bins,
            (stats.high - stats.low) * math.cbrt(stats.n) / (2 * (stats.q3 - stats.q1)),
        )
    bins = EqualWidthBins(
        stats.low, stats.high, math.ceil(num_bins) if stats.high > stats.low else 1
    )

    binned_df = df.filter(f"{column} IS NOT NULL").select(
        bins.number_of(column).alias("bin_no"), F.expr("1 AS hit")
    )
    all_bins_df = spark.range(1, bins.count + 1).selectExpr(
        "int(id) AS bin_no", "0 AS hit"
    )
    counts_df = (
        binned_df.union(all_bins_df)
        .groupBy("bin_no")
        .agg(F.sum("hit").alias(count_col))
    )
    edges = bins.edge("bin_no - 1").alias("bin_low"), bins.edge("bin_no").alias(
        "bin_high"
    )
    return counts_df.select("bin_no", *edges, count_col)


def kernel_density(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at evenly spaced ``x`` over the value range, with Scott's bandwidth.

    Every value contributes to every grid point, but each task shuffles only one partial sum per point. The
    result is empty if there are fewer than two distinct values.
    """
    spark = df.sparkSession
    non_null_df = df.filter(f"{column} IS NOT NULL")
    n, stddev, low, high = non_null_df.agg(
        F.count(column), F.stddev_samp(column), F.min(column), F.max(column)
    ).first()
    if n < 2 or low == high:
        return create_small_df(spark, [], "point_no int, x double, density double")
    grid = EqualWidthBins(low, high, num_points - 1)
    bandwidth = stddev * n**-0.2

    kernels_df = (
        non_null_df.selectExpr(
            column, f"explode(sequence(0, {grid.count})) AS point_no"
        )
        .withColumn("x", grid.edge("point_no"))
        .selectExpr(
            "point_no",
            f"exp(-0.5D * pow((x - {column}) / {sql_double(bandwidth)}, 2)) AS kernel",
        )
    )
    density = F.expr(
        f"sum(kernel) / {sql_double(n * bandwidth * math.sqrt(2 * math.pi))} AS density"
    )
    density_df = kernels_df.groupBy("point_no").agg(density)
    return density_df.select("point_no", grid.edge("point_no").alias("x"), "density")
