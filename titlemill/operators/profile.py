"""Data profiling: missing values, sample rows and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.functions.parsing import nan_to_null
from titlemill.functions.text import null_tokens
from titlemill.operators.quantiles import Distribution
from titlemill.operators.ranking import top_k


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and counts of nulls, missing-value markers and present values."""
    count_exprs = [F.count("*").alias("row_count")]
    column_profiles = []
    for position, (name, data_type) in enumerate(rows.dtypes, start=1):
        count_exprs.append(F.count(f"`{name}`").alias(f"filled_{position}"))
        count_exprs.append(
            F.count(_null_if_nan(name, data_type)).alias(f"present_{position}")
        )
        column_profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr(f"{position} AS column_no"),
                F.expr(f"'{data_type}' AS data_type"),
                F.expr("row_count"),
                F.expr(f"row_count - filled_{position} AS null_count"),
                F.expr(f"filled_{position} - present_{position} AS marker_count"),
                F.expr(f"present_{position} AS present_count"),
            )
        )
    return rows.agg(*count_exprs).select(F.inline(F.array(*column_profiles)))


def preview_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, each as a row number (``place``) and a JSON ``record``."""
    record = F.to_json(
        F.struct(*(f"`{name}`" for name in rows.columns)), {"ignoreNullFields": "false"}
    )
    return top_k(rows, order, n).select("place", record.alias("record"))


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, exact quartiles, min and max. Reads ``rows`` twice."""
    summary_structs = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS n, avg(double({name})) AS mean,
            stddev_samp(double({name})) AS std, double(min({name})) AS min_value, double(max({name})) AS max_value)"""
        for name in columns
    )
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    values = rows.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    quartiles = Distribution(values, "value", ["column_name"]).quantiles(
        {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return (
        rows.selectExpr(f"inline(array({summary_structs}))")
        .join(quartiles.drop("n"), "column_name", "left")
        .select(
            "column_name",
            "n",
            "mean",
            "std",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        )
    )


def _null_if_nan(name: str, data_type: str) -> Column:
    if data_type == "string":
        return null_tokens(name)
    return (
        nan_to_null(name) if data_type in ("double", "float") else F.expr(f"`{name}`")
    )
