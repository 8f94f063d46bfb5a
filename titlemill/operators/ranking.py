"""Row numbers and running totals that avoid sorting a whole table or group in a single task.

Rows are partitioned into ordered slices, which are processed in parallel and then offset by the totals of
the preceding slices. The slices are materialized first because Spark resamples range boundaries each
time it runs a plan, and the per-slice results and the offsets must use the same boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlemill.runtime.scratch import materialize

SortOrder = Sequence[Column | str]


def add_row_numbers(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a 1-based bigint row number to a table of any size. ``order`` should end in a tie-breaker."""
    return _number_sorted_slices(
        rows.orderBy(*order), "spark_partition_id()", output_col
    )


def add_scan_row_numbers(scan: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based bigint row number to a file scan, ordered by file path and then position in the file."""
    return _number_sorted_slices(
        scan,
        "struct(_metadata.file_path, _metadata.file_block_start)",
        output_col,
        compact=True,
    )


def add_rank(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Prepend a 1-based rank column, ``place``. Only for results of bounded size, such as one row per year."""
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_k(
    rows: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows and their ``place``, overall or per group. Tasks emit up to ``k`` rows per group."""
    if not by:
        return add_rank(rows.orderBy(*order).limit(k), order)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.select(rank.alias("place"), "*").filter(f"place <= {k}")


def add_running_total(
    rows: DataFrame, group_col: str, order: str, weight_col: str
) -> DataFrame:
    """Add the cumulative sum of ``weight_col`` within each group (``reached``) and the group's ``total``.

    ``order`` must be unique within a group.
    """
    partitioned = rows.repartitionByRange(group_col, order)
    sliced = materialize(
        partitioned.selectExpr(
            "*", f"struct({group_col}, spark_partition_id() AS part) AS slice"
        )
    )
    slice_stats = sliced.groupBy("slice").agg(
        F.sum(weight_col).alias("size"), F.expr(f"slice.{group_col} AS owner")
    )
    totals = slice_stats.withColumn(
        "total", F.sum("size").over(Window.partitionBy("owner"))
    )
    slice_window = (
        Window.partitionBy("slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("in_slice", F.sum(weight_col).over(slice_window))
        .join(_compute_slice_offsets(totals, ["owner"]), "slice")
        .selectExpr(*rows.columns, "earlier + in_slice AS reached", "total")
    )


def _number_sorted_slices(
    rows: DataFrame, slice_expr: str, output_col: str, compact: bool = False
) -> DataFrame:
    """Number rows that are already sorted within each slice. Each slice must be read by a single task."""
    indexed = rows.selectExpr(
        "*", f"{slice_expr} AS slice", "monotonically_increasing_id() AS serial"
    )
    sliced = materialize(indexed, compact)
    slice_stats = sliced.groupBy("slice").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    # Safe to broadcast: one row per task or file split, no more than Spark already tracks to run the job.
    with_offsets = sliced.join(
        F.broadcast(_compute_slice_offsets(slice_stats)), "slice"
    )
    return with_offsets.selectExpr(
        *(f"`{name}`" for name in rows.columns),
        f"earlier + serial - first_serial + 1 AS {output_col}",
    )


def _compute_slice_offsets(slice_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace ``size`` with ``earlier``, the total size of the preceding slices. A group has one row per task."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_stats.withColumn(
        "earlier", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    ).drop("size")
