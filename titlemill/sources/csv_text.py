"""Parse entire CSV files stored in a string column into records and cells.

Spark's CSV reader requires files to share a header, and ``from_csv`` parses a single record. Each upload
has its own header, so uploads are tokenized with two regular expressions instead. All quantifiers are
possessive, which keeps matching linear and non-recursive regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NON_EMPTY_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_files(files_df: DataFrame, content_column: str = "content") -> DataFrame:
    """Replace ``content_column`` with an array of ``header`` cells and an array of unparsed data ``records``.

    Empty lines are skipped. A file with no records at all has a null header.
    """
    lines_df = files_df.withColumn(
        "lines",
        F.regexp_extract_all(content_column, F.lit(_NON_EMPTY_RECORD_PATTERN), 0),
    )
    return lines_df.withColumns(
        {
            "header": split_cells("get(lines, 0)"),
            "records": F.expr("slice(lines, 2, greatest(size(lines), 0))"),
        }
    ).drop(content_column, "lines")


def split_records(
    files_df: DataFrame, content_column: str = "content", keep_empty: bool = False
) -> DataFrame:
    """Explode each file into one row per data record, with ``header``, a 1-based ``record_no`` and ``cells``.

    With ``keep_empty``, a file with no data records produces one row with null ``cells``.
    """
    explode_expr = F.posexplode_outer("records").alias("record_no", "record")
    records_df = (
        split_files(files_df, content_column).select("*", explode_expr).drop("records")
    )
    if not keep_empty:
        records_df = records_df.filter("record IS NOT NULL")
    return records_df.withColumns(
        {"record_no": F.expr("record_no + 1"), "cells": split_cells("record")}
    ).drop("record")


def get_cell_by_header(name: str) -> Column:
    """Return the cell for the first header that exactly matches ``name``, or null if there is no such cell."""
    return F.expr(f"get(cells, CAST(array_position(header, '{name}') AS INT) - 1)")


def split_cells(record_expr: str) -> Column:
    """Split the CSV record produced by the SQL expression ``record_expr`` into an array of unquoted cells."""
    unquote_expr = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return F.expr(f"""transform(
            regexp_extract_all(concat(',', {record_expr}), r',({_CELL_PATTERN})', 1),
            cell -> IF(startswith(cell, '"') AND endswith(cell, '"'), {unquote_expr}, cell)
        )""")
