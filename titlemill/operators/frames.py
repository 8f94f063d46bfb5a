"""Shaping, stacking and counting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Label = TypeVar("Label")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of ``frames``, matched by column name. Columns that a frame lacks are null in its rows."""
    return reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True), frames
    )


def union_with_label(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """``union_all`` with a first column ``label`` that names the frame each row came from."""
    return union_all(
        rows.select(F.lit(name).alias(label), "*") for name, rows in frames.items()
    )


def conform_to_schema(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Exactly the columns of ``types``, in that order and of those types. Absent ones are null."""
    if rows.dtypes == list(types.items()):
        return rows
    return rows.selectExpr(
        *(
            f"CAST({name if name in rows.columns else 'NULL'} AS {kind}) AS {name}"
            for name, kind in types.items()
        )
    )


def require_columns(rows: DataFrame, names: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` if ``rows``, which ``what`` describes, lack any of the named columns."""
    if missing := sorted(set(names) - set(rows.columns)):
        raise ValueError(f"{what} lacks the columns {', '.join(missing)}")


def count_rows(frames: Mapping[Label, DataFrame]) -> dict[Label, int]:
    """The number of rows of each frame, counted in a single job."""
    numbered = union_all(
        rows.selectExpr(f"{index} AS frame")
        for index, rows in enumerate(frames.values())
    )
    counts = dict(numbered.groupBy("frame").count().collect())
    return {label: counts.get(index, 0) for index, label in enumerate(frames)}
