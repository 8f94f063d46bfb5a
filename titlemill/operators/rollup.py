"""Aggregation of many-to-many relations into per-parent counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.frames import union_all

TASK_VALUES = 1_000_000


@dataclass(frozen=True)
class Relation:
    """Links from parents to a ``member``. ``counts`` maps each output column to a SQL condition on the links."""

    links: DataFrame
    member: str
    counts: Mapping[str, str]


def count_members(
    parents: DataFrame, key: str, relations: Sequence[Relation]
) -> DataFrame:
    """Add the distinct member count for each condition to ``parents``, which must have one row per key.

    Joining the relations first would cause fan-out. Each is instead deduplicated by parent and member,
    which distributes even a heavily skewed parent across all tasks. Those rows are aggregated
    in one shuffle and joined to the parents once. Parents without links get 0.
    """
    count_cols = [name for relation in relations for name in relation.counts]
    member_flags = union_all(_flag_members(relation, key) for relation in relations)
    counts = member_flags.groupBy(key).agg(
        *(F.count_if(name).alias(name) for name in count_cols)
    )
    return parents.join(counts, key, "left").selectExpr(
        *parents.columns, *(f"coalesce({name}, 0) AS {name}" for name in count_cols)
    )


def count_distinct_per_column(
    rows: DataFrame, by: Sequence[str], counts: Mapping[str, str], size: int
) -> DataFrame:
    """Count distinct values per group in columns of the same type. ``counts`` maps output names to input columns.

    By default Spark would aggregate the values in the tasks that produce ``rows``, however many each emits. Instead,
    they are repartitioned based on the estimated row count ``size``, so a task holds about ``TASK_VALUES`` at any scale.
    """
    values = rows.select(
        *by, F.posexplode(F.array(*counts.values())).alias("column_no", "value")
    )
    num_partitions = max(
        math.ceil(len(counts) * size / TASK_VALUES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    distinct_values = values.repartition(num_partitions, *values.columns).distinct()
    count_exprs = (
        F.expr(f"count(value) FILTER (WHERE column_no = {i}) AS {name}")
        for i, name in enumerate(counts)
    )
    return distinct_values.groupBy(*by).agg(*count_exprs)


def _flag_members(relation: Relation, key: str) -> DataFrame:
    flags = [
        F.bool_or(F.expr(condition)).alias(name)
        for name, condition in relation.counts.items()
    ]
    links = relation.links.filter(f"{relation.member} IS NOT NULL")
    return links.groupBy(key, relation.member).agg(*flags).drop(relation.member)
