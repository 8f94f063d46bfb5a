"""Table definitions and validation checks that emulate database constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.operators.joins import flag_known_keys, unknown_ids
from titlemill.runtime.session import run_concurrently

# Column holding a row's rejection reason. Null for valid rows.
REASON_COLUMN = "reason"


class ConstraintError(ValueError):
    """Raised when rows violate a table's constraints and the caller chose to fail rather than skip them."""


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key. ``parents`` are the tables its foreign keys reference, using the same column names."""

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    parents: tuple[TableSpec, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def fields(**column_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from ``name="type"`` keyword arguments."""
    return tuple(Field(name, dtype) for name, dtype in column_types.items())


def first_violation(spec: TableSpec) -> Column:
    """Return each row's first constraint violation, such as ``title: too_long``, or null if the row is valid."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}: {reason}'"
        for name, reason, condition in _iter_constraint_rules(spec)
    )
    return F.expr(f"CASE {branches} END")


def first_missing_violation(*columns: str) -> Column:
    """Return ``first_violation`` with only NOT NULL constraints on the given columns."""
    return first_violation(
        TableSpec("", tuple(Field(name, required=True) for name in columns), keys=())
    )


def all_violations(spec: TableSpec) -> Column:
    """Return an array with a ``(column_name, reason, found_length)`` struct for each constraint a row violates."""
    violation_exprs = []
    for name, reason, condition in _iter_constraint_rules(spec):
        length_expr = f"length({name})" if reason == "too_long" else "CAST(NULL AS INT)"
        struct_expr = f"named_struct('column_name', '{name}', 'reason', '{reason}', 'found_length', {length_expr})"
        violation_exprs.append(f"IF({condition}, {struct_expr}, NULL)")
    return F.expr(f"array_compact(array({', '.join(violation_exprs)}))")


def mark_orphans(
    df: DataFrame, parents: Mapping[str, DataFrame], named: DataFrame | None = None
) -> DataFrame:
    """Set ``reason`` on rows with a foreign key missing from its parent table, preserving any existing reason.

    ``parents`` maps each foreign key column to its parent table, in which that key must be unique.

    ``named`` is an optional table that is cheap to scan and contains every id in ``df``. If given, only its
    distinct ids are checked against the parents, which may then contain duplicates. ``df`` is joined to the
    unknown ids instead, which avoids a shuffle when there are few of them.
    """
    lookup_dfs = list(parents.values())
    if named is not None:
        lookup_dfs = run_concurrently(
            df.sparkSession,
            [partial(unknown_ids, named, parents[key], key) for key in parents],
        )
    for key, lookup_df in zip(parents, lookup_dfs):
        is_orphan = "NOT is_listed" if named is None else f"is_listed OR {key} IS NULL"
        reason = F.expr(
            f"coalesce({REASON_COLUMN}, IF({is_orphan}, '{key}: unknown', NULL))"
        )
        df = (
            flag_known_keys(df, lookup_df, key, "is_listed")
            .withColumn(REASON_COLUMN, reason)
            .drop("is_listed")
        )
    return df


def _iter_constraint_rules(spec: TableSpec) -> Iterator[tuple[str, str, str]]:
    """Yield the column name, rejection reason and SQL violation condition for each constraint."""
    for field in spec.fields:
        name = field.name
        if field.required:
            yield name, "required", f"{name} IS NULL"
        if field.max_length is not None:
            yield name, "too_long", f"length({name}) > {field.max_length}"
        if field.type.startswith("decimal"):
            yield name, "out_of_range", f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"
