"""Deduplication by key, and merging batches into keyed tables.

Rows are selected with ``min_by`` and ``max_by`` instead of a window. These partially aggregate before the shuffle,
so a key with a billion duplicates shuffles one row per task, and unused columns are pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.operators.joins import lookup_join, prefilter_by_keys


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, apart: str = ""
) -> DataFrame:
    """Return the row with the lowest ``order``, a SQL expression, for each key. Tied rows must be identical.

    Rows that match the condition ``apart`` bypass deduplication, which avoids a second scan to retain them.
    """
    return _pick_per_key(rows, keys, order, apart, "min_by")


def first_per_key_with_count(
    rows: DataFrame, keys: Sequence[str], order: str, count_col: str
) -> DataFrame:
    """Like ``first_per_key``, but add each key's row count as ``count_col``. ``order`` must be a column name.

    Use this when all columns are needed: ``order`` is shuffled once per row instead of once per column.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.groupBy(*keys).agg(F.count("*").alias(count_col))
    row_struct = F.when(
        F.isnotnull(order),
        F.struct(order, *(name for name in value_cols if name != order)),
    )
    # Put string keys first: task output is sorted by the grouping keys, and runs of equal strings compress well.
    dtypes = dict(rows.dtypes)
    grouped = rows.groupBy(*sorted(keys, key=lambda key: dtypes[key] != "string"))
    first_rows = grouped.agg(
        F.min(row_struct).alias("first_row"), F.count("*").alias(count_col)
    )
    return first_rows.select(
        *keys, *(f"first_row.{name}" for name in value_cols), count_col
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, apart: str = ""
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order``."""
    return _pick_per_key(rows, keys, order, apart, "max_by")


def last_new_version(
    rows: DataFrame, keys: Sequence[str], order: str, apart: str = ""
) -> DataFrame:
    """Return the version with the latest first occurrence for each key: A, B, A gives B.

    A version is identified by all columns except ``order``.
    """
    versions = first_per_key(
        rows, [name for name in rows.columns if name != order], order, apart
    )
    return last_per_key(versions, keys, order, apart)


def deduplicate_sparse(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``deduplicate``, one of the functions above, to wide rows with few duplicates that are cheap to rescan.

    Rows with a unique key need no deduplication, so for most of them only the key is shuffled.
    """
    key_flags = rows.groupBy(*keys).agg(
        F.expr(f"sum(IF({order} IS NULL, 2, 1)) > 1 AS is_open")
    )
    candidate_keys = key_flags.filter("is_open").select(*keys)
    return deduplicate(prefilter_by_keys(rows, candidate_keys)).unionByName(
        prefilter_by_keys(rows, candidate_keys, rest=True)
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with rows inserted or replaced by key from ``batch``, which must have one row per key."""
    return filter_new_keys(target, batch, keys).unionByName(batch)


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    return rows.join(existing.select(*keys), list(keys), "left_anti").selectExpr(
        *rows.columns
    )


def filter_matching_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a keyed table to the keys in ``batch``. If the batch is small, the table is scanned but not shuffled."""
    return rows.join(batch.select(*keys), list(keys), "left_semi")


def filter_new_or_newer(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the rows of ``batch`` (one per key) that are new or have a higher ``order`` than the target row."""
    existing = filter_matching_keys(target, batch, keys).selectExpr(
        *keys, f"{order} AS stored_order"
    )
    joined = batch.join(existing, list(keys), "left")
    return joined.filter(f"stored_order IS NULL OR {order} > stored_order").drop(
        "stored_order"
    )


def classify_changes(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of ``batch`` with the effect of upserting it into ``target``.

    ``outcome`` is ``inserted``, ``updated`` or ``unchanged``, and ``changed_columns`` counts the target
    columns that an update changes. Comparisons are exact and null-safe.
    """
    value_cols = [name for name in target.columns if name not in keys]
    existing = target.selectExpr(*keys, f"struct({', '.join(value_cols)}) AS before")
    change_count_expr = " + ".join(
        f"int(NOT ({name} <=> before.{name}))" for name in value_cols
    )
    outcome_expr = "CASE WHEN before IS NULL THEN 'inserted' WHEN changed_columns > 0 THEN 'updated' ELSE 'unchanged' END"
    return (
        batch.join(existing, list(keys), "left")
        .withColumn(
            "changed_columns", F.expr(f"IF(before IS NULL, 0, {change_count_expr})")
        )
        .withColumn("outcome", F.expr(outcome_expr))
        .drop("before")
    )


def apply_corrections(rows: DataFrame, corrections: DataFrame, key: str) -> DataFrame:
    """Overwrite values with ``corrections``, which must have one row per key. Unmatched corrections are ignored."""
    value_cols = [name for name in corrections.columns if name != key]
    patches = corrections.selectExpr(key, f"struct({', '.join(value_cols)}) AS patch")
    patched_cols = {
        name: F.expr(f"IF(patch IS NULL, {name}, patch.{name})") for name in value_cols
    }
    return (
        rows.join(patches, key, "left")
        .withColumns(patched_cols)
        .selectExpr(*rows.columns)
    )


def backfill(rows: DataFrame, source: DataFrame, on: str, column: str) -> DataFrame:
    """Fill nulls in ``column`` with its minimum in ``source`` per join key, returning only the matched null rows."""
    min_values = source.groupBy(on).agg(F.min(column).alias(column))
    return lookup_join(
        rows.filter(f"{column} IS NULL").drop(column), min_values, on
    ).selectExpr(*rows.columns)


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, apart: str, agg_func: str
) -> DataFrame:
    agg_exprs = _build_pick_exprs(rows, keys, order, agg_func)
    if not apart:
        return rows.groupBy(*keys).agg(*agg_exprs)
    return (
        rows.groupBy(*keys, F.expr(f"IF({apart}, {order}, NULL) AS own_group"))
        .agg(*agg_exprs)
        .drop("own_group")
    )


def _build_pick_exprs(
    rows: DataFrame, keys: Sequence[str], order: str, agg_func: str
) -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}, {order}) AS {name}")
        for name in rows.columns
        if name not in keys
    ]
