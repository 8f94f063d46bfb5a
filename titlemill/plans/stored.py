"""Jobs that run integrity checks and SQL queries against the stored warehouse.

If ``source`` contains raw exports, they are first loaded into a warehouse in ``output``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import (
    REASON_COLUMN,
    TableSpec,
    first_violation,
    mark_orphans,
)
from titlemill.operators.frames import union_with_label
from titlemill.plans.features import FEATURES, build_warehouse_features
from titlemill.plans.loads import open_warehouse
from titlemill.plans.schema import TABLES
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime.session import run_concurrently


def check_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count invalid, duplicate and orphaned rows in each table, since Parquet does not enforce constraints."""
    warehouse = open_warehouse(spark, source, output)
    counts = run_concurrently(
        spark, [partial(_check_integrity, warehouse, spec) for spec in TABLES]
    )
    return union_with_label(
        {spec.name: df for spec, df in zip(TABLES, counts)}, "table_name"
    )


def quarantine_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count quarantined rows by table and reason, with the first affected line number in the export.

    Incomplete links are counted per row and orphans once per link, as in ``link_load_funnel``.
    """
    warehouse = open_warehouse(spark, source, output)
    return (
        union_with_label(
            {spec.name: warehouse.set_aside(spec) for spec in TABLES}, "table_name"
        )
        .groupBy("table_name", REASON_COLUMN)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def run_sql(
    spark: SparkSession, source: str, statement: str, output: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement against the ten warehouse tables and the ``feature_anime`` view."""
    create_views(open_warehouse(spark, source, output))
    return spark.sql(statement)


def create_views(warehouse: Warehouse) -> None:
    """Create or replace a temporary view for each table and for ``feature_anime``.

    String columns use a case- and accent-insensitive collation, so ad hoc filters such as ``role = 'Studio'``
    match every variant.
    """
    tables = {spec.name: warehouse[spec].read() for spec in TABLES} | {
        FEATURES.name: build_warehouse_features(warehouse)
    }
    for name, df in tables.items():
        collated = {
            column: F.collate(column, "UNICODE_CI_AI")
            for column, dtype in df.dtypes
            if dtype == "string"
        }
        df.withColumns(collated).createOrReplaceTempView(name)


def _check_integrity(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    df = warehouse[spec].read()
    key_counts = df.groupBy(*spec.keys).agg(
        F.count("*").alias("n"),
        F.count(first_violation(spec)).alias("invalid"),
        F.expr(f"string(NULL) AS {REASON_COLUMN}"),
    )
    parent_keys = {parent.keys[0]: warehouse[parent].keys() for parent in spec.parents}
    return mark_orphans(key_counts, parent_keys, named=df).selectExpr(
        "coalesce(sum(n), 0) AS stored_rows",
        "coalesce(sum(invalid), 0) AS invalid_rows",
        "coalesce(sum(n - 1), 0) AS repeated_rows",
        f"coalesce(sum(n) FILTER (WHERE {REASON_COLUMN} IS NOT NULL), 0) AS orphan_rows",
    )
