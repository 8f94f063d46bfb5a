"""Versioned Parquet outputs that are fully replaced on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlemill.sources.versions import VersionedFolder


def save_parquet(
    rows: DataFrame, folder: str, *apart_by: str, run: str = ""
) -> DataFrame:
    """Write ``rows`` as a new version of ``folder``, partitioned by the ``apart_by`` columns, and read them back."""
    with VersionedFolder(rows.sparkSession, folder).writing(run=run) as path:
        rows.write.partitionBy(*apart_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest version written by ``save_parquet``."""
    return spark.read.schema(schema).parquet(VersionedFolder(spark, folder).latest())
