"""Scratch space on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from titlemill.runtime import filesystem
from titlemill.runtime.session import run_concurrently, is_local, create_small_df

PARQUET_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder, cleanup = filesystem.make_temporary_folder(spark, get_scratch_root(spark))
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so they do not accumulate during long runs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def resolve_output_folder(
    spark: SparkSession, output: str | None, *subfolders: str
) -> str:
    """Return a job's output path under ``output``, or under a new scratch folder if none is given."""
    return filesystem.join(output or create_scratch_folder(spark), *subfolders)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so they are computed only once.

    This truncates the lineage, survives executor loss, and enables column pruning in later passes.
    ``compact`` uses slightly slower but much stronger compression, which is worthwhile for copies of entire feeds.
    """
    spark = rows.sparkSession
    path = filesystem.join(create_scratch_folder(spark), "rows")
    rows.write.parquet(path, compression=PARQUET_CODEC if compact else None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_partitioned(
    rows: DataFrame, partition_column: str, num_partitions: int
) -> list[DataFrame]:
    """Materialize ``rows`` in one pass and return a DataFrame per zero-based index in ``partition_column``.

    Spark then has a separate size estimate for each partition and can broadcast the small ones.
    """
    spark = rows.sparkSession
    schema = rows.drop(partition_column).schema
    path = filesystem.join(create_scratch_folder(spark), "rows")
    rows.write.partitionBy(partition_column).parquet(path)
    written_partitions = filesystem.list_names(spark, path)

    def read_partition(subfolder: str) -> DataFrame:
        if subfolder not in written_partitions:
            return create_small_df(spark, [], schema.toDDL())
        return spark.read.schema(schema).parquet(filesystem.join(path, subfolder))

    return [
        read_partition(f"{partition_column}={index}") for index in range(num_partitions)
    ]
