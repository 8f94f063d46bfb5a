"""Helpers for reading corpus tables, building row keys and materializing intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.runtime import filesystem
from titlemill.runtime.scratch import create_scratch_folder, scratch_scope
from titlemill.runtime.shipping import ship_package

# Composite document key: the id, plus a text hash that distinguishes rows with a duplicate or null id.
ROW_KEY_COLUMNS = ["key", "variant"]

MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPARTITION_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(filesystem.join(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning it for parallelism if it is a single file too small for Spark to split."""
    docs = read_table(spark, folder, "documents")
    if len(docs.inputFiles()) == 1:
        size = filesystem.size_in_bytes(
            spark, filesystem.join(folder, "documents.parquet")
        )
        if 2 * _REPARTITION_BYTES <= size <= _ROW_GROUP_BYTES:
            return docs.repartition(
                min(size // _REPARTITION_BYTES, spark.sparkContext.defaultParallelism),
                "doc_id",
            )
    return docs


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap Arrow batches at 8 MB, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> list[Column]:
    """Return non-null expressions for ``ROW_KEY_COLUMNS``. Rows with the same id and text share a key."""
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("key"),
        F.hash(F.xxhash64(F.isnull("doc_id"), text_or_empty())).alias("variant"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY_COLUMNS`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def bounded_sample(rows: DataFrame, by: Column, size: int, total: int) -> DataFrame:
    """Sample about ``size`` of the ``total`` rows by hashing ``by``. Return all rows if ``total <= size``."""
    return (
        rows
        if total <= size
        else rows.filter(F.pmod(F.xxhash64(by), F.lit(total)) < size)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a compressed scratch table and read it back, so it is computed once and survives executor loss."""
    return _write(rows, create_scratch_folder(rows.sparkSession))


def stashed(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return _write(step(rows, *args, **kwargs), folder)

    return wrapper


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, cleaning up shuffle files because they can be as large as the corpus."""
    spark = rows.sparkSession
    path = filesystem.join(folder, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
