"""Spark session helpers: session creation, small DataFrames, caching and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning for these jobs. None of these settings affects results.
SPARK_CONF = {
    # Link rows hold only a few IDs, so even a small shuffle partition has many rows to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs run many similar stages, which can reuse generated code that is already JIT-compiled.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_THREADS = 16


def start_session(app_name: str = "titlemill") -> SparkSession:
    """Get or create a session with ``SPARK_CONF``. Master, memory and paths come from Spark's own configuration."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a callable to a thread pool, inheriting the caller's Spark job properties.

    Concurrent Spark actions keep the cluster busy while straggler tasks finish. On exit, the block waits
    for all calls and then raises the first error in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_THREADS) as pool:

        def submit(func: Callable, *args: Any) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(func), *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent callables concurrently and return their results in input order."""
    with side_by_side(spark) as submit:
        futures = [submit(func) for func in funcs]
    return [future.result() for future in futures]
