"""Group and sum NumPy data in Spark, packing many values into each row instead of using one row per value."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.llm.arrays import to_binary_array, to_ragged, run_start_mask

PACKED_BUCKET_SCHEMA = "bucket int, records binary"

_VALUES_PER_BUCKET = 2048


def pack_buckets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack each bucket's records, in input order, into one binary value. The result has ``PACKED_BUCKET_SCHEMA``."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    packed = to_binary_array(
        records.take(order), np.diff(bucket_starts, append=len(order))
    )
    return pa.record_batch(
        {"bucket": buckets[bucket_starts].astype(np.int32), "records": packed}
    )


def unpack_buckets(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack rows produced by ``pack_buckets`` into a flat array of records."""
    return to_ragged(packed["records"], dtype)[0]


def pack_partial_sum(values: np.ndarray) -> pa.RecordBatch:
    """Pack one task's partial sum for aggregation by ``total``."""
    return pack_buckets(
        values.astype(np.float64).ravel(), np.arange(values.size) // _VALUES_PER_BUCKET
    )


def total(partial_sums: DataFrame, *shape: int) -> np.ndarray:
    """Sum same-shaped arrays element-wise. Buckets are reduced on the executors, so only one array is collected."""
    result = np.zeros(math.prod(shape))
    for bucket, records in (
        partial_sums.repartition("bucket")
        .mapInArrow(_merge_partial_sums, PACKED_BUCKET_SCHEMA)
        .collect()
    ):
        result[bucket * _VALUES_PER_BUCKET : (bucket + 1) * _VALUES_PER_BUCKET] = (
            np.frombuffer(records)
        )
    return result.reshape(shape)


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for bucket, records in zip(
            batch["bucket"].to_pylist(), batch["records"], strict=True
        ):
            sums[bucket] = sums.get(bucket, 0) + np.frombuffer(records.as_buffer())
    if sums:
        yield pack_buckets(
            np.concatenate(list(sums.values())),
            np.repeat(list(sums), [len(values) for values in sums.values()]),
        )
