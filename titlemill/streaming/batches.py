"""Micro-batch processing of incoming export files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.frames import union_all
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import scratch_scope
from titlemill.runtime.session import cached
from titlemill.sources.exports import Feed


@dataclass(frozen=True)
class MicroBatchConfig:
    """The maximum files per feed in a micro-batch, and the trigger interval, such as ``"1 minute"``.

    Without an ``interval``, a job processes the available files and exits; with one, it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_feed_stream(
    spark: SparkSession, source: str, feed: Feed, batch_config: MicroBatchConfig
) -> DataFrame:
    """Read the feed's Parquet files in ``source`` as a stream, using the declared schema."""
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(feed.schema).option("maxFileAge", "36500d")
    if batch_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", batch_config.files_per_batch)
    # Use a glob so that the path can be a single file, a folder of files, or not exist yet.
    return reader.parquet(filesystem.join(source, f"{{{feed.name}.parquet}}"))


def for_each_batch(
    streams: Sequence[DataFrame],
    process_batch: Callable[..., None],
    folder: str,
    batch_config: MicroBatchConfig,
) -> None:
    """Call ``process_batch(run, *dfs)`` with each stream's new rows, resuming from the checkpoint in ``folder``.

    The streams are unioned into one query, so they share a sequence of micro-batches. On restart, Spark
    replays the unfinished batch with the same files and the same ``run`` ID. Writes already committed
    under that ID are skipped, giving exactly-once results.
    """
    stream_names = [f"stream_{index}" for index in range(len(streams))]

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), scratch_scope():
            process_batch(
                f"batch-{batch_id}",
                *(
                    batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
                    for name in stream_names
                ),
            )

    combined_stream = union_all(
        stream.selectExpr(f"struct(*) AS {name}")
        for name, stream in zip(stream_names, streams)
    )
    trigger = (
        {"processingTime": batch_config.interval}
        if batch_config.interval
        else {"availableNow": True}
    )
    writer = combined_stream.writeStream.option(
        "checkpointLocation", filesystem.join(folder, "progress")
    )
    writer.foreachBatch(dispatch_batch).trigger(**trigger).start().awaitTermination()
