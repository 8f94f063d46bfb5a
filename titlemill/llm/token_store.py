"""On-disk store of token ids, entropy-coded in independent blocks.

Each version of a store has three tables. They are written as Parquet, so Spark handles commits, splits and pruning
on any file system. A version becomes visible only once all three are complete.

- ``frequencies``: a single corpus-wide frequency table shared by all blocks.
- ``blocks``: files sorted by ``doc_id``. Each row holds a ``rans`` block of whole documents, their ids and
  lengths, and the block's token offset within its shard.
- ``shards``: the token count and global token offset of each write task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlemill.llm import arrays, rans
from titlemill.llm.corpus import (
    broadcast_if_small,
    doc_id,
    configure_workers,
    materialize,
)
from titlemill.llm.tokenizing import ID_TYPE
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import scratch_scope
from titlemill.sources.versions import VersionedFolder

BLOCK_TOKENS = 1 << 20

_ROW_GROUP_BYTES = 16 << 20
_TABLE_SCHEMAS = {
    "frequencies": "id int, frequency bigint",
    "blocks": "shard int, before bigint, tokens bigint, first_id bigint, last_id bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, block binary",
    "shards": "shard int, tokens bigint, shard_start bigint",
}


@dataclass(frozen=True)
class TokenStore:
    """A committed version of a token store."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        return cls(spark, VersionedFolder(spark, folder).latest())

    @classmethod
    def write(
        cls,
        tokens_df: DataFrame,
        folder: str,
        id_dtype: np.dtype = ID_TYPE,
        block_tokens: int = BLOCK_TOKENS,
    ) -> TokenStore:
        """Write the output of ``tokenize`` (``doc_id``, and ``ids`` of ``id_dtype``) as a new version of ``folder``.

        Rows are not deduplicated. Null ``doc_id`` values sort first, and ties are broken by the hash of the tokens.
        Null ``ids`` are treated as empty. A document longer than ``block_tokens`` produces an oversized block, and
        an empty DataFrame produces an empty store.
        """
        spark = tokens_df.sparkSession
        configure_workers(spark)
        with VersionedFolder(spark, folder).writing() as path, scratch_scope():
            store = cls(spark, path)
            tokens_df = materialize(
                tokens_df.select(
                    doc_id(),
                    F.expr("coalesce(ids, X'') AS ids"),
                    F.xxhash64("ids").alias("tie"),
                )
            )
            freq_table = rans.FrequencyTable.from_counts(
                _count_ids(tokens_df, id_dtype)
            )
            store._write_frequencies(freq_table)
            store._write_blocks(
                tokens_df.orderBy("doc_id", "tie").drop("tie"),
                freq_table,
                id_dtype,
                block_tokens,
            )
            preceding_window = Window.orderBy("shard").rowsBetween(
                Window.unboundedPreceding, -1
            )
            shards_df = store._shard_sizes().withColumn(
                "shard_start",
                F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0)),
            )
            shards_df.write.parquet(filesystem.join(path, "shards"))
        return store

    def frequency_table(self) -> rans.FrequencyTable:
        frequencies = self.part("frequencies").toArrow().sort_by("id")
        return rans.FrequencyTable(
            frequencies["frequency"].to_numpy().astype(np.uint64)
        )

    def read(self, doc_id_range: tuple[int, int] | None = None) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset) and ``ids`` of ``ID_TYPE``.

        If ``doc_id_range`` is given, return only documents in that inclusive range and decode only their segments.
        A missing file or a corrupt block raises ``CorruptDataError``.
        """
        configure_workers(self.spark)
        blocks_df = self.part("blocks")
        shards_df = self.part("shards")
        if not shards_df.join(
            self._shard_sizes(), ["shard", "tokens"], "left_anti"
        ).isEmpty():
            raise rans.CorruptDataError(
                f"The blocks in {self.path} do not add up to its shards"
            )
        if doc_id_range:
            blocks_df = blocks_df.filter(
                (F.col("last_id") >= doc_id_range[0])
                & (F.col("first_id") <= doc_id_range[1])
            )
        freq_table_bc = self.spark.sparkContext.broadcast(self.frequency_table())

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield _decode_documents(row, freq_table_bc.value, doc_id_range)

        joined_df = blocks_df.join(
            broadcast_if_small(shards_df.drop("tokens")), "shard"
        )
        joined_df = joined_df.selectExpr(
            "shard_start + before AS start", "doc_ids", "lengths", "block"
        )
        return joined_df.mapInArrow(
            decode_batches, "doc_id bigint, start bigint, ids binary"
        )

    def part(self, name: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            filesystem.join(self.path, name)
        )

    def _shard_sizes(self) -> DataFrame:
        return self.part("blocks").groupBy("shard").agg(F.sum("tokens").alias("tokens"))

    def _write_frequencies(self, freq_table: rans.FrequencyTable) -> None:
        ids = np.arange(len(freq_table.frequencies), dtype=np.int32)
        frequencies_df = self.spark.createDataFrame(
            pa.table({"id": ids, "frequency": freq_table.frequencies.astype(np.int64)})
        )
        frequencies_df.coalesce(1).write.parquet(
            filesystem.join(self.path, "frequencies")
        )

    def _write_blocks(
        self,
        sorted_df: DataFrame,
        freq_table: rans.FrequencyTable,
        id_dtype: np.dtype,
        block_tokens: int,
    ) -> None:
        freq_table_bc = self.spark.sparkContext.broadcast(freq_table)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for batch in batches:
                for start, end in arrays.iter_chunk_bounds(
                    batch["ids"], block_tokens * id_dtype.itemsize
                ):
                    row = _encode_documents(
                        batch.slice(start, end - start),
                        id_dtype,
                        freq_table_bc.value,
                        token_offset,
                    )
                    token_offset += row["tokens"][0].as_py()
                    yield row

        # Rows are megabytes each, so the writer must check the row group size after every row.
        options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.page.size.row.check.min": 1,
        }
        writer = sorted_df.mapInArrow(
            encode_batches, _TABLE_SCHEMAS["blocks"]
        ).write.options(**options)
        writer.parquet(filesystem.join(self.path, "blocks"), compression="uncompressed")


def _count_ids(tokens_df: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id. At most one row per vocabulary id is collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            prev_counts = counts
            counts = np.bincount(
                arrays.to_ragged(batch["ids"], id_dtype)[0], minlength=len(counts)
            )
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokens_df.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy())


def _encode_documents(
    docs: pa.RecordBatch,
    id_dtype: np.dtype,
    freq_table: rans.FrequencyTable,
    token_offset: int,
) -> pa.RecordBatch:
    (ids, lengths), doc_id_bounds = arrays.to_ragged(docs["ids"], id_dtype), pc.min_max(
        docs["doc_id"]
    )
    return pa.record_batch(
        {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "before": [token_offset],
            "tokens": [len(ids)],
            "first_id": pa.repeat(doc_id_bounds["min"], 1),
            "last_id": pa.repeat(doc_id_bounds["max"], 1),
            "doc_ids": arrays.to_list_array(docs["doc_id"], np.array([len(docs)])),
            "lengths": [lengths],
            "block": [rans.encode(ids, freq_table) if len(ids) else b""],
        }
    )


def _decode_documents(
    row: pa.StructScalar,
    freq_table: rans.FrequencyTable,
    doc_id_range: tuple[int, int] | None,
) -> pa.RecordBatch:
    doc_ids = row["doc_ids"].values
    lengths = row["lengths"].values.to_numpy()
    doc_start, doc_end = 0, len(doc_ids)
    if doc_id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        doc_start = doc_ids.null_count + non_null_ids.searchsorted(doc_id_range[0])
        doc_end = max(
            doc_start,
            doc_ids.null_count + non_null_ids.searchsorted(doc_id_range[1], "right"),
        )
    offsets = arrays.sizes_to_offsets(lengths)
    start, end = offsets[doc_start], offsets[doc_end]
    ids = (
        rans.decode(row["block"].as_py(), freq_table, start, end)
        if end > start
        else np.empty(0, ID_TYPE)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_start:doc_end],
            "start": row["start"].as_py() + offsets[doc_start:doc_end],
            "ids": arrays.to_binary_array(ids, lengths[doc_start:doc_end]),
        }
    )
