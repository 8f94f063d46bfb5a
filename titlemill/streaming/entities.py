"""Streaming job for entity listings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import REASON_COLUMN
from titlemill.operators.merge import last_per_key, filter_new_or_newer
from titlemill.plans import cleaning
from titlemill.plans.loads import union_masters
from titlemill.plans.schema import ENTITIES, MASTERS, POSITION_FIELDS
from titlemill.runtime.scratch import resolve_output_folder
from titlemill.runtime.session import side_by_side
from titlemill.sources.exports import ENTITY_FEED
from titlemill.sources.tables import KeyedTable
from titlemill.streaming.batches import (
    MicroBatchConfig,
    read_feed_stream,
    for_each_batch,
)

CURRENT_MASTERS = tuple(
    replace(spec, fields=(*spec.fields, *POSITION_FIELDS)) for spec in MASTERS
)

_DEDUP_ORDER_EXPR = "struct(export_date, line_no)"


def stream_entity_masters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Upsert each entity's latest listing into the character, voice-actor or company master table.

    Listings that fail validation or match no master table are quarantined in the ``entities`` table.
    """
    folder = resolve_output_folder(spark, output, "stream_entity_masters")
    master_tables = [KeyedTable(spark, folder, spec) for spec in CURRENT_MASTERS]

    def upsert_master(master_table: KeyedTable, listings: DataFrame, run: str) -> None:
        keys = master_table.spec.keys
        updates = listings.withColumnRenamed("entity_id", keys[0]).select(
            *master_table.spec.columns
        )
        master_table.upsert(
            filter_new_or_newer(
                last_per_key(updates, keys, _DEDUP_ORDER_EXPR),
                master_table.read(),
                keys,
                _DEDUP_ORDER_EXPR,
            ),
            run,
        )

    def process_batch(run: str, listings: DataFrame) -> None:
        with side_by_side(spark) as submit:
            for master_no, master_table in enumerate(master_tables):
                submit(
                    upsert_master,
                    master_table,
                    listings.filter(f"master_no = {master_no}"),
                    run,
                )
            submit(
                KeyedTable(spark, folder, ENTITIES).append,
                cleaning.filter_rejected(listings),
                run,
            )

    unroutable_reason = F.when(F.isnull("master_no"), "entity_type: no master")
    entity_stream = cleaning.entity_rows(
        read_feed_stream(spark, source, ENTITY_FEED, pace)
    )
    for_each_batch(
        [
            entity_stream.withColumn(
                REASON_COLUMN, F.coalesce(REASON_COLUMN, unroutable_reason)
            )
        ],
        process_batch,
        folder,
        pace,
    )
    return union_masters(master_tables).select(
        "master", "master_id", "name", "image_url", "export_date"
    )
