"""Jobs that read manually created CSV uploads, which may have inconsistent headers and malformed records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.parsing import (
    decimal_number,
    parse_as,
    plain_integer,
    whole_number,
)
from titlemill.functions.text import null_tokens
from titlemill.operators.constraints import (
    REASON_COLUMN,
    first_missing_violation,
    mark_orphans,
)
from titlemill.operators.merge import first_per_key
from titlemill.plans import cleaning
from titlemill.plans.catalog import ExportCatalog, is_warehouse
from titlemill.plans.schema import APPEARANCES, CHARACTERS, TITLES
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import materialize, resolve_output_folder
from titlemill.sources.csv_text import get_cell_by_header, split_records
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    TITLE_FEED,
    UPLOAD_FEED,
    ExportReader,
    Feed,
)
from titlemill.sources.parquet_files import save_parquet

log = logging.getLogger(__name__)


def infer_upload_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer each feed's schema from its uploads, using the narrowest type that fits all values in a column."""
    records = split_records(ExportReader(spark, source)[UPLOAD_FEED], keep_empty=True)
    exploded = records.selectExpr(
        "feed",
        "coalesce(record_no, 1) = 1 AS opens_file",
        "cells IS NOT NULL AND size(cells) <= size(header) AS kept",
        """inline(transform(
            array_distinct(header), name -> struct(name, get(cells, int(array_position(header, name)) - 1))
        )) AS (column_name, cell)""",
    )
    cells = exploded.withColumn("cell", F.when(F.expr("kept"), null_tokens("cell")))
    column_stats = cells.groupBy("feed", "column_name").agg(
        F.count_if("opens_file").alias("files"),
        F.count_if("kept").alias("records"),
        F.count("cell").alias("present_count"),
        F.count(plain_integer("cell")).alias("integers"),
        F.count(decimal_number("cell")).alias("numbers"),
    )
    type_sql = """CASE present_count
        WHEN 0 THEN NULL
        WHEN integers THEN 'bigint'
        WHEN numbers THEN 'double'
        ELSE 'string'
    END"""
    return column_stats.selectExpr(
        "* EXCEPT (integers, numbers)",
        "present_count - numbers AS non_numeric_count",
        f"{type_sql} AS inferred_type",
    )


def read_title_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read title uploads into the feed's columns by header name, quarantining invalid records with their status."""
    records = _save_records(
        parse_by_header(ExportReader(spark, source)[UPLOAD_FEED], TITLE_FEED),
        output,
        TITLE_FEED,
    )
    return records.filter("part = 'good'").select(
        "upload_id", "record_no", *TITLE_FEED.file_columns
    )


def read_character_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read character uploads by header name and assign each record a status. Invalid records have null values."""
    parsed = parse_by_header(ExportReader(spark, source)[UPLOAD_FEED], APPEARANCE_FEED)
    records = _save_records(parsed, output, APPEARANCE_FEED)
    value_exprs = [
        f"IF(status = 'ok', {name}, NULL) AS {name}"
        for name in APPEARANCE_FEED.file_columns
    ]
    return records.selectExpr("upload_id", "record_no", "status", *value_exprs)


def bulk_load_characters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Bulk-load character uploads into the link table, mapping columns by position and ignoring the header.

    Returns the first record for each id pair, with ``is_stored`` set if both foreign keys resolve. Parent keys
    come from ``output`` if it is a warehouse, and are derived from the exports otherwise.
    """
    exports = ExportReader(spark, source)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    if is_warehouse(spark, warehouse.folder):
        parent_keys = {
            "anime_id": warehouse[TITLES].keys(),
            "character_id": warehouse[CHARACTERS].keys(),
        }
    else:
        catalog = ExportCatalog(exports)
        parent_keys = {
            "anime_id": catalog.titles,
            "character_id": catalog.ids(CHARACTERS),
        }

    records = materialize(_parse_appearances_by_position(exports[UPLOAD_FEED]))
    deduped = first_per_key(
        records.filter(f"{REASON_COLUMN} IS NULL"),
        APPEARANCES.keys,
        "struct(upload_id, record_no)",
    )
    checked = materialize(mark_orphans(deduped, parent_keys))
    skipped = cleaning.filter_rejected(records)
    warehouse[APPEARANCES].insert_new(cleaning.filter_accepted(checked))
    save_parquet(skipped, filesystem.join(warehouse.folder, "skipped_uploads"))
    log.info("%d records were skipped, as an id is no whole number", skipped.count())
    return checked.selectExpr(
        *APPEARANCES.columns, "upload_id", f"{REASON_COLUMN} IS NULL AS is_stored"
    )


def parse_by_header(uploads: DataFrame, feed: Feed) -> DataFrame:
    """Parse records into the feed's declared types and add a ``status``. Invalid records keep their raw ``cells``."""
    columns = feed.file_columns
    records = _split_feed_records(uploads, feed).withColumns(
        {name: get_cell_by_header(name) for name in columns}
    )
    normalized = records.withColumns({name: null_tokens(name) for name in columns})
    has_null_id = " OR ".join(f"{name} IS NULL" for name in feed.id_columns)
    # Check for null ids before and after parsing to distinguish missing ids from unparseable ones.
    typed = normalized.withColumn("lacked_id", F.expr(has_null_id)).withColumns(
        {name: parse_as(name, feed.types[name]) for name in columns}
    )
    status_sql = f"""CASE
        WHEN size(cells) > size(header) THEN 'malformed'
        WHEN lacked_id THEN 'missing_id'
        WHEN {has_null_id} THEN 'bad_id'
        ELSE 'ok'
    END"""
    return typed.withColumn("status", F.expr(status_sql)).selectExpr(
        "upload_id",
        "record_no",
        *columns,
        "status",
        "IF(status = 'ok', NULL, cells) AS cells",
    )


def _split_feed_records(uploads: DataFrame, feed: Feed) -> DataFrame:
    return split_records(uploads.filter(f"feed = '{feed.name}'").drop("feed"))


def _parse_appearances_by_position(uploads: DataFrame) -> DataFrame:
    """Parse character records by column position, setting ``reason`` where an id is missing or unparseable."""
    cells = {
        name: F.get("cells", index)
        for index, name in enumerate(APPEARANCE_FEED.file_columns)
    }
    parsed_ids = {name: whole_number(name) for name in APPEARANCES.keys}
    return (
        _split_feed_records(uploads, APPEARANCE_FEED)
        .withColumns(cells)
        .withColumns(
            parsed_ids
            | {"role": F.substring("role", 1, APPEARANCES.field("role").max_length)}
        )
        .select(
            "upload_id",
            "record_no",
            *cells,
            first_missing_violation(*APPEARANCES.keys).alias(REASON_COLUMN),
        )
    )


def _save_records(records: DataFrame, output: str | None, feed: Feed) -> DataFrame:
    folder = resolve_output_folder(records.sparkSession, output, f"{feed.name}_uploads")
    return save_parquet(
        records.selectExpr("*", "IF(status = 'ok', 'good', 'quarantine') AS part"),
        folder,
        "part",
    )
