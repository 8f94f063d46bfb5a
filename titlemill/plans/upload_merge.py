"""Merge manually uploaded CSV files into the title and character link tables in arrival order.

Each file must see the changes from earlier files, which is achieved without looping over them. A title record is
compared with the previous accepted version, and a link is checked against the upload that first inserted its title.

The outcomes of all new uploads go to a write-ahead log, and both tables are then written from that log. A job
interrupted between these steps therefore resumes with the same outcomes, and no upload is classified twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import REASON_COLUMN, TableSpec, fields
from titlemill.operators.frames import union_with_label, union_all
from titlemill.operators.joins import flag_known_keys, lookup_join
from titlemill.operators.merge import (
    last_per_key,
    filter_matching_keys,
    filter_new_keys,
)
from titlemill.operators.ranking import add_row_numbers
from titlemill.plans import cleaning
from titlemill.plans.loads import load_tables
from titlemill.plans.schema import APPEARANCES, CHARACTERS, TITLES
from titlemill.plans.uploads import parse_by_header
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime.scratch import (
    materialize,
    materialize_all,
    resolve_output_folder,
    scratch_scope,
)
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    TITLE_FEED,
    UPLOAD_FEED,
    ExportReader,
)

_RECORD_KEYS = ["upload_id", "record_no"]
_OUTCOME_FIELDS = fields(
    upload_id="bigint", record_no="int", feed="string", outcome="string", fault="string"
)
UPLOAD_LOG = TableSpec(
    "upload_log",
    (*_OUTCOME_FIELDS, *TITLES.fields, *APPEARANCES.fields[1:]),
    tuple(_RECORD_KEYS),
)


def apply_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the uploads in ``source`` to the warehouse in ``output``, and return the outcome of every record.

    A title is ``inserted``, ``updated``, ``unchanged``, ``rejected``, or ``repeated`` within its file. A link is
    ``inserted``, ``ignored`` if it already exists, or an ``orphan``. Either may be ``unreadable``. Unreadable,
    rejected and orphan records go to their table's quarantine. If the warehouse's links have never been loaded, it
    is first bootstrapped from any exports in ``source``.
    """
    exports = ExportReader(spark, source)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    uploads = exports[UPLOAD_FEED]
    upload_log = warehouse[UPLOAD_LOG]
    if (
        TITLE_FEED in exports
        and not upload_log.runs()
        and not warehouse[APPEARANCES].runs()
    ):
        load_tables(exports, warehouse, [APPEARANCES])
    _apply_latest_run(warehouse)

    with scratch_scope():
        pending = filter_new_keys(
            uploads, upload_log.keys().select("upload_id").distinct(), ["upload_id"]
        )
        titles, links = materialize_all(
            *(parse_by_header(pending, feed) for feed in (TITLE_FEED, APPEARANCE_FEED))
        )
        if not (titles.isEmpty() and links.isEmpty()):
            titles = materialize(_classify_title_records(titles, warehouse))
            outcomes = {
                TITLE_FEED.name: titles,
                APPEARANCE_FEED.name: _classify_link_records(links, titles, warehouse),
            }
            upload_log.append(
                union_with_label(outcomes, "feed").select(*UPLOAD_LOG.columns),
                f"uploads-{len(upload_log.runs()) + 1}",
            )
    _apply_latest_run(warehouse)
    return upload_log.read().select(*_RECORD_KEYS, "feed", "anime_id", "outcome")


def _apply_latest_run(warehouse: Warehouse) -> None:
    """Idempotently apply the upload log's latest run to the title and character link tables."""
    for run_name in warehouse[UPLOAD_LOG].runs()[-1:]:
        log_entries = (
            warehouse[UPLOAD_LOG]
            .written(run_name)
            .withColumnRenamed("fault", REASON_COLUMN)
        )
        to_write = log_entries.filter(
            f"outcome IN ('inserted', 'updated') OR {cleaning.IS_REJECTED}"
        )
        titles = to_write.filter(F.col("feed") == TITLE_FEED.name).select(
            *TITLES.columns, *_RECORD_KEYS, REASON_COLUMN
        )
        latest_titles = last_per_key(
            cleaning.filter_accepted(titles), TITLES.keys, "upload_id"
        )
        warehouse[TITLES].upsert(
            union_all([latest_titles, cleaning.filter_rejected(titles)]), run_name
        )
        links = to_write.filter(F.col("feed") == APPEARANCE_FEED.name)
        warehouse[APPEARANCES].append(
            links.select(*APPEARANCES.columns, *_RECORD_KEYS, REASON_COLUMN), run_name
        )


def _classify_title_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    readable = records.filter("status = 'ok'")
    raw_titles = readable.withColumns(
        {"line_no": F.struct(*_RECORD_KEYS), "export_date": F.expr("date(NULL)")}
    )
    cleaned = cleaning.title_rows(raw_titles).select(
        "line_no.*", *TITLES.columns, REASON_COLUMN
    )
    first_records = readable.groupBy("upload_id", "anime_id").agg(
        F.min("record_no").alias("first_record")
    )
    rejection_sql = f"CASE WHEN record_no > first_record THEN 'repeated' WHEN {cleaning.IS_REJECTED} THEN 'rejected' END"
    flagged = materialize(
        lookup_join(cleaned, first_records, ["upload_id", "anime_id"]).withColumn(
            "refusal", F.expr(rejection_sql)
        )
    )
    classified = flagged.join(
        _detect_changes(flagged.filter("refusal IS NULL"), warehouse[TITLES].read()),
        _RECORD_KEYS,
        "left",
    ).withColumns(
        {
            "outcome": F.coalesce("refusal", "change"),
            "fault": F.expr(f"IF(refusal = 'rejected', {REASON_COLUMN}, NULL)"),
        }
    )
    return union_all([classified, _select_unreadable(records)])


def _detect_changes(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Compare each record with the previous version of its title and return the change type as ``change``.

    Versions are numbered globally to avoid skew: even a title present in every upload is spread over many tasks.
    """
    row_hash = F.sha2(F.to_json(F.struct(*TITLES.columns)), 256).alias("digest")
    versions = union_all(
        [filter_matching_keys(existing, accepted, TITLES.keys), accepted]
    ).select("anime_id", *_RECORD_KEYS, row_hash)
    numbered = add_row_numbers(
        materialize(versions), ["anime_id", F.asc_nulls_first("upload_id")], "place"
    )
    previous = numbered.selectExpr("anime_id", "place + 1 AS place", "digest AS before")
    change_sql = "CASE WHEN before IS NULL THEN 'inserted' WHEN before = digest THEN 'unchanged' ELSE 'updated' END"
    uploaded = numbered.filter("upload_id IS NOT NULL")
    return uploaded.join(previous, ["anime_id", "place"], "left").selectExpr(
        *_RECORD_KEYS, f"{change_sql} AS change"
    )


def _classify_link_records(
    records: DataFrame, titles: DataFrame, warehouse: Warehouse
) -> DataFrame:
    links = cleaning.clean_appearances(records.filter("status = 'ok'")).select(
        *_RECORD_KEYS, *APPEARANCES.columns
    )
    inserted_titles = titles.filter("outcome = 'inserted'").selectExpr(
        "anime_id", "upload_id AS title_upload"
    )
    known_titles = union_all([warehouse[TITLES].keys(), inserted_titles]).withColumn(
        "has_title", F.lit(True)
    )
    links = lookup_join(links, known_titles, "anime_id", "left")
    reason_sql = """CASE
        WHEN has_title IS NULL OR title_upload > upload_id THEN 'anime_id: unknown'
        WHEN NOT has_character THEN 'character_id: unknown'
    END"""
    links = flag_known_keys(
        links, warehouse[CHARACTERS].keys(), "character_id", "has_character"
    )
    links = materialize(
        links.withColumns(
            {"fault": F.expr(reason_sql), "arrival": F.struct(*_RECORD_KEYS)}
        )
    )

    first_seen = (
        links.filter("fault IS NULL")
        .groupBy(*APPEARANCES.keys)
        .agg(F.min("arrival").alias("first_arrival"))
    )
    new_links = filter_new_keys(
        first_seen, warehouse[APPEARANCES].keys(), APPEARANCES.keys
    )
    outcome_sql = "IF(fault IS NOT NULL, 'orphan', IF(arrival = first_arrival, 'inserted', 'ignored'))"
    classified = lookup_join(links, new_links, APPEARANCES.keys, "left").withColumn(
        "outcome", F.expr(outcome_sql)
    )
    return union_all([classified, _select_unreadable(records)])


def _select_unreadable(records: DataFrame) -> DataFrame:
    reason_sql = "concat('record: ', status) AS fault"
    return records.filter("status <> 'ok'").selectExpr(
        *_RECORD_KEYS, "'unreadable' AS outcome", reason_sql
    )
