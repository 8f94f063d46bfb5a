"""Jobs that incrementally merge exports into stored tables, one run per export date, oldest first.

Each file is merged once. A restarted job resumes from the first unfinished table, then ingests any new
files. Late-arriving rows for an export that was already merged are processed in an additional run, and
insert titles, labels and links as usual. A late row is quarantined as superseded if it would overwrite
a row from a newer export, or the first record for a title in its own export.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import Field, TableSpec
from titlemill.operators.dictionary import build_new_entries
from titlemill.operators.frames import union_with_label, union_all
from titlemill.operators.joins import lookup_join, filter_known_keys, prefilter_by_keys
from titlemill.operators.merge import classify_changes, first_per_key
from titlemill.plans import cleaning
from titlemill.plans.features import (
    FEATURE_INPUTS,
    FEATURES,
    build_features_from_tables,
)
from titlemill.plans.schema import APPEARANCES, GENRES, TABLES, TITLES
from titlemill.plans.warehouse import Precedence, Warehouse, mark_superseded
from titlemill.runtime.scratch import materialize, resolve_output_folder, scratch_scope
from titlemill.runtime.session import create_small_df
from titlemill.sources.deliveries import ExportRun, register_export_runs
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CATALOG_FEEDS,
    GENRE_FEED,
    TITLE_FEED,
    ExportReader,
)
from titlemill.sources.tables import KeyedTable

CHARACTER_LINKS = TableSpec(
    "character_links",
    (*APPEARANCES.fields, Field("export_date", "date")),
    APPEARANCES.keys,
)
GENRE_HISTORY = TableSpec(
    "genre_history", (*GENRES.fields, Field("first_export", "date")), GENRES.keys
)


def refresh_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge each export into the ten tables and return total and added row counts per table and export date.

    A link is stored only if its parent rows exist at merge time. Orphan links are not retried unless redelivered.
    """
    exports = ExportReader(spark, source)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    runs = _ingest_delivery(exports, warehouse)
    for run in runs:
        _merge_run(warehouse, run)
    return _compute_table_growth(warehouse, runs)


def refresh_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the feature table as exports are merged and return the rows each export changed.

    Features are recomputed only for titles that appear in a run or gain a new link from it.
    """
    exports = ExportReader(spark, source)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    features = warehouse[FEATURES]
    for run in _ingest_delivery(exports, warehouse):
        _merge_run(warehouse, run)
        if not features.has_run(run.name):
            with scratch_scope():
                changed_df = _get_changed_features(warehouse, run.name)
                features.upsert(
                    changed_df.withColumn("export_date", F.lit(run.export_date)),
                    run.name,
                )
    change_log_df = features.written(export_date="date", outcome="string")
    return change_log_df.filter("outcome IS NOT NULL").select(
        "export_date", "outcome", *FEATURES.columns
    )


def title_upsert_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each title export and return a change log marking every title as inserted, updated or unchanged."""
    exports = ExportReader(spark, source)
    folder = resolve_output_folder(spark, output)
    titles = KeyedTable(spark, folder, TITLES)
    for run in _get_pending_runs(
        register_export_runs(exports, [TITLE_FEED], folder, TITLES.name), titles
    ):
        incoming_df = cleaning.first_listings(cleaning.title_rows(run.rows[TITLE_FEED]))
        incoming_df = mark_superseded(
            incoming_df, titles, _get_precedence(run).over_titles
        )
        classified_df = classify_changes(incoming_df, titles.read(), TITLES.keys)
        titles.upsert(
            union_all([classified_df, *run.rows.unreadable(TITLE_FEED)]), run.name
        )
    change_log_df = titles.written(
        export_date="date", outcome="string", changed_columns="int"
    ).filter("outcome IS NOT NULL")
    return change_log_df.select(
        "export_date", "anime_id", "outcome", "changed_columns", "score", "members"
    )


def append_character_links(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new character links from each export and count the duplicate rows ignored for each stored link.

    Foreign keys are not validated. ``conflicting_rows`` counts ignored rows whose role differs from the stored one.
    """
    exports = ExportReader(spark, source)
    folder = resolve_output_folder(spark, output)
    links = KeyedTable(spark, folder, CHARACTER_LINKS)
    for run in _get_pending_runs(
        register_export_runs(exports, [APPEARANCE_FEED], folder, CHARACTER_LINKS.name),
        links,
    ):
        incoming_df = cleaning.filter_accepted(
            cleaning.clean_appearances(run.rows[APPEARANCE_FEED])
        )
        deduplicated_df = first_per_key(incoming_df, CHARACTER_LINKS.keys, "line_no")
        links.insert_new(
            union_all([deduplicated_df, *run.rows.unreadable(APPEARANCE_FEED)]),
            run.name,
        )

    valid_df = cleaning.filter_accepted(
        cleaning.clean_appearances(exports[APPEARANCE_FEED])
    )
    role_counts_df = (
        valid_df.withColumnRenamed("role", "listed_role")
        .groupBy(*CHARACTER_LINKS.keys, "listed_role")
        .agg(F.count_distinct("line_no").alias("records"))
    )
    return (
        lookup_join(role_counts_df, links.read(), CHARACTER_LINKS.keys)
        .groupBy(*CHARACTER_LINKS.columns)
        .agg(
            F.expr("sum(records) - 1").alias("ignored_rows"),
            F.expr("sum(IF(listed_role <=> role, 0, records))").alias(
                "conflicting_rows"
            ),
        )
    )


def extend_genre_dictionary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append each export's new labels to the genre dictionary with sequential ids. Existing ids never change."""
    exports = ExportReader(spark, source)
    folder = resolve_output_folder(spark, output)
    dictionary = KeyedTable(spark, folder, GENRE_HISTORY)
    for run in _get_pending_runs(
        register_export_runs(exports, [GENRE_FEED], folder, GENRE_HISTORY.name),
        dictionary,
    ):
        incoming_df = cleaning.genre_labels(
            run.rows[GENRE_FEED].select("genre").distinct()
        )
        new_entries_df = build_new_entries(
            incoming_df, dictionary.read(), "genre_key", "genre_name", "genre_id"
        )
        dated_entries_df = new_entries_df.withColumn(
            "first_export", F.lit(run.export_date)
        )
        dictionary.append(
            union_all([dated_entries_df, *run.rows.unreadable(GENRE_FEED)]), run.name
        )
    labels_df = cleaning.genre_labels(exports[GENRE_FEED].groupBy("genre").count())
    label_counts_df = labels_df.groupBy("genre_key").agg(
        F.sum("count").alias("label_rows")
    )
    return (
        dictionary.read()
        .join(label_counts_df, "genre_key")
        .select("genre_id", "genre_name", "first_export", "label_rows")
    )


def _ingest_delivery(exports: ExportReader, warehouse: Warehouse) -> list[ExportRun]:
    runs = register_export_runs(exports, CATALOG_FEEDS, warehouse.folder, "warehouse")
    warehouse.keep_date_fixes(exports)
    return runs


def _merge_run(warehouse: Warehouse, run: ExportRun) -> None:
    warehouse.load(run.rows, dict.fromkeys(TABLES, run.name), _get_precedence(run))


def _get_precedence(run: ExportRun) -> Precedence:
    """Return the runs that supersede ``run``. Within an export, titles keep the first record and entities the last."""
    return Precedence(over_titles=[*run.same_date, *run.newer], over_entities=run.newer)


def _get_pending_runs(runs: Sequence[ExportRun], table: KeyedTable) -> list[ExportRun]:
    completed_runs = set(table.runs())
    return [run for run in runs if run.name not in completed_runs]


def _compute_table_growth(warehouse: Warehouse, runs: Sequence[ExportRun]) -> DataFrame:
    """Count total and added rows by table and export date, including late rows, from table versions in one job."""
    additions_df = union_with_label(
        {spec.name: warehouse[spec].additions().select("run") for spec in TABLES},
        "table_name",
    )
    export_date_by_run = {run.name: run.export_date for run in runs}
    added_counts = Counter()
    for table_name, run_name, row_count in (
        additions_df.groupBy("table_name", "run").count().collect()
    ):
        added_counts[table_name, export_date_by_run.get(run_name)] += row_count
    audit_rows = []
    for spec in TABLES:
        running_total = added_counts[spec.name, None]
        for export_date in sorted(set(export_date_by_run.values())):
            running_total += added_counts[spec.name, export_date]
            audit_rows.append(
                (
                    export_date,
                    spec.name,
                    running_total,
                    added_counts[spec.name, export_date],
                )
            )
    schema = (
        "export_date date, table_name string, stored_rows bigint, added_rows bigint"
    )
    return create_small_df(warehouse.spark, sorted(audit_rows), schema)


def _get_changed_features(warehouse: Warehouse, run_name: str) -> DataFrame:
    """Return the feature rows inserted or updated by a run, with their ``outcome``."""
    written_keys_df = union_all(
        warehouse[spec].written(run_name).select("anime_id") for spec in FEATURE_INPUTS
    )
    affected_keys_df = materialize(written_keys_df.distinct())
    titles_df, *link_dfs, stored_df = (
        prefilter_by_keys(warehouse[spec].read(after=run_name), affected_keys_df)
        for spec in (*FEATURE_INPUTS, FEATURES)
    )
    # Only titles need an exact filter: joining to them drops the prefilter's false positives from the other tables.
    titles_df = filter_known_keys(titles_df, affected_keys_df, "anime_id")
    return classify_changes(
        build_features_from_tables(titles_df, *link_dfs), stored_df, FEATURES.keys
    ).filter("outcome <> 'unchanged'")
