"""Jobs that load a folder of exports into the warehouse at ``output`` as a single batch.

Each job loads its upstream tables first and returns the stored result. Rejected rows and orphan links
are quarantined per table with a reason. Jobs are idempotent: rerunning on the same files resumes an
interrupted load and is otherwise a no-op, regardless of which job loaded the files first.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.constraints import TableSpec, fields
from titlemill.operators.frames import count_rows, union_with_label, union_all
from titlemill.operators.joins import lookup_join
from titlemill.operators.merge import backfill, last_per_key
from titlemill.plans import cleaning, schema
from titlemill.plans.catalog import ExportCatalog, is_warehouse
from titlemill.plans.warehouse import (
    TABLE_LOADS,
    Warehouse,
    get_required_feeds,
    resolve_load_order,
)
from titlemill.runtime.scratch import resolve_output_folder
from titlemill.runtime.session import run_concurrently, side_by_side, create_small_df
from titlemill.sources.exports import (
    CASTING_FEED,
    DATE_FIX_FEED,
    ENTITY_FEED,
    TITLE_FEED,
    ExportReader,
    Feed,
)
from titlemill.sources.tables import KeyedTable

log = logging.getLogger(__name__)

STAGED_CASTINGS = TableSpec(
    "staged_castings",
    fields(
        line_no="bigint",
        anime_id="bigint",
        character_id="bigint",
        person_id="bigint",
        language="string",
    ),
    keys=("line_no",),
)


class LoadCounts(NamedTuple):
    """Row counts for a table load: read from the feed, quarantined, and stored after the load."""

    attempted: int
    quarantined: int
    stored: int


def load_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recreate: bool = False,
    strict: bool = False,
    by_position: bool = False,
) -> DataFrame:
    """Load all six exports into the ten tables and return source and stored row counts per table.

    ``recreate`` empties the tables before loading. For CSV feeds, ``strict`` fails the load on a malformed
    number instead of quarantining the record, and ``by_position`` maps columns by position, ignoring headers.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    counts = load_tables(
        ExportReader(spark, source, strict, by_position),
        warehouse,
        schema.TABLES,
        recreate,
    )
    audit_rows = [
        (spec.name, table_counts.attempted, table_counts.stored)
        for spec, table_counts in counts.items()
    ]
    return create_small_df(
        spark, audit_rows, "table_name string, source_rows bigint, stored_rows bigint"
    )


def load_titles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the title export and upsert the first record for each title."""
    return _load_warehouse(spark, source, output, schema.TITLES)[schema.TITLES].read()


def load_titles_last_wins(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the title export and upsert the last valid record for each title, by file order."""
    exports = ExportReader(spark, source)
    cleaned_df = cleaning.title_rows(exports[TITLE_FEED])
    deduplicated_df = last_per_key(
        cleaned_df, schema.TITLES.keys, "line_no", apart=cleaning.IS_REJECTED
    )
    titles = KeyedTable(spark, resolve_output_folder(spark, output), schema.TITLES)
    run_name = titles.run_for(f"{exports.fingerprint([TITLE_FEED])}-last-wins")
    titles.upsert(
        union_all([deduplicated_df, *exports.unreadable(TITLE_FEED)]), run_name
    )
    return titles.read()


def load_genres(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean genre labels, assign ids to new ones, and link stored titles to their genres."""
    warehouse = _load_warehouse(spark, source, output, schema.GENRE_LINKS)
    links_df = lookup_join(
        warehouse[schema.GENRE_LINKS].read(),
        warehouse[schema.GENRES].read(),
        "genre_id",
    )
    return links_df.select("anime_id", "genre_id", "genre_name")


def load_entities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the mixed export of characters, people and companies and upsert it into the staging table."""
    return _load_warehouse(spark, source, output, schema.ENTITIES)[
        schema.ENTITIES
    ].read()


def load_companies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the company master table from the raw entity export, then from the cleaned staging table."""
    return _load_warehouse(spark, source, output, schema.COMPANIES)[
        schema.COMPANIES
    ].read()


def load_entity_masters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the staged entities by type into the character, voice-actor and company master tables."""
    warehouse = _load_warehouse(spark, source, output, schema.ENTITIES)
    staged_df = warehouse[schema.ENTITIES].read()
    fingerprint = ExportReader(spark, source).fingerprint([ENTITY_FEED])
    with side_by_side(spark) as submit:
        for master in (warehouse[spec] for spec in schema.MASTERS):
            if not master.has_run(master.run_for(fingerprint)):
                submit(
                    master.upsert,
                    cleaning.select_master_entities(staged_df, master.spec),
                    master.run_for(f"{fingerprint}-routed"),
                )
    masters_df = union_masters([warehouse[spec] for spec in schema.MASTERS])
    return masters_df.select("master", "master_id", "entity_type", "name", "image_url")


def load_credits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load company credits (title, company and role) whose title and company both exist."""
    return (
        _load_warehouse(spark, source, output, schema.CREDITS)[schema.CREDITS]
        .read()
        .drop("role_key")
    )


def load_characters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load character appearances, keeping the first role listed for each title-character pair."""
    return _load_warehouse(spark, source, output, schema.APPEARANCES)[
        schema.APPEARANCES
    ].read()


def load_voice_actors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load voice credits by joining each casting to every stored title its character appears in."""
    return (
        _load_warehouse(spark, source, output, schema.VOICE_CREDITS)[
            schema.VOICE_CREDITS
        ]
        .read()
        .drop("language_key")
    )


def backfill_casting_titles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage raw castings, then backfill each null ``anime_id`` with the character's minimum ``anime_id``."""
    exports = ExportReader(spark, source)
    feeds = get_required_feeds([schema.VOICE_CREDITS])
    exports.validate(feeds)
    fingerprint = exports.fingerprint(feeds)
    valid_df = (
        exports[CASTING_FEED]
        .dropna(subset=["character_id", "person_id"])
        .drop("export_date")
    )
    staging_table = KeyedTable(
        spark, resolve_output_folder(spark, output), STAGED_CASTINGS
    )
    staging_table.insert_new(
        valid_df.distinct().selectExpr("*", "bigint(NULL) AS anime_id"),
        f"{fingerprint}-staged",
    )
    backfilled_df = backfill(
        staging_table.read(),
        ExportCatalog(exports).appearances,
        "character_id",
        "anime_id",
    )
    staging_table.upsert(backfilled_df, f"{fingerprint}-filled")
    return staging_table.read()


def union_masters(masters: Sequence[KeyedTable]) -> DataFrame:
    """Union master tables, adding the table name as ``master`` and renaming each key to ``master_id``."""
    dfs_by_table = {
        table.spec.name: table.read().withColumnRenamed(table.spec.keys[0], "master_id")
        for table in masters
    }
    return union_with_label(dfs_by_table, "master")


def open_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None,
    tables: Sequence[TableSpec] = schema.TABLES,
) -> Warehouse:
    """Open ``source`` if it is a warehouse; otherwise load ``tables`` into ``output`` and return that warehouse."""
    return (
        Warehouse(spark, source)
        if is_warehouse(spark, source)
        else _load_warehouse(spark, source, output, *tables)
    )


def load_tables(
    exports: ExportReader,
    warehouse: Warehouse,
    tables: Sequence[TableSpec],
    recreate: bool = False,
) -> dict[TableSpec, LoadCounts]:
    """Validate the feeds, load ``tables``, and log and return their row counts."""
    feeds = get_required_feeds(tables)
    with side_by_side(exports.spark) as submit:
        submit(exports.validate, feeds)
        exports.files([*feeds, DATE_FIX_FEED])
    if recreate:
        warehouse.recreate()
    run_names = {
        spec: warehouse[spec].run_for(exports.fingerprint(get_required_feeds([spec])))
        for spec in resolve_load_order(tables)
    }

    def read_all_records(feed: Feed) -> DataFrame:
        return union_all([exports[feed], *exports.unreadable(feed)])

    feed_dfs = run_concurrently(
        exports.spark, [partial(read_all_records, feed) for feed in feeds]
    )
    with side_by_side(exports.spark) as submit:
        # Counting Parquet rows only reads file footers, not column data.
        feed_counts_future = submit(count_rows, dict(zip(feeds, feed_dfs)))
        if schema.TITLES in run_names:
            submit(warehouse.keep_date_fixes, exports)
        warehouse.load(exports, run_names)

    load_results = _count_load_results(
        warehouse, {spec: run_names[spec] for spec in tables}
    )
    counts = {
        spec: LoadCounts(
            feed_counts_future.result()[TABLE_LOADS[spec].feed],
            *load_results[spec.name],
        )
        for spec in tables
    }
    for spec in tables:
        log.info(
            "%s: %d rows attempted, %d dropped or rejected, %d now stored",
            spec.name,
            *counts[spec],
        )
    return counts


def _count_load_results(
    warehouse: Warehouse, run_names: Mapping[TableSpec, str]
) -> dict[str, Sequence[int]]:
    """Map each table name to its run's quarantined row count and its total row count, using one Spark job."""
    dfs_by_table = {}
    for spec, run_name in run_names.items():
        stored_df = warehouse[spec].keys().selectExpr("0L AS set_aside", "1L AS stored")
        dfs_by_table[spec.name] = stored_df.union(
            warehouse.set_aside(spec, run_name).selectExpr("row_count", "0L")
        )
    totals = union_with_label(dfs_by_table, "name").groupBy("name").sum().collect()
    return dict.fromkeys(dfs_by_table, (0, 0)) | {
        name: counts for name, *counts in totals
    }


def _load_warehouse(
    spark: SparkSession, source: str, output: str | None, *tables: TableSpec
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    load_tables(ExportReader(spark, source), warehouse, tables)
    return warehouse
