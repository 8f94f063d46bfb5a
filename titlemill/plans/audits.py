"""Data quality audits of the raw exports: what they contain, and what loading them would drop, reject or change."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.parsing import calendar_date, parse_padded_number
from titlemill.functions.text import fold, null_tokens
from titlemill.operators.constraints import (
    REASON_COLUMN,
    ConstraintError,
    TableSpec,
    all_violations,
    mark_orphans,
)
from titlemill.operators.frames import union_with_label
from titlemill.operators.joins import lookup_join
from titlemill.operators.merge import last_per_key
from titlemill.operators.profile import preview_rows, profile_columns
from titlemill.plans import cleaning, schema
from titlemill.plans.catalog import ExportCatalog
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import materialize, resolve_output_folder
from titlemill.runtime.session import run_concurrently, side_by_side
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CASTING_FEED,
    CATALOG_FEEDS,
    CREDIT_FEED,
    DATE_FIX_FEED,
    ENTITY_FEED,
    GENRE_FEED,
    TITLE_FEED,
    ExportReader,
)
from titlemill.sources.parquet_files import save_parquet

log = logging.getLogger(__name__)

LINK_FEEDS = (GENRE_FEED, CREDIT_FEED, APPEARANCE_FEED, CASTING_FEED)


def profile_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Report the data type and missing-value counts of every export column, and log each export's first rows."""
    tables = _read_staged_feeds(ExportReader(spark, source))
    for row in _preview_tables(tables, rows=3).collect():
        log.info("%s, row %d: %s", *row)
    return union_with_label(
        {name: profile_columns(rows) for name, rows in tables.items()}, "table_name"
    )


def preview_raw_tables(spark: SparkSession, source: str, rows: int = 3) -> DataFrame:
    """Return the first records of each export as JSON: in file order, or by value if it has no ``line_no``."""
    return _preview_tables(_read_staged_feeds(ExportReader(spark, source)), rows)


def constraint_violations(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """List the constraint violations in raw title and entity rows, and save valid and rejected rows separately.

    If ``strict``, any violation fails the job before it writes.
    """
    exports = ExportReader(spark, source)
    validated_tables = {
        TITLE_FEED.name: _add_violations(
            exports[TITLE_FEED], cleaning.without_markers, schema.TITLES
        ),
        ENTITY_FEED.name: _add_violations(
            exports[ENTITY_FEED], cleaning.entity_values, schema.ENTITIES
        ),
    }
    if strict and (violation := _explode_violations(validated_tables).first()):
        raise ConstraintError(
            f"{violation.table_name}, line {violation.line_no}: {violation.column_name} is {violation.reason}"
        )
    folder = resolve_output_folder(spark, output)
    with side_by_side(spark) as submit:
        futures = {
            name: submit(
                save_parquet,
                rows,
                filesystem.join(folder, f"checked_{name}"),
                "verdict",
            )
            for name, rows in validated_tables.items()
        }
    return _explode_violations(
        {name: future.result() for name, future in futures.items()}
    )


def orphan_links(spark: SparkSession, source: str) -> DataFrame:
    """Find the link tables' foreign keys that have no master record, and flag those present in the raw export."""
    exports = ExportReader(spark, source)
    catalog = ExportCatalog(exports)
    masters = {"anime_id": catalog.titles} | {
        master.keys[0]: catalog.ids(master) for master in schema.MASTERS
    }
    master_ids = union_with_label(
        {
            name: rows.selectExpr(f"{name} AS missing_id")
            for name, rows in masters.items()
        },
        "column_name",
    )
    referenced_ids = union_with_label(
        {
            feed.name: exports[feed].unpivot(
                [], feed.id_columns, "column_name", "missing_id"
            )
            for feed in LINK_FEEDS
        },
        "table_name",
    )
    orphans = (
        referenced_ids.filter("missing_id IS NOT NULL")
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.count("*").alias("link_rows"))
        .join(master_ids, ["column_name", "missing_id"], "left_anti")
        .selectExpr("*", "column_name = 'anime_id' AS is_title")
    )
    title_ids = exports[TITLE_FEED].selectExpr(
        "true AS is_title", "anime_id AS missing_id"
    )
    entity_ids = exports[ENTITY_FEED].selectExpr(
        "false AS is_title", "entity_id AS missing_id"
    )
    exported_ids = (
        title_ids.union(entity_ids).distinct().withColumn("listed", F.lit(True))
    )
    return orphans.join(exported_ids, ["is_title", "missing_id"], "left").selectExpr(
        "table_name",
        "column_name",
        "missing_id",
        "link_rows",
        "listed IS NOT NULL AS was_listed",
    )


def link_load_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Break each link table's raw row count down into incomplete, duplicate, orphaned and retained rows."""
    exports = ExportReader(spark, source)
    catalog = ExportCatalog(exports)
    titles = {"anime_id": catalog.titles}
    companies = {"company_id": catalog.ids(schema.COMPANIES)}
    characters = {"character_id": catalog.ids(schema.CHARACTERS)}
    characters_with_titles = {
        "character_id": catalog.appearances.select("character_id").distinct()
    }
    people = {"person_id": catalog.ids(schema.VOICE_ACTORS)}

    genres = cleaning.clean_genre_links(exports[GENRE_FEED])
    credits = cleaning.clean_credits(exports[CREDIT_FEED])
    appearances = cleaning.clean_appearances(exports[APPEARANCE_FEED])
    castings = cleaning.clean_castings(exports[CASTING_FEED])
    funnels = {
        GENRE_FEED.name: _count_link_funnel(genres, ("anime_id", "genre_key"), titles),
        CREDIT_FEED.name: _count_link_funnel(
            credits, schema.CREDITS.keys, titles | companies
        ),
        APPEARANCE_FEED.name: _count_link_funnel(
            appearances, schema.APPEARANCES.keys, titles | characters
        ),
        CASTING_FEED.name: _count_link_funnel(
            castings, cleaning.CASTING_KEYS, people | characters_with_titles
        ),
    }
    return union_with_label(funnels, "table_name")


def entity_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find the entity ids that have conflicting versions, and report the version that the load retains."""
    rows = cleaning.filter_accepted(
        cleaning.entity_rows(ExportReader(spark, source)[ENTITY_FEED])
    )
    versions = rows.groupBy(*schema.ENTITIES.columns).agg(
        F.count("*").alias("n"), F.min("line_no").alias("line_no")
    )
    version_stats = versions.groupBy("entity_id").agg(
        F.count("*").alias("versions"), F.max("line_no").alias("winning_line")
    )
    # Few ids have conflicts, so filter to those before the more expensive distinct counts.
    conflicts = version_stats.filter("versions > 1")
    return (
        lookup_join(versions, conflicts, "entity_id")
        .groupBy("entity_id")
        .agg(
            F.sum("n").alias("listings"),
            F.count("*").alias("versions"),
            F.count_distinct("name").alias("name_count"),
            F.count_distinct(fold("entity_type")).alias("type_count"),
            F.expr(
                "max(entity_type) FILTER (WHERE line_no = winning_line) AS winning_type"
            ),
            F.expr("max(name) FILTER (WHERE line_no = winning_line) AS winning_name"),
        )
    )


def coercion_losses(spark: SparkSession, source: str) -> DataFrame:
    """List the raw dates and episode counts that the load silently truncates or coerces to null or zero."""
    anime = cleaning.without_markers(ExportReader(spark, source)[TITLE_FEED])
    raw_values = anime.unpivot(
        "line_no", ["start_date", "end_date", "episodes"], "column_name", "raw_value"
    )
    loss_expr = """CASE
        WHEN column_name <> 'episodes' THEN IF(as_date IS NULL, 'nulled', NULL)
        WHEN try_cast(as_number AS INT) IS NULL THEN 'zeroed'
        WHEN try_cast(as_number AS INT) <> as_number THEN 'truncated'
    END AS loss"""
    return (
        raw_values.filter("raw_value IS NOT NULL")
        .withColumns(
            {
                "as_date": calendar_date("raw_value"),
                "as_number": parse_padded_number("raw_value"),
            }
        )
        .selectExpr("*", loss_expr)
        .filter("loss IS NOT NULL")
        .groupBy("column_name", "raw_value", "loss")
        .agg(F.count("*").alias("row_count"), F.min("line_no").alias("first_line_no"))
    )


def undated_titles(spark: SparkSession, source: str) -> DataFrame:
    """List the titles missing a start date for review, with the raw value and the latest correction, if any."""
    exports = ExportReader(spark, source)
    fixes = cleaning.get_latest_fixes(exports[DATE_FIX_FEED]).withColumnRenamed(
        "start_date", "fixed_date"
    )
    undated = ExportCatalog(exports).loaded_listings.filter("start_date IS NULL")
    return undated.select(
        "anime_id", "title", "type", "members", "raw_start_date"
    ).join(fixes, "anime_id", "left")


def validate_start_dates(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Report the status of each date correction, and list the loaded titles whose start date cannot be parsed.

    Such a title is ``corrected`` or stays ``unreadable``. A correction is ``unreadable``, ``blank``, for an
    ``unknown_title``, ``superseded`` by a later one, or ``applied``. ``final_date`` is the title's date after all
    corrections. If ``strict``, any ``unreadable`` status raises ``ConstraintError`` with the record and raw value.
    """
    exports = ExportReader(spark, source)
    fixes = _parse_dates(
        exports[DATE_FIX_FEED].selectExpr(
            "fix_no AS record_no", "anime_id", "start_date AS raw_date"
        )
    )
    latest_fixes = last_per_key(
        fixes.filter("date_text IS NOT NULL"), ["anime_id"], "record_no"
    )
    latest_fixes = latest_fixes.selectExpr(
        "anime_id", "record_no AS applied_fix", "date_text AS fix_text"
    )
    listings = ExportCatalog(exports).loaded_listings
    titles = _parse_dates(
        listings.selectExpr(
            "line_no AS record_no", "anime_id", "raw_start_date AS raw_date"
        )
    )
    titles = titles.join(latest_fixes, "anime_id", "left").withColumn(
        "start_date", F.coalesce("fix_text", "date_text")
    )
    titles = materialize(
        titles.withColumn("final_date", calendar_date("start_date", strict=True))
    )

    outcomes = titles.selectExpr(
        "anime_id", "applied_fix", "final_date", "true AS is_known"
    )
    fix_status = """CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN is_known IS NULL THEN 'unknown_title'
        WHEN record_no < applied_fix THEN 'superseded'
        ELSE 'applied'
    END AS status"""
    title_status = "IF(applied_fix IS NULL, fault, 'corrected') AS status"
    statuses_by_feed = {
        TITLE_FEED.name: titles.filter("fault = 'unreadable'").selectExpr(
            "*", title_status
        ),
        DATE_FIX_FEED.name: lookup_join(fixes, outcomes, "anime_id", "left").selectExpr(
            "*", fix_status
        ),
    }
    report = union_with_label(statuses_by_feed, "source").select(
        "source", "record_no", "anime_id", "raw_date", "status", "final_date"
    )
    if strict and (
        violation := report.filter("status = 'unreadable'")
        .orderBy("source", "record_no")
        .first()
    ):
        raise ConstraintError(
            f"{violation.source}, record {violation.record_no}: {violation.raw_date!r} is no start date"
        )
    return report


def _parse_dates(rows: DataFrame) -> DataFrame:
    """Validate ``raw_date``: set ``fault`` to blank or unreadable if invalid, otherwise copy it to ``date_text``."""
    is_blank = F.isnull(null_tokens("raw_date"))
    is_unparseable = F.isnull(calendar_date("raw_date"))
    validated = rows.withColumn(
        "fault", F.when(is_blank, "blank").when(is_unparseable, "unreadable")
    )
    return validated.selectExpr("*", "IF(fault IS NULL, raw_date, NULL) AS date_text")


def _read_staged_feeds(exports: ExportReader) -> dict[str, DataFrame]:
    tables = run_concurrently(
        exports.spark, [partial(exports.as_stored, feed) for feed in CATALOG_FEEDS]
    )
    return {feed.name: rows for feed, rows in zip(CATALOG_FEEDS, tables)}


def _preview_tables(tables: dict[str, DataFrame], rows: int) -> DataFrame:
    previews = {
        name: preview_rows(
            table, ["line_no"] if "line_no" in table.columns else table.columns, rows
        )
        for name, table in tables.items()
    }
    return union_with_label(previews, "table_name")


def _add_violations(
    raw: DataFrame, clean: Callable[[DataFrame], DataFrame], spec: TableSpec
) -> DataFrame:
    """Validate the cleaned values and return the original raw rows with ``violations`` and ``verdict`` columns."""
    validated = clean(raw.selectExpr("*", "struct(*) AS raw")).select(
        "raw.*", all_violations(spec).alias("violations")
    )
    return validated.selectExpr(
        "*", "IF(size(violations) = 0, 'valid', 'rejected') AS verdict"
    )


def _explode_violations(validated_tables: dict[str, DataFrame]) -> DataFrame:
    rejected = union_with_label(validated_tables, "table_name").filter(
        "verdict = 'rejected'"
    )
    return rejected.select("table_name", "line_no", F.inline("violations"))


def _count_link_funnel(
    rows: DataFrame, keys: tuple[str, ...], parents: dict[str, DataFrame]
) -> DataFrame:
    links = rows.groupBy(*keys, REASON_COLUMN).agg(
        F.count("*").alias("n"), F.expr(f"{REASON_COLUMN} IS NULL AS complete")
    )
    return mark_orphans(links, parents).selectExpr(
        "coalesce(sum(n), 0) AS raw_rows",
        "coalesce(sum(n) FILTER (WHERE NOT complete), 0) AS incomplete_rows",
        "coalesce(sum(n - 1) FILTER (WHERE complete), 0) AS repeated_rows",
        f"count_if(complete AND {REASON_COLUMN} IS NOT NULL) AS orphan_rows",
        f"count_if({REASON_COLUMN} IS NULL) AS kept_rows",
    )
