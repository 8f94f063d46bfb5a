"""Build the feature table: one row per title with its attributes and its genre, company and voice actor counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from titlemill.functions.parsing import parse_as
from titlemill.functions.text import null_tokens
from titlemill.operators.constraints import Field, TableSpec
from titlemill.operators.frames import require_columns
from titlemill.operators.merge import apply_corrections
from titlemill.operators.rollup import Relation, count_members
from titlemill.plans import cleaning, schema
from titlemill.plans.catalog import select_casts, read_date_fixes, open_catalog
from titlemill.plans.loads import open_warehouse
from titlemill.plans.measures import LOG_MEMBERS
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import resolve_output_folder
from titlemill.runtime.session import side_by_side
from titlemill.sources.csv_files import load_csv, save_csv, scan_csv
from titlemill.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

TITLE_COLUMNS = (
    "anime_id",
    "title",
    "score",
    "members",
    "type",
    "episodes",
    "start_date",
    "popularity",
)
COUNT_COLUMNS = (
    "genre_count",
    "company_count",
    "studio_count",
    "producer_count",
    "voice_actor_count",
    "japanese_va_count",
)
FEATURES = TableSpec(
    "feature_anime",
    (
        *map(schema.TITLES.field, TITLE_COLUMNS),
        *(Field(name, "bigint") for name in COUNT_COLUMNS),
    ),
    keys=("anime_id",),
)
FEATURE_INPUTS = (
    schema.TITLES,
    schema.GENRE_LINKS,
    schema.CREDITS,
    schema.VOICE_CREDITS,
)
FEATURE_EXPORT = "feature_export"
EXPORT_SCHEMA = f"{FEATURES.schema}, year int, log_members double"


def build_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate the stored genres, companies and casts into the ``feature_anime`` view, one row per title.

    Raw exports are first loaded into a warehouse in ``output``.
    """
    return create_feature_view(
        build_warehouse_features(open_warehouse(spark, source, output, FEATURE_INPUTS))
    )


def export_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the features as CSV for analysis, with corrected dates, year and log audience size.

    Invalid corrections are quarantined alongside the export, and their count is logged.
    """
    folder = resolve_output_folder(spark, output)
    return save_feature_export(
        title_features(spark, source), read_date_fixes(spark, source), folder
    )


def save_feature_export(
    features: DataFrame, fixes: DataFrame, folder: str
) -> DataFrame:
    """Write the corrected ``features`` and any invalid ``fixes`` under ``folder``, and return the saved features."""
    export_folder = filesystem.join(folder, FEATURE_EXPORT)
    with side_by_side(features.sparkSession) as submit:
        submit(
            _quarantine_invalid_fixes,
            fixes,
            filesystem.join(folder, "unusable_date_fixes"),
        )
        save_csv(apply_date_fixes(features, fixes), export_folder)
    return load_csv(features.sparkSession, export_folder, EXPORT_SCHEMA)


def read_feature_export(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from a feature CSV file, a folder of CSV files, or an ``export_features`` output folder.

    String columns are left unchanged. Missing columns raise immediately; malformed records raise on evaluation.
    """
    for folder in (
        VersionedFolder(spark, filesystem.join(path, FEATURE_EXPORT)),
        VersionedFolder(spark, path),
    ):
        if folder.versions():
            return load_csv(spark, folder.path, EXPORT_SCHEMA).select(*columns)
    raw = scan_csv(spark, str(path))
    require_columns(raw, columns, f"The feature CSV {path}")
    validated = raw.filter(
        "IF(is_malformed, raise_error('The feature CSV has a malformed record'), true)"
    )
    dtypes = {
        name: FEATURES.field(name).type
        for name in columns
        if FEATURES.field(name).type != "string"
    }
    parse_types = {"int": "bigint", FEATURES.field("score").type: "double"}
    parsed_columns = {
        name: parse_as(name, parse_types.get(dtype, dtype), strict=True).cast(dtype)
        for name, dtype in dtypes.items()
    }
    return (
        validated.withColumns({name: null_tokens(name) for name in dtypes})
        .withColumns(parsed_columns)
        .select(*columns)
    )


def genre_relation(genre_links: DataFrame) -> Relation:
    return Relation(genre_links, "genre_id", {"genre_count": "true"})


def company_relation(credits: DataFrame) -> Relation:
    count_conditions = {
        "company_count": "true",
        "studio_count": schema.IS_STUDIO,
        "producer_count": schema.IS_PRODUCER,
    }
    return Relation(credits, "company_id", count_conditions)


def voice_actor_relation(casts: DataFrame) -> Relation:
    return Relation(
        casts,
        "person_id",
        {"voice_actor_count": "true", "japanese_va_count": "is_japanese"},
    )


def build_feature_table(
    titles: DataFrame, genre_links: DataFrame, credits: DataFrame, casts: DataFrame
) -> DataFrame:
    """Count distinct genres, companies and people per title. A company counts once in total and once per role."""
    relations = [
        genre_relation(genre_links),
        company_relation(credits),
        voice_actor_relation(casts),
    ]
    return count_members(titles.selectExpr(*TITLE_COLUMNS), "anime_id", relations)


def build_features_from_tables(
    titles: DataFrame,
    genre_links: DataFrame,
    credits: DataFrame,
    voice_credits: DataFrame,
) -> DataFrame:
    """Build the feature table from rows of the ``FEATURE_INPUTS`` warehouse tables."""
    return build_feature_table(
        titles, genre_links, credits, select_casts(voice_credits)
    )


def build_warehouse_features(warehouse: Warehouse) -> DataFrame:
    return build_features_from_tables(
        *(warehouse[spec].read() for spec in FEATURE_INPUTS)
    )


def title_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature table from a warehouse or raw exports, without writing any tables."""
    catalog = open_catalog(spark, source, check_titles=False)
    with side_by_side(spark) as submit:
        # With raw exports, credits and casts block on the job that deduplicates and materializes entity IDs.
        entity_links_future = submit(lambda: (catalog.credits, catalog.casts))
        titles = catalog.titles
        genre_links = catalog.genre_links
    return build_feature_table(titles, genre_links, *entity_links_future.result())


def build_corrected_features(spark: SparkSession, source: str) -> DataFrame:
    """Return ``title_features`` with corrected start dates, ``year`` and ``log_members``."""
    return apply_date_fixes(
        title_features(spark, source), read_date_fixes(spark, source)
    )


def apply_date_fixes(titles: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest valid date correction to each title, and add ``year`` and ``log_members``."""
    corrected = apply_corrections(titles, cleaning.get_latest_fixes(fixes), "anime_id")
    return corrected.selectExpr(
        "*", "year(start_date) AS year", f"{LOG_MEMBERS} AS log_members"
    )


def create_feature_view(features: DataFrame) -> DataFrame:
    """Create or replace the ``feature_anime`` temporary view, and return it as a DataFrame."""
    features.createOrReplaceTempView(FEATURES.name)
    return features.sparkSession.table(FEATURES.name)


def _quarantine_invalid_fixes(fixes: DataFrame, folder: str) -> None:
    invalid_fixes = cleaning.filter_rejected(cleaning.clean_date_fixes(fixes)).drop(
        "fixed_date"
    )
    save_csv(invalid_fixes, folder)
    log.info(
        "%d date corrections cannot be used and were set aside", invalid_fixes.count()
    )
