"""Cleaning and validation rules for raw records, shared by loads, streams, audits and reports.

The ``clean_*`` functions and ``select_raw_companies`` are row-level transforms, so they also work on streams.
They preserve ``line_no`` and ``export_date``, and those that validate set a ``reason`` on each rejected row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.functions.parsing import calendar_date, int_or_zero, nan_to_null
from titlemill.functions.text import (
    STRINGIFIED_NULLS,
    fold,
    null_tokens,
    strip_space,
    undouble,
)
from titlemill.operators.constraints import (
    REASON_COLUMN,
    TableSpec,
    first_missing_violation,
    first_violation,
)
from titlemill.operators.frames import count_rows
from titlemill.operators.joins import fanout_join
from titlemill.operators.merge import (
    first_per_key,
    last_new_version,
    last_per_key,
    deduplicate_sparse,
)
from titlemill.plans.schema import (
    APPEARANCES,
    COMPANIES,
    CREDITS,
    ENTITIES,
    GENRES,
    IS_JAPANESE,
    MASTER_TYPES,
    MASTERS,
    TITLES,
    VOICE_CREDITS,
)
from titlemill.runtime.scratch import materialize_all

CASTING_KEYS = ("character_id", "person_id", "language_key")
IS_REJECTED = f"{REASON_COLUMN} IS NOT NULL"


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(f"{REASON_COLUMN} IS NULL").drop(REASON_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(IS_REJECTED)


def without_markers(raw: DataFrame, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value markers and NaN with null, preserving ``keep_raw`` columns as ``raw_<name>``."""
    cleaners = {"string": null_tokens, "double": nan_to_null}
    cleaned = {
        name: cleaners[dtype](name) for name, dtype in raw.dtypes if dtype in cleaners
    }
    return raw.withColumns(cleaned | {f"raw_{name}": F.expr(name) for name in keep_raw})


def title_rows(anime: DataFrame, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Validate titles and cast them to the table schema, preserving ``keep_raw`` columns as ``raw_<name>``."""
    converted = without_markers(anime, keep_raw).withColumns(
        {
            REASON_COLUMN: first_violation(TITLES),
            "score": F.expr("try_cast(score AS DECIMAL(4, 2))"),
            "mal_rank": F.expr("rank"),
            "start_date": calendar_date("start_date"),
            "end_date": calendar_date("end_date"),
            "episodes": int_or_zero("episodes"),
        }
    )
    raw_columns = [f"raw_{name}" for name in keep_raw]
    return converted.selectExpr(
        *TITLES.columns, "line_no", "export_date", *raw_columns, REASON_COLUMN
    )


def first_listings(titles: DataFrame) -> DataFrame:
    """Keep the first ``title_rows`` record per ID, with no fallback to a later record if it is rejected."""
    return first_per_key(titles, TITLES.keys, "line_no", apart="anime_id IS NULL")


def clean_genres(anime_genres: DataFrame) -> DataFrame:
    """Normalize genre labels into ``genre_name`` and ``genre_key``. Both are empty if the label is missing."""
    stripped = anime_genres.withColumn(
        "genre", F.coalesce(strip_space(null_tokens("genre")), F.lit(""))
    )
    with_name = stripped.withColumn(
        "genre_name", _truncate_to_field(undouble("genre"), GENRES, "genre_name")
    )
    return with_name.withColumn("genre_key", _normalize_key("genre_name"))


def genre_labels(anime_genres: DataFrame) -> DataFrame:
    """Return the ``clean_genres`` rows that have a label, including those without a title ID."""
    return clean_genres(anime_genres).filter("genre <> ''").drop("genre")


def clean_genre_links(anime_genres: DataFrame) -> DataFrame:
    """Clean title-to-genre links, flagging rows with a missing title ID or label as rejected."""
    label_violation = F.expr("IF(genre = '', 'genre: required', NULL)")
    return clean_genres(anime_genres).withColumn(
        REASON_COLUMN, F.coalesce(first_missing_violation("anime_id"), label_violation)
    )


def entity_values(entities: DataFrame) -> DataFrame:
    """Strip whitespace from entity types and names, and convert all missing-value markers to null."""
    text_columns = ("entity_type", "name")
    stripped = without_markers(entities).withColumns(
        {name: strip_space(name) for name in text_columns}
    )
    return stripped.withColumns(
        {name: null_tokens(name, STRINGIFIED_NULLS) for name in text_columns}
    )


def entity_rows(entities: DataFrame) -> DataFrame:
    """Clean and validate entities, setting ``master_no`` on accepted rows whose type maps to a master table."""
    validated = entity_values(entities).withColumn(
        REASON_COLUMN, first_violation(ENTITIES)
    )
    return validated.withColumn(
        "master_no", F.when(F.isnull(REASON_COLUMN), _master_index())
    )


def deduplicate_entities(entities: DataFrame, sieved: bool = False) -> DataFrame:
    """Return the latest accepted version per ID, plus rejected rows. Duplicates of earlier versions are ignored.

    If ``sieved`` is set, a size-limited broadcast lets IDs that occur only once skip both shuffles.
    """
    cleaned = entity_rows(entities).drop("export_date")
    deduplicate = partial(
        last_new_version, keys=ENTITIES.keys, order="line_no", apart=IS_REJECTED
    )
    return (
        deduplicate_sparse(cleaned, ENTITIES.keys, "line_no", deduplicate)
        if sieved
        else deduplicate(cleaned)
    )


def select_master_entities(entities: DataFrame, master_spec: TableSpec) -> DataFrame:
    """Select the staged entities that belong to one of the ``MASTERS``, projected to its columns."""
    routed = entities.filter(
        F.equal_null(_master_index(), F.lit(MASTERS.index(master_spec)))
    )
    return routed.withColumnRenamed("entity_id", master_spec.keys[0]).selectExpr(
        *master_spec.columns
    )


def select_raw_companies(entities: DataFrame) -> DataFrame:
    """Select records whose raw type exactly matches a company type. Names are not stripped and may be null."""
    companies = without_markers(
        entities.filter(f"entity_type IN {MASTER_TYPES[COMPANIES]}")
    )
    return companies.withColumnRenamed("entity_id", "company_id").withColumn(
        REASON_COLUMN, first_violation(COMPANIES)
    )


def deduplicate_raw_companies(entities: DataFrame) -> DataFrame:
    """Deduplicate the output of ``select_raw_companies`` using the same rules as ``deduplicate_entities``.

    Cleaned companies are upserted over these rows, so a company is retained even if it has no name or
    its ID is later reused by an entity of another type.
    """
    return last_new_version(
        select_raw_companies(entities).drop("export_date"),
        COMPANIES.keys,
        "line_no",
        apart=IS_REJECTED,
    )


def clean_credits(anime_companies: DataFrame) -> DataFrame:
    """Clean company credits. Roles that exceed the maximum length are truncated rather than rejected."""
    truncated = anime_companies.withColumn(
        "role", _truncate_to_field(null_tokens("role"), CREDITS, "role")
    )
    return truncated.withColumns(
        {
            "role_key": _normalize_key("role"),
            REASON_COLUMN: first_missing_violation("anime_id", "company_id", "role"),
        }
    )


def clean_appearances(anime_characters: DataFrame) -> DataFrame:
    """Clean character appearances. The role is optional and is truncated to the maximum length."""
    role = _truncate_to_field(null_tokens("role"), APPEARANCES, "role")
    return anime_characters.withColumns(
        {
            "role": role,
            REASON_COLUMN: first_missing_violation("anime_id", "character_id"),
        }
    )


def clean_castings(anime_voice_actors: DataFrame) -> DataFrame:
    """Clean voice castings. Language is part of the key, so it defaults to an empty string when missing."""
    language = F.coalesce(
        _truncate_to_field(null_tokens("language"), VOICE_CREDITS, "language"),
        F.lit(""),
    )
    return anime_voice_actors.withColumn("language", language).withColumns(
        {
            "language_key": _normalize_key("language"),
            REASON_COLUMN: first_missing_violation("character_id", "person_id"),
        }
    )


def aggregate_castings(castings: DataFrame) -> DataFrame:
    """Aggregate to one row per character and person, with ``is_japanese`` true if any casting is Japanese."""
    return castings.groupBy("character_id", "person_id").agg(
        F.bool_or(F.expr(IS_JAPANESE)).alias("is_japanese")
    )


def build_voice_credits(
    appearances: DataFrame, castings: DataFrame, stored: bool = False
) -> DataFrame:
    """Join each casting to every title its character appears in, since castings have no title ID.

    Both inputs are first materialized to scratch storage, unless ``stored`` indicates they are already persisted.
    """
    row_count = 0
    if not stored:
        appearances, castings = materialize_all(appearances, castings)
        row_count = sum(
            count_rows({"appearances": appearances, "castings": castings}).values()
        )
    return fanout_join(
        appearances,
        castings,
        "character_id",
        left_by="anime_id",
        right_by="person_id",
        size=row_count,
    )


def clean_date_fixes(date_fixes: DataFrame) -> DataFrame:
    """Validate analysts' date corrections and parse the date into ``fixed_date``."""
    parsed = date_fixes.withColumn("fixed_date", calendar_date("start_date"))
    date_violation = F.expr("IF(fixed_date IS NULL, 'start_date: unreadable', NULL)")
    return parsed.withColumn(
        REASON_COLUMN, F.coalesce(date_violation, first_missing_violation("anime_id"))
    )


def get_latest_fixes(date_fixes: DataFrame) -> DataFrame:
    """Return the latest valid ``start_date`` correction for each title."""
    valid_fixes = filter_accepted(clean_date_fixes(date_fixes)).selectExpr(
        "anime_id", "fixed_date AS start_date", "fix_no"
    )
    return last_per_key(valid_fixes, ["anime_id"], "fix_no").drop("fix_no")


def _master_index() -> Column:
    """Map a cleaned ``entity_type`` to its table's index in ``MASTERS``, or null if it has no master table."""
    map_entries = ", ".join(
        f"'{entity_type}', {index}"
        for index, spec in enumerate(MASTERS)
        for entity_type in MASTER_TYPES[spec]
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), fold("entity_type"))


def _truncate_to_field(text: Column, spec: TableSpec, field_name: str) -> Column:
    """Truncate text to the field's maximum length."""
    return F.substring(text, 1, spec.field(field_name).max_length)


def _normalize_key(column_name: str) -> Column:
    # A non-nullable join key avoids a null check, which would evaluate the key expression a second time.
    return F.coalesce(fold(column_name), F.lit(""))
