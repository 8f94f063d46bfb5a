"""Schemas of the ten warehouse tables.

String keys are compared case- and accent-insensitively. Their tables store the first spelling for display
and a normalized copy, ``<name>_key``, for comparisons, joins and filters.
"""

from __future__ import annotations

from titlemill.operators.constraints import Field, TableSpec, fields

_ANIME_ID = Field("anime_id", "bigint", required=True)
_GENRE_ID = Field("genre_id", "bigint", required=True)
_COMPANY_ID = Field("company_id", "bigint", required=True)
_CHARACTER_ID = Field("character_id", "bigint", required=True)
_PERSON_ID = Field("person_id", "bigint", required=True)
_NAME = Field("name", max_length=255)
_IMAGE_URL = Field("image_url", max_length=500)

# A row's position in its source feed. Stored by tables that need it to resolve conflicts with late-arriving rows.
POSITION_FIELDS = fields(export_date="date", line_no="bigint")

TITLES = TableSpec(
    "anime_dim",
    (
        _ANIME_ID,
        Field("title", required=True, max_length=255),
        Field("score", "decimal(4,2)"),
        Field("mal_rank", "bigint"),
        Field("popularity", "bigint"),
        Field("members", "bigint"),
        Field("synopsis"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("type", max_length=50),
        Field("episodes", "int"),
        _IMAGE_URL,
    ),
    keys=("anime_id",),
)

GENRES = TableSpec(
    "genre_dim",
    (_GENRE_ID, Field("genre_name", required=True, max_length=100), Field("genre_key")),
    keys=("genre_id",),
)

ENTITIES = TableSpec(
    "entities",
    (
        Field("entity_id", "bigint", required=True),
        Field("entity_type", required=True, max_length=50),
        Field("name", required=True, max_length=255),
        _IMAGE_URL,
    ),
    keys=("entity_id",),
)

COMPANIES = TableSpec(
    "company",
    (_COMPANY_ID, Field("entity_type", max_length=30), _NAME, _IMAGE_URL),
    keys=("company_id",),
)

CHARACTERS = TableSpec(
    "character_entity", (_CHARACTER_ID, _NAME, _IMAGE_URL), keys=("character_id",)
)

VOICE_ACTORS = TableSpec(
    "voice_actor", (_PERSON_ID, _NAME, _IMAGE_URL), keys=("person_id",)
)

GENRE_LINKS = TableSpec(
    "anime_genre_map",
    (_ANIME_ID, _GENRE_ID),
    keys=("anime_id", "genre_id"),
    parents=(TITLES, GENRES),
)

CREDITS = TableSpec(
    "anime_company",
    (
        _ANIME_ID,
        _COMPANY_ID,
        Field("role", required=True, max_length=50),
        Field("role_key"),
    ),
    keys=("anime_id", "company_id", "role_key"),
    parents=(TITLES, COMPANIES),
)

APPEARANCES = TableSpec(
    "anime_character",
    (_ANIME_ID, _CHARACTER_ID, Field("role", max_length=50)),
    keys=("anime_id", "character_id"),
    parents=(TITLES, CHARACTERS),
)

VOICE_CREDITS = TableSpec(
    "anime_voice_actor",
    (
        _ANIME_ID,
        _CHARACTER_ID,
        _PERSON_ID,
        Field("language", required=True, max_length=50),
        Field("language_key"),
    ),
    keys=("anime_id", "character_id", "person_id", "language_key"),
    parents=(TITLES, CHARACTERS, VOICE_ACTORS),
)

TABLES = (
    TITLES,
    GENRES,
    GENRE_LINKS,
    ENTITIES,
    COMPANIES,
    CHARACTERS,
    VOICE_ACTORS,
    CREDITS,
    APPEARANCES,
    VOICE_CREDITS,
)

# Raw analyst corrections. They are stored separately and never modify the ten warehouse tables.
DATE_FIXES = TableSpec(
    "date_fixes",
    fields(fix_no="bigint", anime_id="bigint", start_date="string"),
    keys=("fix_no",),
)

# The lowercase entity types loaded into each master table.
MASTER_TYPES = {
    CHARACTERS: ("character",),
    VOICE_ACTORS: ("voice_actor",),
    COMPANIES: ("studio", "producer"),
}
MASTERS = tuple(MASTER_TYPES)

IS_STUDIO = "role_key = 'studio'"
IS_PRODUCER = "role_key = 'producer'"
IS_JAPANESE = "language_key = 'japanese'"
