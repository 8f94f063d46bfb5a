"""Read access to the cleaned catalog, backed by either a loaded warehouse or raw exports."""

from __future__ import annotations

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import REASON_COLUMN, TableSpec
from titlemill.operators.joins import filter_known_keys
from titlemill.operators.merge import first_per_key, upsert
from titlemill.plans import cleaning, schema
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import materialize_partitioned
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CASTING_FEED,
    CREDIT_FEED,
    DATE_FIX_FEED,
    ENTITY_FEED,
    GENRE_FEED,
    TITLE_FEED,
    ExportReader,
)


class Catalog(Protocol):
    """The warehouse tables as DataFrames, with voice credits exposed as two projections.

    ``castings`` holds the distinct voice credits without title IDs. ``casts`` links titles to people with
    an ``is_japanese`` flag and may contain duplicates. Master tables only guarantee ID and name columns.
    ``genre_id`` is only meaningful as the join key between ``genre_links`` and ``genres``.
    """

    titles: DataFrame
    genres: DataFrame
    genre_links: DataFrame
    companies: DataFrame
    characters: DataFrame
    voice_actors: DataFrame
    credits: DataFrame
    appearances: DataFrame
    castings: DataFrame
    casts: DataFrame


def is_warehouse(spark: SparkSession, source: str) -> bool:
    return filesystem.exists(spark, filesystem.join(source, schema.TITLES.name))


def has_catalog(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` contains either a warehouse or raw exports."""
    return is_warehouse(spark, source) or TITLE_FEED in ExportReader(spark, source)


def read_date_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Read date corrections from the feed in ``source``, falling back to its warehouse table."""
    exports = ExportReader(spark, source)
    return (
        exports[DATE_FIX_FEED]
        if DATE_FIX_FEED in exports
        else Warehouse(spark, source)[schema.DATE_FIXES].read()
    )


def open_catalog(
    spark: SparkSession, source: str, check_titles: bool = True
) -> Catalog:
    """Open the catalog in ``source``, which is either a warehouse or a folder of raw exports.

    Jobs that already join every link table to the titles can pass ``check_titles=False``. This saves one
    join per link table, but links may then reference unknown titles.
    """
    if is_warehouse(spark, source):
        return StoredCatalog(Warehouse(spark, source))
    return ExportCatalog(ExportReader(spark, source), check_titles)


def select_casts(voice_credits: DataFrame) -> DataFrame:
    return voice_credits.selectExpr(
        "anime_id", "person_id", f"{schema.IS_JAPANESE} AS is_japanese"
    )


class StoredCatalog:
    """A catalog backed by a snapshot of the warehouse, taken when the catalog is opened."""

    def __init__(self, warehouse: Warehouse):
        self.titles = warehouse[schema.TITLES].read()
        self.genres = warehouse[schema.GENRES].read()
        self.genre_links = warehouse[schema.GENRE_LINKS].read()
        self.companies = warehouse[schema.COMPANIES].read()
        self.characters = warehouse[schema.CHARACTERS].read()
        self.voice_actors = warehouse[schema.VOICE_ACTORS].read()
        self.credits = warehouse[schema.CREDITS].read()
        self.appearances = warehouse[schema.APPEARANCES].read()
        voice_credits = warehouse[schema.VOICE_CREDITS].read()
        self.castings = voice_credits.groupBy(*cleaning.CASTING_KEYS).agg(
            F.min("language").alias("language")
        )
        self.casts = select_casts(voice_credits)


class ExportCatalog:
    """A lazily evaluated catalog, equivalent to loading the exports into an empty warehouse.

    Only the feeds and columns that a job uses are processed. Only entity IDs are materialized to scratch
    storage, because most link tables are validated against them.
    """

    def __init__(self, exports: ExportReader, check_titles: bool = True):
        self._exports = exports
        self._check_titles = check_titles

    @cached_property
    def loaded_listings(self) -> DataFrame:
        """The source record of each loaded title, including ``line_no`` and ``raw_start_date``."""
        cleaned = cleaning.title_rows(
            self._exports[TITLE_FEED], keep_raw=["start_date"]
        )
        # Unlike the reason string, a boolean is fixed-width, so numeric-only projections deduplicate without a sort.
        flagged = cleaned.withColumn("accepted", F.isnull(REASON_COLUMN))
        return first_per_key(flagged, schema.TITLES.keys, "line_no").filter("accepted")

    @cached_property
    def titles(self) -> DataFrame:
        return self.loaded_listings.selectExpr(*schema.TITLES.columns)

    @cached_property
    def genres(self) -> DataFrame:
        labels = cleaning.genre_labels(
            self._exports[GENRE_FEED].select("genre").distinct()
        )
        return labels.groupBy(F.expr("genre_key AS genre_id")).agg(
            F.min("genre_name").alias("genre_name")
        )

    @cached_property
    def genre_links(self) -> DataFrame:
        labels = cleaning.genre_labels(self._exports[GENRE_FEED])
        return self._of_titles(
            labels.selectExpr("anime_id", "genre_key AS genre_id").distinct()
        )

    @cached_property
    def companies(self) -> DataFrame:
        raw_companies = cleaning.filter_accepted(
            cleaning.deduplicate_raw_companies(self._exports[ENTITY_FEED])
        )
        return upsert(
            raw_companies.select("company_id", "name"),
            self._master(schema.COMPANIES),
            schema.COMPANIES.keys,
        )

    @cached_property
    def characters(self) -> DataFrame:
        return self._master(schema.CHARACTERS)

    @cached_property
    def voice_actors(self) -> DataFrame:
        return self._master(schema.VOICE_ACTORS)

    @cached_property
    def credits(self) -> DataFrame:
        links = _deduplicate_links(
            cleaning.clean_credits(self._exports[CREDIT_FEED]), schema.CREDITS.keys
        )
        return self._of_titles(self._of_known(schema.COMPANIES, links))

    @cached_property
    def appearances(self) -> DataFrame:
        links = _deduplicate_links(
            cleaning.clean_appearances(self._exports[APPEARANCE_FEED]),
            schema.APPEARANCES.keys,
        )
        return self._of_titles(self._of_known(schema.CHARACTERS, links))

    @cached_property
    def castings(self) -> DataFrame:
        links = _deduplicate_links(
            cleaning.clean_castings(self._exports[CASTING_FEED]), cleaning.CASTING_KEYS
        )
        return self._of_known(schema.VOICE_ACTORS, links)

    @cached_property
    def casts(self) -> DataFrame:
        castings = cleaning.aggregate_castings(
            cleaning.filter_accepted(
                cleaning.clean_castings(self._exports[CASTING_FEED])
            )
        )
        appearance_keys = self.appearances.select(*schema.APPEARANCES.keys)
        return cleaning.build_voice_credits(
            appearance_keys, self._of_known(schema.VOICE_ACTORS, castings)
        )

    def ids(self, master_spec: TableSpec) -> DataFrame:
        """Return the distinct IDs of a master table. Much cheaper than building the table with its names."""
        ids = self._winners[schema.MASTERS.index(master_spec)].selectExpr(
            f"entity_id AS {master_spec.keys[0]}"
        )
        if master_spec is not schema.COMPANIES:
            return ids
        raw_companies = cleaning.filter_accepted(
            cleaning.select_raw_companies(self._exports[ENTITY_FEED])
        )
        return ids.union(raw_companies.select("company_id")).distinct()

    @cached_property
    def _winners(self) -> list[DataFrame]:
        """The ID and ``line_no`` of each deduplicated entity, as one DataFrame per master table."""
        entities = cleaning.deduplicate_entities(self._exports[ENTITY_FEED]).filter(
            "master_no IS NOT NULL"
        )
        return materialize_partitioned(
            entities.select("entity_id", "line_no", "master_no"),
            "master_no",
            len(schema.MASTERS),
        )

    def _master(self, master_spec: TableSpec) -> DataFrame:
        entities = cleaning.entity_values(self._exports[ENTITY_FEED])
        deduplicated = filter_known_keys(
            entities, self._winners[schema.MASTERS.index(master_spec)], "line_no"
        )
        return deduplicated.selectExpr(f"entity_id AS {master_spec.keys[0]}", "name")

    def _of_known(self, master_spec: TableSpec, links: DataFrame) -> DataFrame:
        return filter_known_keys(links, self.ids(master_spec), master_spec.keys[0])

    def _of_titles(self, links: DataFrame) -> DataFrame:
        return (
            filter_known_keys(links, self.titles, "anime_id")
            if self._check_titles
            else links
        )


def _deduplicate_links(links: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Deduplicate valid links before joining: duplicates compress so well that Spark would not detect the skew."""
    return first_per_key(
        cleaning.filter_accepted(links).drop("export_date"), keys, "line_no"
    ).drop("line_no")
