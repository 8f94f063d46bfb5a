"""The persisted warehouse: ten keyed tables and the steps that load them from a delivery of raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import REASON_COLUMN, TableSpec, mark_orphans
from titlemill.operators.dictionary import build_new_entries
from titlemill.operators.frames import union_all
from titlemill.operators.joins import flag_known_keys, lookup_join, prefilter_by_keys
from titlemill.operators.merge import (
    first_per_key_with_count,
    filter_matching_keys,
    deduplicate_sparse,
    upsert,
)
from titlemill.plans import cleaning
from titlemill.plans.schema import (
    APPEARANCES,
    CHARACTERS,
    COMPANIES,
    CREDITS,
    DATE_FIXES,
    ENTITIES,
    GENRE_LINKS,
    GENRES,
    TABLES,
    TITLES,
    VOICE_ACTORS,
    VOICE_CREDITS,
)
from titlemill.runtime.scratch import materialize, scratch_scope
from titlemill.runtime.session import run_concurrently, side_by_side
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CASTING_FEED,
    CREDIT_FEED,
    DATE_FIX_FEED,
    ENTITY_FEED,
    GENRE_FEED,
    TITLE_FEED,
    DatedExportReader,
    ExportReader,
    Feed,
)
from titlemill.sources.tables import KeyedTable

# Raw rows by feed: either an entire export folder or the subset for one export date.
Delivery = ExportReader | DatedExportReader

# Duplicate incomplete links are quarantined as a single row. This column holds the original row count.
COPIES_COLUMN = "copies"


class Precedence(NamedTuple):
    """The earlier runs whose rows a late-arriving delivery must not overwrite."""

    over_titles: Sequence[str] = ()
    over_entities: Sequence[str] = ()


class Warehouse:
    """The tables stored under ``folder``. Use ``warehouse[spec]`` to access a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def __getitem__(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, spec)

    def state(self) -> str:
        """Return a version identifier for downstream runs that changes on every write to the ten tables."""
        latest_versions = [
            version.number
            for spec in TABLES
            for version in self[spec].folder.versions()[-1:]
        ]
        return f"warehouse-{sum(latest_versions)}"

    def recreate(self) -> None:
        """Recreate all ten tables and the date corrections table as empty tables."""
        run_concurrently(
            self.spark, [self[spec].create for spec in (*TABLES, DATE_FIXES)]
        )

    def load(
        self,
        delivery: Delivery,
        runs: Mapping[TableSpec, str],
        precedence: Precedence = Precedence(),
    ) -> None:
        """Merge a delivery into the tables in ``runs``, which must also include their dependencies.

        Parent tables load before link tables, and each table is committed separately under its run name.
        Retrying the same runs after an interruption therefore loads only the uncommitted tables.
        """
        loader = _Loader(self, delivery, runs, precedence)

        def load_table(spec: TableSpec, dependencies: list[Future]) -> None:
            for dependency in dependencies:
                dependency.result()
            if not self[spec].has_run(runs[spec]):
                TABLE_LOADS[spec].step(loader)

        with side_by_side(self.spark) as submit:
            futures: dict[TableSpec, Future] = {}
            for spec in resolve_load_order(runs):
                futures[spec] = submit(
                    load_table,
                    spec,
                    [futures[upstream] for upstream in TABLE_LOADS[spec].after],
                )

    def set_aside(self, spec: TableSpec, *runs: str) -> DataFrame:
        """Return the ``reason``, first ``line_no`` and ``row_count`` of each quarantine entry for a table."""
        quarantined_df = self[spec].quarantined(*runs, **{COPIES_COLUMN: "bigint"})
        return quarantined_df.selectExpr(
            REASON_COLUMN, "line_no", f"coalesce({COPIES_COLUMN}, 1) AS row_count"
        )

    def keep_date_fixes(self, exports: ExportReader) -> None:
        """Upsert any date corrections from the exports so that analyses can also read them from the warehouse."""
        if DATE_FIX_FEED in exports:
            fixes_table = self[DATE_FIXES]
            fixes_df = union_all(
                [exports[DATE_FIX_FEED], *exports.unreadable(DATE_FIX_FEED)]
            )
            fixes_table.upsert(
                fixes_df, fixes_table.run_for(exports.fingerprint([DATE_FIX_FEED]))
            )


def mark_superseded(df: DataFrame, table: KeyedTable, runs: Sequence[str]) -> DataFrame:
    """Set a rejection ``reason`` on rows whose key was written by one of ``runs``, to prevent overwrites."""
    if not runs:
        return df
    (key,) = table.spec.keys
    flagged_df = flag_known_keys(
        df, table.written(*runs).select(key).distinct(), key, "is_superseded"
    )
    reason = F.expr(
        f"coalesce({REASON_COLUMN}, IF(is_superseded, '{key}: superseded', NULL))"
    )
    return flagged_df.withColumn(REASON_COLUMN, reason).drop("is_superseded")


@dataclass(frozen=True)
class _Loader:
    """The per-table steps of a single warehouse load."""

    warehouse: Warehouse
    delivery: Delivery
    runs: Mapping[TableSpec, str]
    precedence: Precedence

    def titles(self) -> None:
        cleaned_df = cleaning.title_rows(self.delivery[TITLE_FEED])
        deduplicated_df = deduplicate_sparse(
            cleaned_df, TITLES.keys, "line_no", cleaning.first_listings
        )
        titles_df = mark_superseded(
            deduplicated_df, self.warehouse[TITLES], self.precedence.over_titles
        )
        self.warehouse[TITLES].upsert(
            self._and_unreadable(TITLES, titles_df), self.runs[TITLES]
        )

    def genres(self) -> None:
        genres_table = self.warehouse[GENRES]
        labels_df = cleaning.genre_labels(
            self.delivery[GENRE_FEED].select("genre").distinct()
        )
        new_genres_df = build_new_entries(
            labels_df, genres_table.read(), "genre_key", "genre_name", "genre_id"
        )
        genres_table.append(new_genres_df, self.runs[GENRES])

    def genre_links(self) -> None:
        df = cleaning.clean_genre_links(self.delivery[GENRE_FEED]).select(
            "anime_id", "genre_key", REASON_COLUMN
        )
        links_df = _deduplicate_links(df, ["anime_id", "genre_key"])
        with_ids_df = lookup_join(
            links_df, self.warehouse[GENRES].read(), "genre_key", "left"
        )
        self._insert_checked(
            GENRE_LINKS, with_ids_df.drop("genre_key", "genre_name"), [TITLES]
        )

    def entities(self) -> None:
        deduplicated_df = cleaning.deduplicate_entities(
            self.delivery[ENTITY_FEED], sieved=True
        )
        entities_df = mark_superseded(
            deduplicated_df, self.warehouse[ENTITIES], self.precedence.over_entities
        )
        self.warehouse[ENTITIES].upsert(
            self._and_unreadable(ENTITIES, entities_df), self.runs[ENTITIES]
        )

    def companies(self) -> None:
        target_table = self.warehouse[COMPANIES]
        staging_table = self.warehouse[ENTITIES]
        source_df = cleaning.deduplicate_raw_companies(self.delivery[ENTITY_FEED])
        source_df = mark_superseded(
            source_df, target_table, self.precedence.over_entities
        )
        staged_df = staging_table.read()
        if target_table.runs():
            staged_df = filter_matching_keys(
                staged_df, self.delivery[ENTITY_FEED], ENTITIES.keys
            )
        companies_df = upsert(
            cleaning.filter_accepted(source_df).drop("line_no"),
            cleaning.select_master_entities(staged_df, COMPANIES),
            COMPANIES.keys,
        )
        target_table.upsert(
            union_all([companies_df, cleaning.filter_rejected(source_df)]),
            self.runs[COMPANIES],
        )

    def master(self, spec: TableSpec) -> None:
        staged_df = self.warehouse[ENTITIES].written(self.runs[ENTITIES])
        self.warehouse[spec].upsert(
            cleaning.select_master_entities(staged_df, spec), self.runs[spec]
        )

    def credits(self) -> None:
        links_df = _deduplicate_links(
            cleaning.clean_credits(self.delivery[CREDIT_FEED]), CREDITS.keys
        )
        self._insert_checked(CREDITS, links_df, CREDITS.parents)

    def appearances(self) -> None:
        links_df = _deduplicate_links(
            cleaning.clean_appearances(self.delivery[APPEARANCE_FEED]), APPEARANCES.keys
        )
        self._insert_checked(APPEARANCES, links_df, APPEARANCES.parents)

    def voice_credits(self) -> None:
        """Load voice credits, treating a casting's character as unknown unless it appears in a stored title."""
        links_df = _deduplicate_links(
            cleaning.clean_castings(self.delivery[CASTING_FEED]), cleaning.CASTING_KEYS
        )
        appearances_df = self.warehouse[APPEARANCES].keys()
        feed_ids_df = self._named(VOICE_CREDITS)
        if self.warehouse[VOICE_CREDITS].runs():
            appearances_df = prefilter_by_keys(
                appearances_df, feed_ids_df.select("character_id")
            )
        parent_keys = {
            "person_id": self.warehouse[VOICE_ACTORS].keys(),
            "character_id": appearances_df.drop("anime_id"),
        }
        with scratch_scope():
            castings_df = materialize(
                mark_orphans(links_df, parent_keys, feed_ids_df), compact=True
            )
            credits_df = cleaning.build_voice_credits(
                appearances_df, cleaning.filter_accepted(castings_df), stored=True
            )
            self._insert(
                VOICE_CREDITS,
                union_all([credits_df, cleaning.filter_rejected(castings_df)]),
            )

    def _insert_checked(
        self, spec: TableSpec, links_df: DataFrame, parents: Iterable[TableSpec]
    ) -> None:
        parent_keys = {
            parent.keys[0]: self.warehouse[parent].keys() for parent in parents
        }
        feed_ids_df = self._named(spec)
        with scratch_scope():
            self._insert(spec, mark_orphans(links_df, parent_keys, feed_ids_df))

    def _insert(self, spec: TableSpec, links_df: DataFrame) -> None:
        self.warehouse[spec].insert_new(
            self._and_unreadable(spec, links_df),
            self.runs[spec],
            named=self._named(spec),
        )

    def _and_unreadable(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return union_all([df, *self.delivery.unreadable(TABLE_LOADS[spec].feed)])

    def _named(self, spec: TableSpec) -> DataFrame:
        """Select the ID columns from a link table's source feed."""
        feed = TABLE_LOADS[spec].feed
        return self.delivery[feed].select(*feed.id_columns)


def _deduplicate_links(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per link. Only incomplete links are counted, as dropping valid duplicates loses no data."""
    links_df = first_per_key_with_count(
        df, [*keys, REASON_COLUMN], "line_no", COPIES_COLUMN
    )
    return links_df.withColumn(
        COPIES_COLUMN, F.expr(f"IF({cleaning.IS_REJECTED}, {COPIES_COLUMN}, NULL)")
    )


class TableLoad(NamedTuple):
    """A table's source feed, its load step, and the upstream tables that must be loaded first."""

    feed: Feed
    step: Callable[[_Loader], None]
    after: tuple[TableSpec, ...] = ()


TABLE_LOADS = {
    TITLES: TableLoad(TITLE_FEED, _Loader.titles),
    GENRES: TableLoad(GENRE_FEED, _Loader.genres),
    GENRE_LINKS: TableLoad(GENRE_FEED, _Loader.genre_links, GENRE_LINKS.parents),
    ENTITIES: TableLoad(ENTITY_FEED, _Loader.entities),
    COMPANIES: TableLoad(ENTITY_FEED, _Loader.companies, (ENTITIES,)),
    CHARACTERS: TableLoad(
        ENTITY_FEED, partial(_Loader.master, spec=CHARACTERS), (ENTITIES,)
    ),
    VOICE_ACTORS: TableLoad(
        ENTITY_FEED, partial(_Loader.master, spec=VOICE_ACTORS), (ENTITIES,)
    ),
    CREDITS: TableLoad(CREDIT_FEED, _Loader.credits, CREDITS.parents),
    APPEARANCES: TableLoad(APPEARANCE_FEED, _Loader.appearances, APPEARANCES.parents),
    VOICE_CREDITS: TableLoad(
        CASTING_FEED, _Loader.voice_credits, (APPEARANCES, VOICE_ACTORS)
    ),
}


def resolve_load_order(tables: Iterable[TableSpec]) -> list[TableSpec]:
    """Return ``tables`` and their dependencies in topological order, without duplicates."""
    return list(
        dict.fromkeys(
            table
            for spec in tables
            for table in (*resolve_load_order(TABLE_LOADS[spec].after), spec)
        )
    )


def get_required_feeds(tables: Iterable[TableSpec]) -> list[Feed]:
    """Return the feeds required to load ``tables`` and their dependencies."""
    return list(
        dict.fromkeys(TABLE_LOADS[spec].feed for spec in resolve_load_order(tables))
    )
