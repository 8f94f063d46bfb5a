"""Definitions and readers for the raw catalogue feeds, stored as Parquet tables or CSV files with headers."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.parsing import as_written_by_programs, parse_as
from titlemill.functions.text import null_tokens
from titlemill.operators.constraints import REASON_COLUMN
from titlemill.operators.frames import (
    conform_to_schema,
    require_columns,
    union_with_label,
    union_all,
)
from titlemill.operators.ranking import add_scan_row_numbers
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import materialize
from titlemill.runtime.session import run_concurrently, create_small_df
from titlemill.sources.csv_files import scan_csv


@dataclass(frozen=True)
class Feed:
    """A raw input stored as ``<name>.parquet`` or ``<name>.csv``, either a single file or a folder of files.

    Only ``free_text`` feeds may contain line breaks inside CSV cells. The files of other feeds are splittable.
    """

    name: str
    schema: str
    optional_columns: tuple[str, ...] = ()
    optional: bool = False
    free_text: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def file_columns(self) -> list[str]:
        """The feed's columns in default file order, excluding ``line_no`` and ``export_date``."""
        return [name for name in self.types if name not in ("line_no", "export_date")]

    @property
    def id_columns(self) -> list[str]:
        return [name for name in self.types if name.endswith("_id")]


TITLE_FEED = Feed(
    "anime",
    "line_no bigint, anime_id bigint, title string, score double, rank bigint, popularity bigint, "
    "members bigint, synopsis string, start_date string, end_date string, type string, episodes string, "
    "image_url string, export_date date",
    free_text=True,
)
GENRE_FEED = Feed("anime_genres", "anime_id bigint, genre string, export_date date")
ENTITY_FEED = Feed(
    "entities",
    "line_no bigint, entity_id bigint, entity_type string, name string, image_url string, export_date date",
    free_text=True,
)
CREDIT_FEED = Feed(
    "anime_companies",
    "line_no bigint, anime_id bigint, company_id bigint, role string, export_date date",
)
APPEARANCE_FEED = Feed(
    "anime_characters",
    "line_no bigint, anime_id bigint, character_id bigint, role string, export_date date",
    optional_columns=("role",),
    optional=True,
)
CASTING_FEED = Feed(
    "anime_voice_actors",
    "line_no bigint, character_id bigint, person_id bigint, language string, export_date date",
    optional_columns=("language",),
)
DATE_FIX_FEED = Feed(
    "date_fixes",
    "fix_no bigint, anime_id bigint, start_date string",
    optional=True,
    free_text=True,
)
UPLOAD_FEED = Feed(
    "csv_uploads", "upload_id bigint, feed string, content string", free_text=True
)

CATALOG_FEEDS = (
    TITLE_FEED,
    GENRE_FEED,
    ENTITY_FEED,
    CREDIT_FEED,
    APPEARANCE_FEED,
    CASTING_FEED,
)


class FeedFile(NamedTuple):
    feed: str
    path: str
    length: int
    modified: int


def filter_by_export_date(df: DataFrame, export_date: date) -> DataFrame:
    """Return the rows for one export date, including late-arriving rows delivered with another export."""
    return df.filter(f"export_date = DATE '{export_date}'")


class ExportReader:
    """Reader for a folder of feeds. ``exports[feed]`` returns the uncleaned feed conformed to its declared schema.

    Any feed may omit ``export_date``. A CSV feed may also omit ``line_no``, which then follows file order.
    CSV columns are matched by header name, or by position if ``by_position`` is set. Unparseable IDs are
    treated as null. Records that are malformed or have any other unparseable value are excluded and reported
    by ``unreadable``. In ``strict`` mode, an unparseable value fails the job instead.

    Pass a subset of ``files`` as ``only`` to restrict the reader to those files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        strict: bool = False,
        by_position: bool = False,
        only: Sequence[FeedFile] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.strict = strict
        self.by_position = by_position
        self._only = only
        self._names = filesystem.list_names(spark, self.folder)
        self._files: dict[Feed, list[FeedFile]] = {}
        self._stored: dict[Feed, DataFrame] = {}
        self._parsed: dict[Feed, DataFrame] = {}

    def __getitem__(self, feed: Feed) -> DataFrame:
        self._check_columns(feed)
        df = (
            self._parse_csv(feed).filter(f"{REASON_COLUMN} IS NULL")
            if self._is_csv(feed)
            else self.as_stored(feed)
        )
        return conform_to_schema(df, feed.types)

    def __contains__(self, feed: Feed) -> bool:
        return any(
            f"{feed.name}.{extension}" in self._names
            for extension in ("parquet", "csv")
        )

    def unreadable(self, feed: Feed) -> list[DataFrame]:
        """Return a list with one DataFrame of rejected records' ``line_no`` and ``reason``; empty if not CSV."""
        if not self._is_csv(feed):
            return []
        rejected_df = self._parse_csv(feed).filter(f"{REASON_COLUMN} IS NOT NULL")
        return [
            conform_to_schema(
                rejected_df, {"line_no": "bigint", REASON_COLUMN: "string"}
            )
        ]

    def path(self, feed: Feed) -> str | None:
        """Return the feed's path, or ``None`` if it is optional and missing, or ``only`` excludes all its files."""
        if self._only is not None and not self._chosen_paths(feed):
            return None
        for name in (f"{feed.name}.parquet", f"{feed.name}.csv"):
            if name in self._names:
                return filesystem.join(self.folder, name)
        if feed.optional:
            return None
        raise FileNotFoundError(
            f"{self.folder} has neither {feed.name}.parquet nor {feed.name}.csv"
        )

    def as_stored(self, feed: Feed) -> DataFrame:
        """Return the feed with the schema of its source files."""
        return (
            self._scan(feed).drop("is_malformed")
            if self._is_csv(feed)
            else self._scan(feed)
        )

    def validate(self, feeds: Sequence[Feed] = CATALOG_FEEDS) -> None:
        """Raise if a required feed or column is missing. Reads headers only and writes nothing."""
        run_concurrently(
            self.spark, [partial(self._check_columns, feed) for feed in feeds]
        )

    def files(self, feeds: Sequence[Feed] = CATALOG_FEEDS) -> list[FeedFile]:
        """List the feeds' files without opening them. Each feed's listing is cached on first access."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        paths = {
            feed.name: self.path(feed) for feed in feeds if feed not in self._files
        }
        listing_dfs = {name: reader.load(path) for name, path in paths.items() if path}
        columns = "feed", "path", "length", "unix_millis(modificationTime)"
        file_rows = (
            sorted(union_with_label(listing_dfs, "feed").selectExpr(*columns).collect())
            if listing_dfs
            else []
        )
        for feed in feeds:
            self._files.setdefault(
                feed, [FeedFile(*row) for row in file_rows if row.feed == feed.name]
            )
        return [file for feed in feeds for file in self._files[feed]]

    def fingerprint(self, feeds: Sequence[Feed] = CATALOG_FEEDS) -> str:
        """Return a hash of the delivery's file metadata that changes when a file is added, removed or rewritten."""
        return f"files-{hashlib.sha256(repr(sorted(self.files(feeds))).encode()).hexdigest()[:16]}"

    def export_dates(self, feeds: Sequence[Feed] = CATALOG_FEEDS) -> list[date]:
        """Validate the feeds and return their distinct export dates in ascending order."""
        self.validate(feeds)
        dates_df = union_all(
            self[feed].select("export_date") for feed in feeds
        ).distinct()
        dates = [row.export_date for row in dates_df.collect()]
        if None in dates:
            raise ValueError(
                "Loading export by export needs an export_date on every row"
            )
        return sorted(dates)

    def _check_columns(self, feed: Feed) -> None:
        optional_columns = {"export_date", *feed.optional_columns}
        if self._is_csv(feed):
            optional_columns.add("line_no")
        require_columns(
            self.as_stored(feed),
            feed.types.keys() - optional_columns,
            f"Feed {feed.name} in {self.folder}",
        )

    def _is_csv(self, feed: Feed) -> bool:
        return (self.path(feed) or "").endswith(".csv")

    def _chosen_paths(self, feed: Feed) -> list[str]:
        return [file.path for file in self._only or () if file.feed == feed.name]

    def _scan(self, feed: Feed) -> DataFrame:
        if feed not in self._stored:
            path = self.path(feed)
            self._stored[feed] = (
                self._open(feed, path)
                if path
                else create_small_df(self.spark, [], feed.schema)
            )
        return self._stored[feed]

    def _open(self, feed: Feed, path: str) -> DataFrame:
        paths = self._chosen_paths(feed) or [path]
        if self._is_csv(feed):
            return scan_csv(
                self.spark,
                paths,
                feed.file_columns if self.by_position else (),
                feed.free_text,
            )
        # Set basePath to preserve partition columns when reading individual files from a partitioned folder.
        is_subpath = paths[0].startswith(
            filesystem.join(filesystem.qualify_path(self.spark, path), "")
        )
        return self.spark.read.options(
            **({"basePath": path} if is_subpath else {})
        ).parquet(*paths)

    def _parse_csv(self, feed: Feed) -> DataFrame:
        """Cast a CSV feed to its declared types, setting a ``reason`` on invalid records. Files are parsed once."""
        if feed not in self._parsed:
            raw_df = self._scan(feed)
            has_line_no = "line_no" in raw_df.columns
            raw_df = (
                materialize(raw_df, compact=True)
                if has_line_no
                else add_scan_row_numbers(raw_df, "line_no")
            )
            columns_to_cast = [
                name
                for name, dtype in raw_df.dtypes
                if dtype == "string" and feed.types.get(name, dtype) != dtype
            ]
            for normalize in (as_written_by_programs, null_tokens):
                raw_df = raw_df.withColumns(
                    {name: normalize(name) for name in columns_to_cast}
                )
            parsed_columns = {
                name: parse_as(name, feed.types[name], self.strict)
                for name in columns_to_cast
            }
            reason = F.when(F.col("is_malformed"), "record: malformed")
            for name in (
                name for name in columns_to_cast if name not in feed.id_columns
            ):
                reason = reason.when(
                    F.isnotnull(name) & F.isnull(parsed_columns[name]),
                    f"{name}: unreadable",
                )
            self._parsed[feed] = raw_df.withColumns(
                parsed_columns | {REASON_COLUMN: reason}
            )
        return self._parsed[feed]


@dataclass(frozen=True)
class DatedExportReader:
    """Reader for one export date. Unparseable records may lack a date, so only the ``first`` reader reports them."""

    exports: ExportReader
    export_date: date
    first: bool

    def __getitem__(self, feed: Feed) -> DataFrame:
        return filter_by_export_date(self.exports[feed], self.export_date)

    def unreadable(self, feed: Feed) -> list[DataFrame]:
        return self.exports.unreadable(feed) if self.first else []
