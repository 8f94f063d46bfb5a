"""Lossless round-tripping of CSV files with headers, and a reader for external CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from titlemill.sources.csv_text import split_cells
from titlemill.sources.versions import VersionedFolder

# RFC 4180: quotes are escaped by doubling, and backslashes and surrounding whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An explicit line separator stops the reader from normalizing carriage returns inside quoted cells.
_INTERNAL_CSV_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n"}

_CORRUPT_RECORD_COLUMN = "_misfit_record"


def save_csv(rows: DataFrame, folder: str, run: str = "") -> None:
    """Write ``rows`` as a new version of ``folder``, replacing the previous version once the write completes."""
    with VersionedFolder(rows.sparkSession, folder).writing(run=run) as path:
        rows.write.options(**_INTERNAL_CSV_OPTIONS).csv(path)


def save_report(rows: DataFrame, folder: str, run: str = "") -> None:
    """Write a small report, such as one row per model term, to a single CSV file, preserving row order."""
    save_csv(rows.coalesce(1), folder, run)


def load_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the latest version written by ``save_csv``. The read fails if a value does not match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_INTERNAL_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(VersionedFolder(spark, folder).latest())


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header into string columns, and add an ``is_malformed`` flag.

    A record is malformed if it has more cells than the header, or fewer due to an unclosed quote. Other short
    records are padded. If ``columns`` is given, cells are mapped by position, ignoring extra cells and the header.

    Set ``multi_line`` if cells may contain line breaks. Such files are not splittable, so each is read by one task.
    Only the header is read eagerly.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=bool(columns)
    )
    if columns:
        return (
            reader.schema(_string_schema(columns))
            .csv(path)
            .withColumn("is_malformed", F.lit(False))
        )
    # Disable column pruning, because Spark only checks a record's cell count when it parses every cell.
    schema = _string_schema([*reader.csv(path).columns, _CORRUPT_RECORD_COLUMN])
    df = (
        reader.schema(schema)
        .options(columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, columnPruning=False)
        .csv(path)
    )
    has_extra_cells = F.size(split_cells(_CORRUPT_RECORD_COLUMN)) >= len(schema)
    has_unclosed_quote = F.regexp_count(_CORRUPT_RECORD_COLUMN, F.lit('"')) % 2 == 1
    return df.withColumn(
        "is_malformed",
        F.isnotnull(_CORRUPT_RECORD_COLUMN) & (has_extra_cells | has_unclosed_quote),
    ).drop(_CORRUPT_RECORD_COLUMN)


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
