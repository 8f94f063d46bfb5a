"""Parsing of numbers and dates from string columns.

Spark's lenient casts hide malformed data: ``'12d'`` casts to a double and ``'2003'`` to a date. Each
parser therefore validates the format first. Invalid input yields null, or raises an error if ``strict``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def whole_number(name: str, strict: bool = False) -> Column:
    """Parse a 64-bit integer with an optional sign and an optional all-zero fraction, such as ``12.0``."""
    cast_sql = f"try_cast(substring_index(`{name}`, '.', 1) AS BIGINT)"
    return _parse(name, r"[+-]?[0-9]++(?:\.0*+)?", cast_sql, strict)


def plain_integer(name: str) -> Column:
    """Parse a 64-bit integer with an optional sign and no fraction."""
    return _parse(name, r"[+-]?[0-9]++", f"try_cast(`{name}` AS BIGINT)", strict=False)


def decimal_number(name: str, strict: bool = False) -> Column:
    """Parse a double with an optional sign, fraction and exponent."""
    return _parse(name, _DECIMAL_PATTERN, f"try_cast(`{name}` AS DOUBLE)", strict)


def parse_padded_number(name: str) -> Column:
    """Parse a double like ``decimal_number``, allowing leading and trailing spaces."""
    return _parse(
        name, f" *+{_DECIMAL_PATTERN} *+", f"try_cast(`{name}` AS DOUBLE)", strict=False
    )


def int_or_zero(name: str) -> Column:
    """Parse a padded number and truncate it toward zero. Return 0 if it is null, invalid or overflows 32 bits."""
    return F.coalesce(parse_padded_number(name).try_cast("int"), F.lit(0))


def calendar_date(name: str, strict: bool = False) -> Column:
    """Parse a valid year-month-day date with a four-digit year and a one- or two-digit month and day."""
    return _parse(
        name,
        r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
        f"try_cast(`{name}` AS DATE)",
        strict,
    )


def nan_to_null(name: str) -> Column:
    """Cast the named column to double, replacing NaN and non-numeric values with null."""
    return F.expr(f"nanvl(try_cast(`{name}` AS DOUBLE), NULL)")


def parse_as(name: str, data_type: str, strict: bool = False) -> Column:
    """Parse the named string column as ``string``, ``bigint``, ``double`` or ``date``."""
    if data_type == "string":
        return F.expr(f"`{name}`")
    parsers = {"bigint": whole_number, "double": decimal_number, "date": calendar_date}
    return parsers[data_type](name, strict)


def as_written_by_programs(name: str) -> Column:
    """Trim spaces and tabs, and rewrite ``inf`` or ``infinity`` as ``1e999``, which overflows a double to infinity."""
    return F.regexp_replace(
        F.expr(f"btrim(`{name}`, ' \\t')"), r"(?i)^([+-]?)inf(inity)?$", "$11e999"
    )


def _parse(name: str, pattern: str, cast_sql: str, strict: bool) -> Column:
    parsed_sql = f"IF(`{name}` RLIKE r'^{pattern}\\z', {cast_sql}, NULL)"
    if strict:
        error_sql = f"raise_error(concat('Unreadable {name}: ', `{name}`))"
        parsed_sql = f"coalesce({parsed_sql}, IF(`{name}` IS NULL, NULL, {error_sql}))"
    return F.expr(parsed_sql)
