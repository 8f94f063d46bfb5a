"""Text cleaning and normalization."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that exports use for missing values. Matching is case-sensitive and applies to the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values produced when a null is converted to a string.
STRINGIFIED_NULLS = ("", "nan", "None", "NaN")

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def null_tokens(name: str, tokens: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace values of the named string column that match any of ``tokens`` with null."""
    sql_literals = ", ".join(
        "'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'" for token in tokens
    )
    return F.expr(f"IF(`{name}` IN ({sql_literals}), NULL, `{name}`)")


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def undouble(label: Column | str) -> Column:
    """Collapse an already trimmed label to its first word if it is exactly that word twice, ignoring case."""
    first_word = F.regexp_extract(label, r"(?U)^(\S++)\s++\S++\z", 1)
    second_word = F.regexp_extract(label, r"(?U)^\S++\s++(\S++)\z", 1)
    repeated_word = F.when(
        F.equal_null(F.lower(first_word), F.lower(second_word)),
        F.nullif(first_word, F.lit("")),
    )
    return F.coalesce(repeated_word, label)


def fold(text: Column | str) -> Column:
    """Normalize text to a case- and accent-insensitive comparison key.

    Whitespace remains significant, which rules out Spark's ``UNICODE_CI_AI`` collation because it treats
    all kinds of space as equal. A plain string key also keeps aggregation hash-based, can be stored, and
    supports Parquet predicate pushdown.
    """
    lowered = F.lower(text)
    is_ascii = F.equal_null(F.octet_length(text), F.char_length(text))
    unaccented = F.translate(
        F.regexp_replace(lowered, r"\p{Mn}", ""), *_build_accent_table()
    )
    return F.coalesce(F.when(is_ascii, lowered), unaccented)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map accented lowercase letters to their NFD base letters."""
    base_letters = {"ς": "σ"}
    for letter in map(chr, range(0x80, 0x10000)):
        if letter.isalpha() and letter == letter.lower():
            base, *marks = unicodedata.normalize("NFD", letter)
            if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
                base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
