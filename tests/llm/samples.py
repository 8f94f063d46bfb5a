"""Small test corpora. All text in these tests is synthetic, including the toxic examples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.runtime.session import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "key variant row node score spans hits words kept length rank slice bucket n_removed toxic a.b".split()


def words(
    seed: int | str,
    count: int,
    letters: str = "abcdefghijklmnop",
    vocabulary: int = 5000,
) -> list[str]:
    """Sample ``count`` random words from a vocabulary determined only by its size and ``letters``."""
    rng = random.Random(seed)
    return [_make_word(rng.randrange(vocabulary), letters) for _ in range(count)]


def random_text(seed: int | str, count: int, **options) -> str:
    return " ".join(words(seed, count, **options))


def replace_words(
    original: Sequence[str], positions: Iterable[int], tag: int | str
) -> str:
    """Return the text with the word at each of ``positions`` replaced by a unique token."""
    positions = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in positions else word for i, word in enumerate(original)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, null ids, a duplicate row, and an id with two texts."""
    duplicate_row = (first_id + 5, random_text("twice", 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c "),
        (first_id + 3, random_text("long", 30_000)),
        (first_id + 4, "x" * 100_000 + " 日本語 🙂 É\x00é"),
        duplicate_row,
        duplicate_row,
        (first_id + 6, random_text("one", 50)),
        (first_id + 6, random_text("other", 50)),
        (None, random_text("nameless", 50)),
        (None, None),
    ]


@cache
def _make_word(number: int, letters: str) -> str:
    rng = random.Random(number)
    return "".join(rng.choices(letters, k=rng.randint(3, 9)))
