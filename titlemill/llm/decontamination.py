"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li 2002), using only built-in DataFrame functions.

A *seed* is the hash of the words at a mask's 1 positions, so words at its 0 positions may differ. Benchmark items and
documents are joined on their seeds at every position. Each hit gives a candidate alignment of an item with a
document, which is then verified word by word. Only documents with a hit are processed a second time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.llm.corpus import (
    ROW_KEY_COLUMNS,
    broadcast_if_small,
    doc_id,
    row_key,
    materialize,
    stashed,
    text_or_empty,
    to_keyed_rows,
)
from titlemill.operators.joins import lookup_join


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for matching overlaps: ``window`` aligned words, of which at most ``substitutions`` differ or are missing.

    The masks must be lossless: for any placement of the substitutions, at least one mask avoids them all. An item
    shorter than the window must match in full, allowing as many substitutions as the masks still guarantee: by
    default none for 8 or 9 words, one for 10 to 12, and two for 13 to 15. Items with fewer than ``shortest_item``
    words are too common to count as contamination.

    A benchmark with up to ``broadcast_seeds`` seeds (about 50 bytes each) is broadcast, which avoids shuffling the
    corpus seeds. Larger benchmarks use a shuffle join, with the same result.
    """

    masks: tuple[str, ...] = ("1110111", "110100000111")
    window: int = 16
    substitutions: int = 3
    shortest_item: int = 8
    broadcast_seeds: int = 4_000_000

    def __post_init__(self) -> None:
        if not self.finds_all(self.window, self.substitutions) or not self.finds_all(
            self.shortest_item, 0
        ):
            raise ValueError(f"The masks {self.masks} would miss some overlaps")

    def finds_all(self, n_words: int, substitutions: int) -> bool:
        """Check whether some mask matches within ``n_words`` positions for every placement of the substitutions."""
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(n_words - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in combinations(range(n_words), substitutions)
        )

    def matches_needed(self, item_words: int) -> int:
        n_words = min(item_words, self.window)
        return n_words - max(
            (n for n in range(self.substitutions + 1) if self.finds_all(n_words, n)),
            default=0,
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the overlap's ``start`` and ``end`` word offsets in the document, its
    ``item_start`` and its number of ``matched_words``. Words are case-insensitive runs of letters and digits.

    Null and empty texts on either side never match, and long texts are not truncated. Rows with the same id and text
    are deduplicated. Rows with a duplicate or null id but different texts are evaluated separately.
    """
    return _compute_overlaps(docs, benchmark, seeds).drop(*ROW_KEY_COLUMNS)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` overlapped and maximum ``matched_words``."""
    overlaps_by_doc = _compute_overlaps(docs, benchmark, seeds).groupBy(
        *ROW_KEY_COLUMNS
    )
    overlap_stats = materialize(
        overlaps_by_doc.agg(
            F.expr("count(DISTINCT struct(item_id)) AS items"),
            F.expr("max(matched_words) most"),
        )
    )
    return (
        docs.select(doc_id(), *row_key())
        .join(broadcast_if_small(overlap_stats), ROW_KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "most IS NOT NULL contaminated",
            "nvl(items, 0) n_items",
            "nvl(most, 0) matched_words",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows for which ``find_overlaps`` finds an overlap, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _compute_overlaps(docs, benchmark, seeds).select(*ROW_KEY_COLUMNS)
    )
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys, ROW_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


@stashed
def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = (
        benchmark.select("item_id", _extract_words())
        .distinct()
        .filter(F.size("words") >= seeds.shortest_item)
    )
    items = materialize(
        items.selectExpr(
            "*", "monotonically_increasing_id() AS item", "size(words) AS item_words"
        )
    )
    seed_index = materialize(
        _explode_seeds(items, seeds).selectExpr(
            "seed", "item", "item_words", "position AS item_position"
        )
    )
    if seed_index.count() <= seeds.broadcast_seeds:
        seed_index = F.broadcast(seed_index)

    hits = _explode_seeds(docs.select(*row_key(), _extract_words()), seeds).join(
        seed_index, "seed"
    )
    alignments = hits.selectExpr(
        *ROW_KEY_COLUMNS, "item", "item_words", "position - item_position AS shift"
    ).distinct()
    candidates = materialize(
        alignments.groupBy(*ROW_KEY_COLUMNS).agg(
            F.expr("collect_list(struct(item, item_words, shift)) AS hits")
        )
    )

    texts = docs.select(doc_id(), *row_key(), "text").join(
        broadcast_if_small(candidates.select(*ROW_KEY_COLUMNS)), ROW_KEY_COLUMNS
    )
    aligned = (
        texts.join(candidates, ROW_KEY_COLUMNS)
        .withColumn("words", _extract_words())
        .select("doc_id", *ROW_KEY_COLUMNS, "words", F.inline("hits"))
    )
    passages = aligned.withColumn(
        "passage", F.expr("slice(words, greatest(shift, 0) + 1, item_words)")
    ).drop("words")
    return _verify_alignments(
        lookup_join(passages, items.drop("item_words"), "item"), seeds
    ).distinct()


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep alignments with enough matching words within one window, and compute the overlap offsets."""
    min_matches_by_length = F.lit(
        [seeds.matches_needed(n_words) for n_words in range(seeds.window + 1)]
    )
    matches_sql = "filter(sequence(0, item_words - 1), i -> words[i] = get(passage, i + least(shift, 0)))"
    runs_sql = "zip_with(matches, slice(matches, needed, item_words), (first, last) -> struct(first, last))"
    return (
        alignments.withColumn(
            "needed", min_matches_by_length[F.least("item_words", F.lit(seeds.window))]
        )
        .withColumn("matches", F.expr(matches_sql))
        .withColumn(
            "runs",
            F.expr(f"filter({runs_sql}, run -> run.last - run.first < {seeds.window})"),
        )
        .filter("size(runs) > 0")
        .withColumns(
            {"first": F.array_min("runs.first"), "last": F.array_max("runs.last")}
        )
        .selectExpr(
            "doc_id",
            *ROW_KEY_COLUMNS,
            "item_id",
            "shift + first AS start",
            "shift + last + 1 AS end",
            "first AS item_start",
            "array_position(matches, last) - array_position(matches, first) + 1 AS matched_words",
        )
    )


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Emit one ``seed`` per mask and ``position``. Uses explode because higher-order functions do not support codegen."""
    hash_exprs = []
    for mask_index, mask in enumerate(seeds.masks):
        words_sql = ", ".join(
            f"words[position + {offset}]" for offset in _mask_offsets(mask)
        )
        hash_exprs.append(
            f"IF(position + {len(mask)} <= size(words), xxhash64({mask_index}, {words_sql}), NULL)"
        )
    last_position_sql = f"greatest(size(words) - {min(map(len, seeds.masks))}, 0)"
    positions = df.selectExpr(
        "*", f"explode(sequence(0, {last_position_sql})) AS position"
    )
    return positions.selectExpr(
        "*", f"explode(array({', '.join(hash_exprs)})) AS seed"
    ).filter("seed IS NOT NULL")


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    ).alias("words")
