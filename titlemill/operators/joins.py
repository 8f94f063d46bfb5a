"""Skew-resistant joins, for tables in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.runtime.scratch import materialize

TILE_ROWS = 1_000

# Maximum number of rows to broadcast, at one or two integers per row.
BROADCAST_IDS = 1 << 20

# A key whose output is this many times its input costs more than Spark can estimate from the input bytes.
_HOT_KEY_EXPANSION = 100
_TILE_TASKS_PER_PARTITION = 16

# That expansion takes over four times ``_HOT_KEY_EXPANSION`` rows, so a bucket of this size is rarely hot.
_BUCKET_ROWS = 2 * _HOT_KEY_EXPANSION

# Up to this many rows, counting every key is faster than running the extra jobs that prefilter the keys.
_FEW_ROWS = 2_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, keeping the join eligible for skew optimization.

    Spark broadcasts ``lookup`` if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if no other operator shares the join's shuffles. An aggregation on the same
    key before or after the join would share one, leaving the hot key in a single task. Joining on a
    reversible encoding of the key returns the same rows with a partitioning that no other operator shares.
    """
    key_aliases = {
        key: f"lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    dtypes = dict(lookup.dtypes)
    conditions = [
        f"{_recode_join_key(key, dtypes[key])} = {_recode_join_key(alias, dtypes[key])}"
        for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def filter_known_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``known``, which must be unique on ``key``."""
    return lookup_join(rows, known.select(key), key, "left_semi")


def filter_referenced_keys(rows: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is referenced by ``links``, which may contain duplicate keys."""
    return filter_known_keys(rows, links.select(key).distinct(), key)


def prefilter_by_keys(
    rows: DataFrame, named: DataFrame, rest: bool = False
) -> DataFrame:
    """Return the rows that match ``named`` on its columns, plus false positives, without shuffling ``rows``.

    Use this to reduce a large table before an exact join. It is a Bloom filter of at most ``BROADCAST_IDS`` words,
    so the false positive rate is about 1.5% per million keys in ``named``. If ``rest`` is set, return the rows
    that the filter rejects instead.
    """
    dtypes = dict(rows.dtypes)
    hash_expr = (
        "xxhash64("
        + ", ".join(f"CAST({key} AS {dtypes[key]})" for key in named.columns)
        + ")"
    )
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 6), {BROADCAST_IDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bloom_filter = named.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    is_set = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return rows.join(
        F.broadcast(bloom_filter), is_set, "left_anti" if rest else "left_semi"
    )


def flag_known_keys(
    rows: DataFrame, known: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether each row's ``key`` exists in ``known``, which must be unique on it."""
    flagged = lookup_join(
        rows, known.selectExpr(key, f"true AS {flag_col}"), key, "left"
    )
    return flagged.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def unknown_ids(named: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct keys of ``named`` missing from ``known``, with a broadcast hint if there are few."""
    ids = named.select(key).distinct()
    missing_ids = materialize(ids.join(known.select(key).distinct(), key, "left_anti"))
    return (
        F.broadcast(missing_ids)
        if missing_ids.count() <= BROADCAST_IDS
        else missing_ids
    )


def count_rows_per_side(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Count the left rows (``lefts``) and right rows (``rights``) for each join key on either side."""
    tagged_keys = left.selectExpr(on, "true AS is_left").union(
        right.selectExpr(on, "false AS is_left")
    )
    return tagged_keys.groupBy(on).agg(
        F.count_if("is_left").alias("lefts"), F.expr("count_if(NOT is_left) AS rights")
    )


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_by: str,
    right_by: str,
    tile_rows: int = TILE_ROWS,
    size: int = 0,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys. Both inputs are reread, so they should be materialized.

    A key outputs the product of its two row counts, which Spark cannot estimate from the input size. A hot
    key's output is therefore split into tiles of about ``tile_rows`` squared: each side is salted by the
    hash of ``left_by`` or ``right_by``, and replicated once per salt value of the other side. Every pair of
    rows is joined in exactly one tile. All other keys are joined without salting.

    Tiles are repartitioned with a partition count that scales with their output. AQE neither coalesces such
    partitions nor converts a hinted join to a broadcast join, either of which would reintroduce the skew.

    Pass the approximate combined row count as ``size`` to detect the same hot keys without counting every key.
    """
    tile = tile_rows**2
    candidates = (
        _filter_hot_buckets((left, right), on, tile, size)
        if size > _FEW_ROWS
        else (left, right)
    )
    hot_key_counts = _crowded(*candidates, on, tile)
    num_pairs = hot_key_counts.agg(F.sum("pairs")).first()[0]
    if not num_pairs:
        return lookup_join(left, right, on)
    sides = ("left", "right"), ("right", "left")
    salt_count_exprs = [
        f"ceil({side}s * least({other_side}s, {tile_rows}) / {tile}) AS {side}_slices"
        for side, other_side in sides
    ]
    hot_keys = materialize(hot_key_counts.selectExpr(on, *salt_count_exprs))
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        shuffle_partitions + 2 * math.ceil(num_pairs / tile),
        _TILE_TASKS_PER_PARTITION * shuffle_partitions,
    )
    salted_key = [on, "left_slice", "right_slice"]

    def salt_hot_keys(
        rows: DataFrame, salt_by: str, side: str, other_side: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64({salt_by}), {side}_slices) AS {side}_slice"
        replicate_expr = (
            f"explode(sequence(0L, {other_side}_slices - 1)) AS {other_side}_slice"
        )
        salted = lookup_join(rows, hot_keys, on).selectExpr(
            *rows.columns, salt_expr, replicate_expr
        )
        return salted.repartition(num_partitions, *salted_key).hint("merge")

    hot_joined = (
        salt_hot_keys(left, left_by, *sides[0])
        .join(salt_hot_keys(right, right_by, *sides[1]), salted_key)
        .drop(*salted_key[1:])
    )
    return lookup_join(
        *(lookup_join(rows, hot_keys, on, "left_anti") for rows in (left, right)), on
    ).unionByName(hot_joined)


def _crowded(left: DataFrame, right: DataFrame, on: str, tile: int) -> DataFrame:
    """Return per-side row counts for hot keys, whose ``pairs`` exceed ``tile`` or far outnumber their input rows."""
    key_counts = count_rows_per_side(left, right, on).selectExpr(
        "*", "double(lefts) * rights AS pairs"
    )
    return key_counts.filter(
        f"{on} IS NOT NULL AND pairs > least({tile}, {_HOT_KEY_EXPANSION} * (lefts + rights))"
    )


def _filter_hot_buckets(
    sides: Sequence[DataFrame], on: str, tile: int, size: int
) -> list[DataFrame]:
    """Filter each side to the hash buckets that are hot in aggregate. A hot key's bucket always qualifies."""
    key_type = sides[0].select(on).union(sides[1].select(on)).schema[0].dataType
    bucket = F.pmod(
        F.xxhash64(F.col(on).cast(key_type)), F.lit(math.ceil(size / _BUCKET_ROWS))
    ).alias("key_bucket")
    bucketed = [rows.select(on, bucket) for rows in sides]
    hot_buckets = materialize(
        _crowded(*bucketed, "key_bucket", tile).select("key_bucket")
    )
    if hot_buckets.isEmpty():
        return [rows.limit(0) for rows in sides]
    return [filter_known_keys(rows, hot_buckets, "key_bucket") for rows in bucketed]


def _recode_join_key(key: str, data_type: str) -> str:
    """Return an equality-preserving SQL encoding of the key. Integers stay integers, which sort and hash fastest."""
    if data_type in ("int", "bigint"):
        return f"~{key}"
    return (
        f"reverse({key})"
        if data_type == "string"
        else f"IF({key} IS NULL, NULL, array({key}))"
    )
