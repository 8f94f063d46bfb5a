"""Frequent pair mining: find members that co-occur in several groups without cross joining large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.operators.frames import union_all
from titlemill.operators.joins import (
    fanout_join,
    flag_known_keys,
    lookup_join,
    filter_known_keys,
    count_rows_per_side,
)
from titlemill.runtime.scratch import materialize

HOT_GROUP_PAIRS = 10_000


def frequent_pairs(
    left: DataFrame,
    right: DataFrame,
    group: str,
    members: tuple[str, str],
    condition: str,
    min_groups: int,
    measures: Sequence[Column] = (),
    hot_group_pairs: int = HOT_GROUP_PAIRS,
) -> DataFrame:
    """Return the (left, right) member pairs that satisfy ``condition`` and share at least ``min_groups`` groups.

    Both inputs must be unique on group and member, and are read several times. The result is exact. It
    counts the ``shared`` groups and aggregates ``measures`` over the remaining columns of ``left``.

    Normal groups yield at most ``hot_group_pairs`` candidates each. In a larger (hot) group, members are
    only paired if both belong to at least ``min_groups`` hot groups. Any other pair needs a normal group to
    qualify, so it is already a candidate and its few hot groups are found with a lookup join.
    """
    hot_groups = (
        count_rows_per_side(left, right, group)
        .filter(f"double(lefts) * rights > {hot_group_pairs}")
        .select(group)
    )
    if hot_groups.isEmpty():
        cooccurrences = lookup_join(left, right, group).filter(condition)
    else:
        cooccurrences = _join_skewed_pairs(
            left, right, materialize(hot_groups), group, members, min_groups
        )
        cooccurrences = cooccurrences.filter(condition)
    pairs = cooccurrences.groupBy(*members).agg(F.count("*").alias("shared"), *measures)
    return pairs.filter(f"shared >= {min_groups}")


def _join_skewed_pairs(
    left: DataFrame,
    right: DataFrame,
    hot_groups: DataFrame,
    group: str,
    members: tuple[str, str],
    min_groups: int,
) -> DataFrame:
    def split_hot_group_members(
        rows: DataFrame, member: str
    ) -> tuple[DataFrame, DataFrame]:
        rows = filter_known_keys(rows, hot_groups, group)
        frequent_members = rows.groupBy(member).count().filter(f"count >= {min_groups}")
        flagged = materialize(
            flag_known_keys(rows, frequent_members, member, "regular")
        )
        return flagged.filter("regular").drop("regular"), flagged.filter(
            "NOT regular"
        ).drop("regular")

    left_member, right_member = members
    frequent_left, infrequent_left = split_hot_group_members(left, left_member)
    frequent_right, infrequent_right = split_hot_group_members(right, right_member)
    normal_pairs = lookup_join(
        lookup_join(left, hot_groups, group, "left_anti"), right, group
    )
    candidates = normal_pairs.select(*members).distinct()
    return union_all(
        [
            normal_pairs,
            fanout_join(
                frequent_left, frequent_right, group, left_member, right_member
            ),
            lookup_join(
                lookup_join(candidates, infrequent_left, left_member),
                right,
                [group, right_member],
            ),
            lookup_join(
                lookup_join(candidates, infrequent_right, right_member),
                frequent_left,
                [group, left_member],
            ),
        ]
    )
