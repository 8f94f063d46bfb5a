"""Tests for the generic operators, using large-table query plans and plain Python reference results."""

import random
import re
from collections import Counter
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, final_plan, collect_rows
from titlemill.operators import joins, merge
from titlemill.operators.charts import histogram, kernel_density
from titlemill.operators.components import connected_components
from titlemill.operators.dictionary import build_new_entries
from titlemill.operators.joins import TILE_ROWS, fanout_join, lookup_join
from titlemill.operators.pairs import frequent_pairs
from titlemill.operators.quantiles import Distribution
from titlemill.operators.ranking import add_row_numbers, top_k
from titlemill.operators.rollup import Relation, count_members
from titlemill.operators.sketches import heavy_hitters
from titlemill.runtime.session import create_small_df


@pytest.fixture
def table(cluster_like):
    return lambda schema, rows: create_small_df(cluster_like, rows, schema)


def test_deduplication_keeps_whole_rows_including_nulls(table):
    df = table(
        "id int, value string, line int",
        [(1, None, 1), (1, "B", 2), (1, None, 3), (2, "C", 4)],
    )
    assert_same_rows(
        merge.first_per_key(df, ["id"], "line"), [(1, None, 1), (2, "C", 4)]
    )
    assert_same_rows(
        merge.last_per_key(df, ["id"], "line"), [(1, None, 3), (2, "C", 4)]
    )
    assert_same_rows(
        merge.last_new_version(df, ["id"], "line"), [(1, "B", 2), (2, "C", 4)]
    )


def test_rows_excluded_from_deduplication_pass_through(table):
    df = table(
        "id int, value string, line int",
        [(1, "A", 1), (1, "B", 2), (1, None, 3), (1, None, 4)],
    )
    deduped_df = merge.last_per_key(df, ["id"], "line", apart="value IS NULL")
    assert_same_rows(deduped_df, [(1, "B", 2), (1, None, 3), (1, None, 4)])


def test_batch_merge_operators(table):
    stored_df = table("id int, value string", [(1, "A"), (2, "B"), (3, None), (4, "D")])
    batch_df = table("id int, value string", [(1, None), (3, None), (4, "d"), (5, "E")])
    assert_same_rows(
        merge.upsert(stored_df, batch_df, ["id"]),
        [(1, None), (2, "B"), (3, None), (4, "d"), (5, "E")],
    )
    assert_same_rows(
        merge.apply_corrections(stored_df, batch_df, "id"),
        [(1, None), (2, "B"), (3, None), (4, "d")],
    )
    assert collect_rows(merge.filter_new_keys(batch_df, stored_df, ["id"])) == [
        (5, "E")
    ]
    changes_df = merge.classify_changes(batch_df, stored_df, ["id"]).drop("value")
    assert_same_rows(
        changes_df,
        [(1, 1, "updated"), (3, 0, "unchanged"), (4, 1, "updated"), (5, 0, "inserted")],
    )


def test_backfill_uses_smallest_match_and_skips_non_null_values(table):
    target_df = table("title int, part int", [(None, 10), (7, 10), (None, 11)])
    source_df = table("title int, part int", [(2, 10), (1, 10)])
    assert collect_rows(merge.backfill(target_df, source_df, "part", "title")) == [
        (1, 10)
    ]


def test_new_labels_get_sequential_ids(table):
    dictionary = table("key string, name string, id bigint", [("drama", "drama", 4)])
    labels = table(
        "key string, name string",
        [(name.lower(), name) for name in ("action", "Zen", "Drama", "ZEN")],
    )
    assert_same_rows(
        build_new_entries(labels, dictionary, "key", "name", "id"),
        [("zen", "ZEN", 5), ("action", "action", 6)],
    )


def test_count_members_counts_distinct_members_overall_and_per_condition(table):
    links = table(
        "id int, firm int, role string",
        [
            (1, 7, "a"),
            (1, 7, "b"),
            (1, 7, "b"),
            (1, 8, None),
            (2, None, "a"),
            (9, 7, "a"),
        ],
    )
    relation = Relation(
        links, "firm", {"firms": "true", "a": "role = 'a'", "b": "role = 'b'"}
    )
    assert_same_rows(
        count_members(table("id int", [(1,), (2,)]), "id", [relation]),
        [(1, 2, 1, 1), (2, 0, 0, 0)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("key", ["key", "string(key)", "struct(key)"])
def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, key, how
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skewed_df = skewed_df.withColumn("key", F.expr(key))
    lookup_df = (
        session.range(60_000).toDF("key").groupBy(F.expr(key).alias("key")).count()
    )

    def uses_skew_join(joined_df):
        return "skew=true" in final_plan(joined_df.groupBy("key").max())

    assert not uses_skew_join(skewed_df.join(lookup_df, "key", how))
    assert uses_skew_join(lookup_join(skewed_df, lookup_df, "key", how))


@pytest.mark.parametrize("tile_rows", [3, 20])
def test_fanout_join_spreads_hot_key_across_partitions_without_losing_pairs(
    table, tile_rows
):
    left = (
        [(0, n) for n in range(200)]
        + [(1, 1), (1, 1), (2, 2), (None, 3)]
        + [(5, n) for n in range(90)]
    )
    right = [(0, n) for n in range(150)] + [(1, None), (3, 3), (None, 3), (5, 0)]
    joined_df = fanout_join(
        table("key int, a int", left),
        table("key int, b int", right),
        "key",
        "a",
        "b",
        tile_rows,
    )
    actual = collect_rows(joined_df.selectExpr("*", "spark_partition_id()"))
    expected = [
        (key, a, b)
        for (key, a), (right_key, b) in product(left, right)
        if key == right_key is not None
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize(
    "lefts, rights",
    [(1, 1), (210, 210), (2, 30_000)],
    ids=["none", "expanding", "large"],
)
def test_large_fanout_join_counts_only_candidate_hot_keys(
    spark, monkeypatch, lefts, rights
):
    monkeypatch.setattr(joins, "_FEW_ROWS", 0)
    left = spark.range(1 - lefts, 5000).selectExpr(
        "int(greatest(id, 0)) AS key", "id AS a"
    )
    right = spark.range(1 - rights, 5000).selectExpr(
        "greatest(id, 0) AS key", "id AS b"
    )
    with mock.patch.object(joins, "_crowded", wraps=joins._crowded) as hot_keys_spy:
        joined_df = fanout_join(
            left, right, "key", "a", "b", tile_rows=220, size=10_000
        )
    candidates_df, *other_args = hot_keys_spy.call_args.args
    assert candidates_df.select("key").distinct().count() < 200
    assert_same_rows(
        joins._crowded(candidates_df, *other_args),
        joins._crowded(left, right, "key", 220**2),
    )
    assert (
        tuple(joined_df.selectExpr("count(*)", "count(DISTINCT a, b)").first())
        == (lefts * rights + 4999,) * 2
    )


@pytest.mark.parametrize("rights", [10_000, 300])
def test_fanout_join_stays_balanced_with_coalescing_and_broadcast_enabled(
    spark, rights
):
    left = spark.range(30_000).selectExpr("IF(id < 20000, 0, id) AS key", "id AS a")
    right = spark.range(rights + 5).selectExpr(
        f"IF(id < {rights}, 0, 25000) AS key", "id AS b"
    )
    partition_counts = (
        fanout_join(left, right, "key", "a", "b")
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 20_000 * rights + 5
    assert max(sizes) <= max(sum(sizes) / 4, 2.2 * TILE_ROWS**2)


@pytest.mark.parametrize("crowded_pairs", [0, 12, 10_000])
def test_frequent_pairs_are_exact_for_any_skew_threshold(table, crowded_pairs):
    rng = random.Random(3)
    sizes = [30, 14, 9, 7, *[3] * 150]
    left, right = (
        [
            (group, member)
            for group, n in enumerate(sizes)
            for member in rng.sample(range(30), n)
        ]
        for _ in "lr"
    )
    groups_by_pair = {}
    for (group, a), (right_group, b) in product(left, right):
        if group == right_group and a != b:
            groups_by_pair.setdefault((a, b), []).append(group)
    weighted_df = table("g int, a int", left).selectExpr("*", "g AS weight")
    actual = frequent_pairs(
        weighted_df,
        table("g int, b int", right),
        "g",
        ("a", "b"),
        "a <> b",
        3,
        [F.sum("weight")],
        crowded_pairs,
    )
    assert_same_rows(
        actual,
        [
            (*pair, len(groups), sum(groups))
            for pair, groups in groups_by_pair.items()
            if len(groups) >= 3
        ],
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, edges_per_task):
    chain = random.Random(5).sample(range(-150, 150), 300)
    star = range(1000, 1150)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 2**62) for leaf in star),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    components = {}
    for node, label in connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), edges_per_task
    ).collect():
        components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        sorted(chain),
        [500, 501],
        [*star, 2**62],
    ]


def test_row_numbers_are_consecutive_across_partitions(cluster_like):
    df = cluster_like.range(0, 3000, 1, 5).selectExpr(
        "id", "IF(id % 3 = 0, 0, hash(id) % 100) AS value"
    )
    numbered = collect_rows(add_row_numbers(df, [F.desc("value"), "id"], "place"))
    assert [
        row_number
        for *_, row_number in sorted(numbered, key=lambda row: (-row[1], row[0]))
    ] == list(range(1, 3001))


def test_top_k_applies_group_limit_before_shuffle(cluster_like):
    top_df = top_k(
        cluster_like.range(100).selectExpr("id", "id < 2 AS grp"),
        [F.desc("id")],
        3,
        by=["grp"],
    )
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(top_df))
    assert_same_rows(top_df.drop("grp"), [(1, 99), (2, 98), (3, 97), (1, 1), (2, 0)])


def test_exact_quantiles_with_ties_skewed_group_and_null_group(table):
    rng = random.Random(1)
    groups = {
        "hot": [0.0] * 300 + [-0.0] + [rng.gauss(0, 1) for _ in range(700)],
        "one": [4.0],
        None: [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ] + [("blank", None)]
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.75, "most": 1}
    actual = Distribution(
        table("name string, x double", rows), "x", ["name"]
    ).quantiles(probabilities)
    assert_same_rows(
        actual,
        [
            (n, len(v), *np.quantile(v, list(probabilities.values())))
            for n, v in groups.items()
        ],
    )


def test_box_plot_whiskers_end_at_observed_values(table):
    box = Distribution(table("x int", [(1,), (2,), (3,), (10,)]), "x").box()
    assert collect_rows(box) == [(4, 1.75, 2.5, 4.75, 1, 3, 1)]


def test_charts_handle_zero_variance_and_zero_iqr(table):
    constant_df = table("x double", [(2.0,)] * 8)
    assert collect_rows(histogram(constant_df, "x", "n")) == [(1, 2, 2, 8)]
    assert kernel_density(constant_df, "x").isEmpty()
    zero_iqr_df = table("x double", [(0.0,)] * 7 + [(4.0,)])
    assert_same_rows(
        histogram(zero_iqr_df, "x", "n"),
        [(1, 0.0, 1.0, 7), (2, 1.0, 2.0, 0), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 1)],
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    actual = heavy_hitters(
        spark.range(0, 300_000, 1, 6).selectExpr("0 AS grp", f"{value_expr} AS value"),
        "value",
        ["grp"],
        0.01,
    )
    assert {row.value: row.approx_rows for row in actual.collect()} == pytest.approx(
        {-1: 100_000, -2: 3_000}, abs=750
    )
