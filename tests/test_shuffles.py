"""Tests for the shuffle and write volume of the loads and their operators."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, final_plan, collect_rows
from titlemill.operators import joins, rollup
from titlemill.operators.constraints import mark_orphans
from titlemill.operators.merge import (
    first_per_key_with_count,
    first_per_key,
    last_new_version,
    deduplicate_sparse,
)
from titlemill.plans import schema
from titlemill.plans.warehouse import Warehouse
from titlemill.runtime.session import create_small_df


def count_shuffles(df: DataFrame) -> int:
    return final_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize("words", [4, joins.BROADCAST_IDS])
def test_prefilter_keeps_all_matching_rows_and_shuffles_only_the_filter(
    cluster_like, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", words)
    df = cluster_like.range(5000)
    keys_df = cluster_like.range(0, 5000, 100).selectExpr("int(id) AS id")
    filtered_df = joins.prefilter_by_keys(df, keys_df.union(keys_df))
    assert_same_rows(filtered_df.filter("id % 100 = 0"), keys_df)
    assert len(collect_rows(filtered_df)) < 1500
    assert count_shuffles(filtered_df) == 1


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    Warehouse(spark, tmp_path)[schema.GENRE_LINKS].append(
        spark.range(9).selectExpr("id AS anime_id", "1 AS genre_id")
    )
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}


@pytest.mark.parametrize("few", [True, False])
def test_mark_orphans_shuffles_only_when_unknown_ids_exceed_broadcast_limit(
    cluster_like, monkeypatch, few
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 10 if few else 0)
    rows = [
        (1, 1, None),
        (1, 9, None),
        (1, 9, None),
        (9, 9, None),
        (None, 1, None),
        (9, 1, "earlier"),
    ]
    links = create_small_df(cluster_like, rows, "a bigint, b bigint, reason string")
    parents = {key: cluster_like.range(3).toDF(key) for key in "ab"}
    marked_df = mark_orphans(links, parents, named=links)
    assert_same_rows(marked_df, mark_orphans(links, parents))
    assert (count_shuffles(marked_df) == 0) == few


@pytest.mark.parametrize("words", [1, joins.BROADCAST_IDS])
def test_prefiltered_insert_still_skips_existing_keys(
    cluster_like, tmp_path, monkeypatch, words
):
    def make_links(start, end, role):
        return cluster_like.range(start, end).selectExpr(
            "id AS anime_id", "id % 7 AS character_id", f"'{role}' role"
        )

    monkeypatch.setattr(joins, "BROADCAST_IDS", words)
    table = Warehouse(cluster_like, tmp_path)[schema.APPEARANCES]
    batch_df = make_links(290, 310, "new")
    table.insert_new(make_links(0, 300, "old"))
    table.insert_new(batch_df, named=batch_df.select("anime_id"))
    assert_same_rows(
        table.read(), make_links(0, 300, "old").union(make_links(300, 310, "new"))
    )


def test_first_per_key_with_count_shuffles_order_column_only_once(cluster_like):
    rows = [
        (1, "x", "B", 2),
        (1, "x", None, 1),
        (1, "x", "C", None),
        (1, None, "D", 4),
        (2, "x", "E", None),
    ]
    df = create_small_df(
        cluster_like, rows, "id int, kind string, value string, line int"
    )
    deduped_df = first_per_key_with_count(df, ["id", "kind"], "line", "copies")
    assert set(collect_rows(deduped_df)) == {
        (1, "x", None, 1, 3),
        (1, None, "D", 4, 1),
        (2, "x", None, None, 1),
    }
    assert "min_by" not in final_plan(deduped_df)


def test_distinct_count_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(rollup, "TASK_VALUES", 10)
    df = spark.range(600).selectExpr(
        "id % 2 AS kind", "id % 10 AS a", "IF(id % 2 = 0, id, NULL) AS b"
    )
    counts_df = rollup.count_distinct_per_column(
        df, ["kind"], {"of_a": "a", "of_b": "b"}, 600
    )
    assert_same_rows(counts_df, [(0, 5, 300), (1, 5, 0)])
    assert (
        f", {max(120, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in final_plan(counts_df)
    )


@pytest.mark.parametrize("choose", [first_per_key, last_new_version])
def test_deduplicate_sparse_processes_only_duplicate_keys(cluster_like, choose):
    def record_and_deduplicate(candidates_df):
        processed_rows.extend(collect_rows(candidates_df))
        return choose(candidates_df, ["id"], "line")

    duplicate_rows = [
        (1, "A", 1),
        (1, "B", 2),
        (1, "A", 3),
        (None, "C", 4),
        (None, "D", 5),
        (2, "E", None),
    ]
    processed_rows = []
    unique_rows = [(n, "F", n) for n in range(6, 50)]
    df = create_small_df(
        cluster_like, duplicate_rows + unique_rows, "id int, value string, line int"
    )
    assert_same_rows(
        deduplicate_sparse(df, ["id"], "line", record_and_deduplicate),
        choose(df, ["id"], "line"),
    )
    assert_same_rows(processed_rows, duplicate_rows)
