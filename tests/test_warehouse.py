"""Tests for warehouse state after interrupted, repeated and incremental loads."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.catalogue import (
    FEEDS,
    to_arrow_table,
    make_edge_case_feeds,
    to_csv_text,
    entity,
    title,
    write_parquet,
)
from tests.support import (
    assert_same_rows,
    find_commit_markers,
    query,
    collect_rows,
    selected_jobs,
    submit_jobs,
    stopping_before,
)
from titlemill.functions.text import MISSING_MARKERS
from titlemill.operators.constraints import ConstraintError
from titlemill.plans import audits, loads, refresh, schema, stored, uploads
from titlemill.plans.features import FEATURES, build_warehouse_features
from titlemill.plans.warehouse import TABLE_LOADS, Warehouse
from titlemill.runtime.session import create_small_df
from titlemill.sources.exports import CATALOG_FEEDS
from titlemill.sources.parquet_files import load_parquet

ANALYSIS_JOBS = [
    "build_features",
    "report_best_studios",
    "genre_scorecard",
    "company_scorecard",
    "voice_actor_scorecard",
    "dub_coverage",
    "casting_fanout",
    "check_warehouse",
    "export_features",
    "popularity_by_year",
    "track_record_features",
]


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    """Return the path of a warehouse whose load was interrupted halfway and then resumed."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    with stopping_before("anime_character/"), pytest.raises(InterruptedError):
        loads.load_warehouse(spark, awkward, warehouse_dir)
    assert (
        len(
            find_commit_markers(warehouse_dir)
            - find_commit_markers(warehouse_dir / "date_fixes")
        )
        == 8
    )
    loads.load_warehouse(spark, awkward, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def results(request, spark, loaded):
    return submit_jobs(spark, loaded, selected_jobs(request))


def test_reload_is_idempotent_across_load_jobs(spark, awkward, loaded):
    assert_same_rows(
        loads.load_warehouse(spark, awkward, loaded), query(awkward, "load_warehouse")
    )
    for job in (loads.load_titles, loads.load_entity_masters, loads.load_credits):
        job(spark, awkward, loaded)
    commit_counts = Counter(
        marker.parent.name for marker in find_commit_markers(loaded)
    )
    assert commit_counts == {
        spec.name: 1 for spec in (*schema.TABLES, schema.DATE_FIXES)
    }


def test_reloading_earlier_batch_restores_its_values(spark, tmp_path):
    first, second = (
        write_parquet({"anime": [title(1, members=n)]}, tmp_path / str(n))
        for n in (10, 20)
    )
    stored_members = [
        loads.load_titles(spark, source, tmp_path).first().members
        for source in (first, second, first)
    ]
    assert stored_members == [10, 20, 10]


def test_quarantine_counts_match_rows_dropped_in_load_funnel(spark, awkward, loaded):
    orphan_counts = Counter()
    rejected_counts = Counter()
    for table, reason, row_count, _ in stored.quarantine_summary(
        spark, loaded
    ).collect():
        (orphan_counts if reason.endswith("unknown") else rejected_counts)[
            table
        ] += row_count
    link_specs = [spec for spec in schema.TABLES if spec.parents]
    assert_same_rows(
        [
            (
                TABLE_LOADS[spec].feed.name,
                rejected_counts[spec.name],
                orphan_counts[spec.name],
            )
            for spec in link_specs
        ],
        query(awkward, "link_load_funnel").project(
            "table_name, incomplete_rows, orphan_rows"
        ),
    )
    assert rejected_counts["entities"] == len(
        query(awkward, "entity_rows").filter("NOT accepted").fetchall()
    )


def test_csv_load_matches_parquet_load(spark, loaded, tmp_path):
    for feed in CATALOG_FEEDS:
        rows = sorted(make_edge_case_feeds()[feed.name], key=lambda row: row["line_no"])
        records = [
            feed.file_columns,
            *([row.get(name) for name in feed.file_columns] for row in rows),
        ]
        (tmp_path / f"{feed.name}.csv").write_bytes(to_csv_text(records).encode())
    loads.load_warehouse(spark, tmp_path, tmp_path / "warehouse")
    for spec in schema.TABLES:
        assert_same_rows(
            Warehouse(spark, tmp_path / "warehouse")[spec].read(),
            Warehouse(spark, loaded)[spec].read(),
        )


def test_strict_mode_raises_on_invalid_date_but_allows_corrected_or_blank_dates(
    spark, tmp_path
):
    feeds = {"anime": [title(1, start_date="2011-02-30"), title(2, start_date="N/A")]}
    with pytest.raises(ConstraintError, match="anime, record 3: '2011-02-30'"):
        audits.validate_start_dates(
            spark, write_parquet(feeds, tmp_path / "raw"), strict=True
        )
    feeds["date_fixes"] = [
        {"fix_no": 1, "anime_id": 1, "start_date": "2011-3-2"},
        {"fix_no": 2, "anime_id": 2},
    ]
    assert (
        audits.validate_start_dates(
            spark, write_parquet(feeds, tmp_path / "fixed"), strict=True
        ).count()
        == 3
    )


def test_check_warehouse_detects_violations_in_directly_appended_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.recreate()
    warehouse[schema.APPEARANCES].append(
        create_small_df(
            spark,
            [(1, 2, "a"), (1, 2, "b" * 51), (1, 3, None)],
            schema.APPEARANCES.schema,
        )
    )
    assert collect_rows(
        stored.check_warehouse(spark, tmp_path).filter("stored_rows > 0")
    ) == [("anime_character", 3, 1, 1, 3)]


def test_later_batch_upserts_titles_but_keeps_existing_links(spark, tmp_path):
    def write_batch(name, titles, role):
        links = [
            {"anime_id": anime_id, "character_id": 9, "role": role}
            for anime_id in (1, 3)
        ]
        return write_parquet(
            {
                "anime": titles,
                "entities": [entity(9, "character")],
                "anime_characters": links,
            },
            tmp_path / name,
        )

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    loads.load_characters(
        spark, write_batch("first", [title(1), title(2)], "Main"), warehouse.folder
    )
    later_source = write_batch("later", [title(1, members=None), title(3)], "Guest")
    assert_same_rows(
        loads.load_characters(spark, later_source, warehouse.folder),
        [(1, 9, "Main"), (3, 9, "Guest")],
    )
    assert dict(
        warehouse[schema.TITLES].read().select("anime_id", "members").collect()
    ) == {1: None, 2: 100, 3: 100}

    loads.load_warehouse(spark, later_source, warehouse.folder, recreate=True)
    assert_same_rows(
        warehouse[schema.APPEARANCES].read(), [(1, 9, "Guest"), (3, 9, "Guest")]
    )


def test_interrupted_refresh_resumes_and_matches_full_rebuild(spark, awkward, tmp_path):
    with stopping_before("feature_anime/.*2026-02"), pytest.raises(InterruptedError):
        refresh.refresh_features(spark, awkward, tmp_path)
    for job in (refresh.refresh_warehouse, refresh.refresh_features):
        assert_same_rows(job(spark, awkward, tmp_path), query(awkward, job.__name__))
    assert {
        len(find_commit_markers(tmp_path / spec.name))
        for spec in (*schema.TABLES, FEATURES)
    } == {3}
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(warehouse[FEATURES].read(), build_warehouse_features(warehouse))


def test_backfill_does_not_overwrite_existing_anime_id(spark, tmp_path):
    def write_batch(anime_id):
        feeds = {
            "anime": [title(anime_id)],
            "entities": [entity(9, "character")],
            "anime_characters": [{"anime_id": anime_id, "character_id": 9}],
            "anime_voice_actors": [
                {"line_no": line_no, "character_id": 9, "person_id": 4}
                for line_no in (0, anime_id)
            ],
        }
        return write_parquet(feeds, tmp_path / str(anime_id))

    loads.backfill_casting_titles(spark, write_batch(7), tmp_path)
    staged_df = loads.backfill_casting_titles(spark, write_batch(1), tmp_path)
    assert_same_rows(staged_df.select("line_no", "anime_id"), [(0, 7), (7, 7), (1, 1)])


def test_bulk_load_requires_parent_rows_in_warehouse(spark, tmp_path):
    feeds = {
        "anime": [title(1)],
        "entities": [entity(9, "character")],
        "csv_uploads": [
            {
                "upload_id": 1,
                "feed": "anime_characters",
                "content": "header\n1,9,Main\n2,9,Main",
            }
        ],
    }
    loads.load_characters(spark, write_parquet(feeds, tmp_path / "first"), tmp_path)
    uploads.bulk_load_characters(
        spark,
        write_parquet(feeds | {"anime": [title(2)]}, tmp_path / "later"),
        tmp_path,
    )
    assert collect_rows(Warehouse(spark, tmp_path)[schema.APPEARANCES].read()) == [
        (1, 9, "Main")
    ]


def test_missing_column_fails_load_before_any_write(spark, tmp_path):
    source = write_parquet({"anime": [title(1)]}, tmp_path / "exports")
    pq.write_table(
        to_arrow_table(FEEDS["entities"], []).drop_columns("name"),
        f"{source}/entities.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns name"):
        loads.load_warehouse(spark, source, tmp_path / "warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_union_of_valid_and_rejected_rows_equals_input(spark, awkward, tmp_path):
    with pytest.raises(ConstraintError):
        audits.constraint_violations(spark, awkward, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())
    audits.constraint_violations(spark, awkward, tmp_path)
    saved_df = load_parquet(
        spark, tmp_path / "checked_entities", FEEDS["entities"].schema
    )
    assert_same_rows(saved_df.drop("verdict"), query(awkward, "entities"))
    assert {path.name for path in tmp_path.rglob("verdict=*")} == {
        "verdict=valid",
        "verdict=rejected",
    }


def test_profile_counts_nulls_missing_markers_and_values(spark, source):
    expected = []
    for feed in CATALOG_FEEDS:
        rows = query(source, feed.name).fetchall()
        for i, (name, data_type) in enumerate(feed.types.items()):
            null_count = sum(row[i] is None for row in rows)
            marker_count = sum(
                row[i] is not None and str(row[i]) in MISSING_MARKERS for row in rows
            )
            expected.append(
                (
                    feed.name,
                    name,
                    i + 1,
                    data_type,
                    len(rows),
                    null_count,
                    marker_count,
                    len(rows) - null_count - marker_count,
                )
            )
    assert_same_rows(audits.profile_raw_tables(spark, source), expected)


def test_preview_returns_first_rows_of_each_feed(spark, awkward):
    preview_rows = sorted(audits.preview_raw_tables(spark, awkward).collect())
    assert len(preview_rows) == 3 * len(CATALOG_FEEDS)
    assert [
        json.loads(row.record)["line_no"]
        for row in preview_rows
        if row.table_name == "anime"
    ] == [-50, -48, -46]
