"""Test the refresh jobs over three incremental batches; the last two contain late-arriving rows from earlier exports."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.catalogue import FEBRUARY, JANUARY, to_arrow_table, entity, title
from tests.support import assert_same_rows, find_commit_markers, collect_rows
from titlemill.jobs import JOBS
from titlemill.plans import refresh, schema
from titlemill.plans.features import FEATURES, build_warehouse_features
from titlemill.plans.warehouse import Warehouse
from titlemill.sources.exports import CATALOG_FEEDS

REFRESH_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == refresh.__name__
]
LATE_EXPORT = {"export_date": FEBRUARY}
INCREMENTAL_BATCHES = [
    {
        "anime": [title(1, members=10)],
        "entities": [entity(9, "character")],
        "anime_genres": [{"anime_id": 1, "genre": "Drama"}],
        "anime_characters": [{"anime_id": 1, "character_id": 9, "role": "Main"}],
    },
    {
        "anime": [
            title(1, members=11),
            title(2, members=20),
            title(3, members=31, **LATE_EXPORT),
        ],
        "entities": [entity(7, "studio", "New name", **LATE_EXPORT)],
        "anime_genres": [
            {"anime_id": 2, "genre": "Late"},
            {"anime_id": 3, "genre": "Action", **LATE_EXPORT},
        ],
    },
    {
        "anime": [title(3, members=30), title(4, members=40)],
        "entities": [entity(7, "studio", "Old name")],
        "anime_genres": [{"anime_id": 4, "genre": "Comedy"}],
        "anime_characters": [
            {"anime_id": anime_id, "character_id": 9, "role": "Guest"}
            for anime_id in (1, 4)
        ],
    },
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("late")


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, list[tuple]]:
    def run_job(name):
        return collect_rows(
            JOBS[name](spark.newSession(), folder / "exports", folder / name)
        )

    for batch_no, batch in enumerate(INCREMENTAL_BATCHES):
        for feed in CATALOG_FEEDS:
            (path := folder / "exports" / f"{feed.name}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            rows = [
                {**row, "line_no": 10 * batch_no + i}
                for i, row in enumerate(batch.get(feed.name, []))
            ]
            if rows:
                pq.write_table(
                    to_arrow_table(feed, rows), path / f"file {batch_no}.parquet"
                )
        with ThreadPoolExecutor() as pool:
            rows_by_job = dict(zip(REFRESH_JOBS, pool.map(run_job, REFRESH_JOBS)))
    return rows_by_job


@pytest.mark.parametrize(
    "job", ["title_upsert_log", "refresh_warehouse", "refresh_features"]
)
def test_late_titles_are_inserted_or_quarantined_without_overwriting(
    spark, results, folder, job
):
    titles = Warehouse(spark, folder / job)[schema.TITLES]
    assert_same_rows(
        titles.read().select("anime_id", "members"),
        [(1, 10), (2, 20), (3, 31), (4, 40)],
    )
    assert_same_rows(
        titles.quarantined().select("members", "reason"),
        [(n, "anime_id: superseded") for n in (11, 30)],
    )


def test_late_rows_are_attributed_to_original_export_date(results):
    inserted = [(JANUARY, 1), (JANUARY, 2), (JANUARY, 4), (FEBRUARY, 3)]
    assert_same_rows(
        [row[:3] for row in results["title_upsert_log"]],
        [(*row, "inserted") for row in inserted],
    )
    row_counts = [row for row in results["refresh_warehouse"] if row[1] == "anime_dim"]
    assert row_counts == [(JANUARY, "anime_dim", 3, 3), (FEBRUARY, "anime_dim", 4, 1)]


def test_late_genres_and_character_links_are_appended(results):
    genres = [
        (1, "Drama", JANUARY, 1),
        (2, "Late", JANUARY, 1),
        (3, "Action", FEBRUARY, 1),
        (4, "Comedy", JANUARY, 1),
    ]
    assert_same_rows(results["extend_genre_dictionary"], genres)
    assert_same_rows(
        results["append_character_links"],
        [(1, 9, "Main", JANUARY, 1, 1), (4, 9, "Guest", JANUARY, 0, 0)],
    )


def test_incremental_features_match_full_rebuild_and_rerun_is_noop(
    spark, results, folder
):
    warehouse = Warehouse(spark, folder / "refresh_features")
    commit_markers = find_commit_markers(folder)
    assert_same_rows(warehouse[FEATURES].read(), build_warehouse_features(warehouse))
    assert collect_rows(warehouse[schema.COMPANIES].read().select("name")) == [
        ("New name",)
    ]
    assert_same_rows(
        refresh.refresh_features(spark, folder / "exports", warehouse.folder),
        results["refresh_features"],
    )
    assert find_commit_markers(folder) == commit_markers
