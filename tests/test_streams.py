"""Tests that streaming jobs produce the same result regardless of batching, row order and interruptions."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.catalogue import FEBRUARY, FEEDS, to_arrow_table, make_edge_case_feeds, title
from tests.support import (
    assert_same_rows,
    query,
    collect_rows,
    selected_jobs,
    stopping_before,
)
from titlemill.jobs import JOBS
from titlemill.plans.schema import ENTITIES
from titlemill.sources.tables import KeyedTable
from titlemill.streaming.batches import MicroBatchConfig
from titlemill.streaming.titles import CURRENT_TITLES

# Failure injection points: each job is stopped just before this write, partway through its second micro-batch.
STOPS = {
    "stream_titles": "current_titles",
    "stream_type_report": "type_report",
    "stream_entity_masters": "voice_actor",
    "stream_credits": "held_credits",
    "stream_castings": "cast_credits",
    "stream_intake_audit": "intake_audit",
}


def write_feed_file(folder, feed_name, rows) -> None:
    """Atomically add a Parquet file to a feed's directory so that readers never see a partial file."""
    feed_dir = folder / f"{feed_name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(FEEDS[feed_name], rows), folder / "incoming")
    (folder / "incoming").rename(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


@pytest.fixture(scope="module")
def scattered(tmp_path_factory):
    """Write the edge-case catalogue with each feed randomly split across three files."""
    folder = tmp_path_factory.mktemp("arrivals")
    for feed_name, rows in make_edge_case_feeds().items():
        random.Random(feed_name).shuffle(rows)
        for part in range(3):
            write_feed_file(folder, feed_name, rows[part::3])
    return folder


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(request, spark, scattered, output):
    jobs = selected_jobs(request)

    def stop_and_resume(job):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            JOBS[job](spark, scattered, output, MicroBatchConfig(files_per_batch=1))
        return collect_rows(
            JOBS[job](spark, scattered, output, MicroBatchConfig(files_per_batch=1))
        )

    with stopping_before(
        *(f"{job}/{STOPS[job]}/.*batch-1" for job in jobs)
    ), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(stop_and_resume, job) for job in jobs}


@pytest.mark.parametrize(
    ("job", "table", "rows", "unfit"),
    [
        ("stream_titles", CURRENT_TITLES, "title_rows", "NOT accepted"),
        (
            "stream_entity_masters",
            ENTITIES,
            "entity_rows",
            "NOT accepted OR master IS NULL",
        ),
    ],
)
def test_invalid_rows_are_quarantined_exactly_once(
    spark, results, scattered, output, job, table, rows, unfit
):
    results[job].result()
    quarantined_df = KeyedTable(spark, output / job, table).quarantined()
    assert_same_rows(
        quarantined_df.select("line_no"),
        query(scattered, rows).filter(unfit).project("line_no"),
    )


def test_genre_ids_are_stable_when_canonical_spelling_changes(spark, tmp_path):
    rows = sorted(
        make_edge_case_feeds()["anime_genres"],
        key=lambda row: row["genre"] or "",
        reverse=True,
    )
    write_feed_file(tmp_path, "anime_genres", rows[:150])
    initial_ids = {
        row.genre_name: row.genre_id
        for row in JOBS["stream_genres"](spark, tmp_path, tmp_path).collect()
    }
    write_feed_file(tmp_path, "anime_genres", rows[100:])
    with stopping_before("anime_genre_map/"), pytest.raises(StreamingQueryException):
        JOBS["stream_genres"](spark, tmp_path, tmp_path)
    genres = JOBS["stream_genres"](spark, tmp_path, tmp_path).collect()

    labels = query(tmp_path, "genre_labels").filter("anime_id IS NOT NULL")
    expected = labels.aggregate(
        "min(genre_name), count(DISTINCT anime_id)", "genre_key"
    ).fetchall()
    assert_same_rows([(row.genre_name, row.titles) for row in genres], expected)
    assert sorted(row.genre_id for row in genres) == list(range(1, len(genres) + 1))
    assert [row.genre_id for row in genres if row.genre_name == "MÊLÉE"] == [
        initial_ids["melee"]
    ]


def test_type_change_removes_title_from_previous_type(spark, tmp_path):
    assert collect_rows(JOBS["stream_type_report"](spark, tmp_path, tmp_path)) == []
    write_feed_file(
        tmp_path,
        "anime",
        [title(1, type="OVA"), title(2, type="TV"), title(3, type="tv", score=None)],
    )
    JOBS["stream_type_report"](spark, tmp_path, tmp_path)
    write_feed_file(
        tmp_path,
        "anime",
        [title(n, type=None, score=float(n), export_date=FEBRUARY) for n in (1, 2)],
    )
    report = JOBS["stream_type_report"](spark, tmp_path, tmp_path)
    assert_same_rows(report, [(1, None, 2, 1.5, 100.0), (2, "tv", 1, None, 100.0)])


def test_new_titles_are_scored_exactly_once_without_retraining(spark, tmp_path):
    for feed_name in FEEDS.keys() - {"anime"}:
        write_feed_file(tmp_path, feed_name, [])
    write_feed_file(
        tmp_path, "anime", [title(n, score=float(n), members=2**n) for n in range(10)]
    )
    before = {
        row.anime_id: row.prediction
        for row in JOBS["stream_predictions"](spark, tmp_path, tmp_path).collect()
    }
    write_feed_file(
        tmp_path,
        "anime",
        [
            title(100 + n, score=float(n), members=0, type="New", line_no=100 + n)
            for n in range(10)
        ],
    )
    with stopping_before("predictions/_done"), pytest.raises(StreamingQueryException):
        JOBS["stream_predictions"](spark, tmp_path, tmp_path)
    after = JOBS["stream_predictions"](spark, tmp_path, tmp_path).collect()
    assert Counter(
        (row.anime_id % 100, row.prediction) for row in after
    ) == dict.fromkeys(before.items(), 2)


def test_job_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    table = KeyedTable(session, tmp_path / "stream_titles", CURRENT_TITLES)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_titles"],
            session,
            tmp_path,
            tmp_path,
            MicroBatchConfig(interval="100 milliseconds"),
        )
        deadline = time.monotonic() + 120
        for anime_id in (1, 2):
            write_feed_file(tmp_path, "anime", [title(anime_id)])
            while (
                len(table.runs()) < anime_id
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for stream in session.streams.active:
            stream.processAllAvailable()
            stream.stop()
        assert_same_rows(future.result().select("anime_id"), [(1,), (2,)])
