"""Tests for merging uploads into a warehouse. All files, including the malformed ones, are synthetic."""

import random

import pytest

from tests.catalogue import to_csv_text, entity, title, write_parquet
from tests.support import assert_same_rows, find_commit_markers, stopping_before
from titlemill.plans.schema import APPEARANCES, TITLES
from titlemill.plans.upload_merge import apply_uploads
from titlemill.plans.warehouse import Warehouse

HEADERS = {
    "anime": ["anime_id", "title", "members"],
    "anime_characters": ["anime_id", "character_id", "role"],
}


def random_files(count: int) -> list[tuple[str, list[list]]]:
    rng = random.Random(5)

    def random_record(feed):
        field_choices = (
            [["A", "A", "a", None], [100, 100, None]]
            if feed == "anime"
            else [[8, 9, 9, 7], ["Main", "r" * 60]]
        )
        return [
            rng.choice([*range(1, 13), "3x"]),
            *map(rng.choice, field_choices),
            *["extra"] * (rng.random() < 0.05),
        ]

    return [
        (feed, [random_record(feed) for _ in range(rng.randrange(7))])
        for feed in rng.choices(list(HEADERS), k=count)
    ]


def apply_uploads_sequentially(files, titles: dict, links: dict):
    for upload_id, (feed, records) in enumerate(files):
        seen_ids = set()
        for record_no, (anime_id, *values) in enumerate(records, 1):
            if anime_id == "3x" or len(values) > 2:
                anime_id, outcome = None, "unreadable"
            elif feed == "anime_characters":
                link_key = (anime_id, values[0])
                is_orphan = anime_id not in titles or values[0] == 7
                outcome = (
                    "orphan"
                    if is_orphan
                    else "ignored" if link_key in links else "inserted"
                )
                links |= {link_key: values[1][:50]} if outcome == "inserted" else {}
            elif anime_id in seen_ids or values[0] is None:
                outcome = "repeated" if anime_id in seen_ids else "rejected"
            else:
                previous, titles[anime_id] = titles.get(anime_id), values
                outcome = (
                    "inserted"
                    if previous is None
                    else "unchanged" if previous == values else "updated"
                )
            seen_ids.add(anime_id)
            yield upload_id, record_no, feed, anime_id, outcome


def test_merge_matches_sequential_reference_after_interruption_and_second_batch(
    spark, tmp_path
):
    files = random_files(60)
    titles = {1: ["A", 100]}
    links = {(1, 9): "Stored"}
    uploads = [
        {
            "upload_id": upload_id,
            "feed": feed,
            "content": to_csv_text([HEADERS[feed], *records]),
        }
        for upload_id, (feed, records) in enumerate(files)
    ]
    feeds = {
        "anime": [title(1, title="A", score=None, start_date=None, type=None)],
        "entities": [
            entity(8, "character"),
            entity(9, "character"),
            entity(7, "studio"),
        ],
        "anime_characters": [{"anime_id": 1, "character_id": 9, "role": "Stored"}],
    }
    partial_source, full_source = (
        write_parquet(feeds | {"csv_uploads": uploads[:n]}, tmp_path / str(n))
        for n in (25, 60)
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    expected = list(apply_uploads_sequentially(files, titles, links))
    assert len({row[2::2] for row in expected}) == 10

    with stopping_before("anime_character/.*uploads"), pytest.raises(InterruptedError):
        apply_uploads(spark, partial_source, warehouse.folder)
    assert_same_rows(apply_uploads(spark, full_source, warehouse.folder), expected)
    commit_markers = find_commit_markers(tmp_path)
    assert_same_rows(apply_uploads(spark, full_source, warehouse.folder), expected)
    assert find_commit_markers(tmp_path) == commit_markers

    assert_same_rows(
        warehouse[TITLES].read().select(*HEADERS["anime"]),
        [(n, *values) for n, values in titles.items()],
    )
    assert_same_rows(
        warehouse[APPEARANCES].read(),
        [(*link_key, role) for link_key, role in links.items()],
    )
    quarantined_dfs = [
        warehouse[spec].quarantined(upload_id="bigint", record_no="int")
        for spec in (TITLES, APPEARANCES)
    ]
    assert_same_rows(
        [
            row
            for df in quarantined_dfs
            for row in df.select("upload_id", "record_no").collect()
        ],
        [
            row[:2]
            for row in expected
            if row[-1] in ("unreadable", "rejected", "orphan")
        ],
    )


def test_returns_empty_result_without_uploads(spark, empty):
    assert apply_uploads(spark, empty).isEmpty()
