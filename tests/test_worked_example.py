"""Tests that compare reports on a small catalogue with hand-computed results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.catalogue import entity, title, write_parquet
from tests.support import assert_same_rows, selected_jobs, submit_jobs
from titlemill.plans.reports import report_best_studios


def links(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


FEEDS = {
    "anime": [
        title(1, score=8.0, members=9, start_date="2001-01-01"),
        title(2, score=6.0, members=99, start_date="2002-01-01", type="tv"),
        title(3, score=None, members=999, start_date="soon", type="Movie"),
        title(1, score=1.0),
    ],
    "anime_genres": links(
        "anime_id genre",
        (1, "Drama"),
        (1, "drama Drama"),
        (1, "Action"),
        (2, "Drama"),
        (9, "Noir"),
    ),
    "entities": [
        entity(10, "studio", "North"),
        entity(11, "producer", "South"),
        entity(20, "character"),
        entity(30, "voice_actor", "Aoi"),
        entity(31, "voice_actor", "Bo"),
    ],
    "anime_companies": links(
        "anime_id company_id role",
        (1, 10, "Studio"),
        (1, 10, "Producer"),
        (2, 10, "STUDIO"),
        (2, 11, "Studio"),
    ),
    "anime_characters": links(
        "anime_id character_id role",
        (1, 20, "Main"),
        (2, 20, "Supporting"),
        (3, 21, "Main"),
    ),
    "anime_voice_actors": links(
        "character_id person_id language",
        (20, 30, "Japanese"),
        (20, 30, "English"),
        (20, 31, "English"),
    ),
    "date_fixes": links(
        "fix_no anime_id start_date",
        (1, 3, "2003-01-01"),
        (2, 3, "2002-5-5"),
        (3, 3, "N/A"),
    ),
}

CORRECTED_DATE = date(2002, 5, 5)
EXPECTED = {
    "build_features": [
        (
            1,
            "Title 1",
            Decimal("8.00"),
            9,
            "TV",
            0,
            date(2001, 1, 1),
            None,
            2,
            1,
            1,
            1,
            2,
            1,
        ),
        (
            2,
            "Title 2",
            Decimal("6.00"),
            99,
            "tv",
            0,
            date(2002, 1, 1),
            None,
            1,
            2,
            2,
            0,
            2,
            1,
        ),
        (3, "Title 3", None, 999, "Movie", 0, None, None, 0, 0, 0, 0, 0, 0),
    ],
    "report_by_type": [(1, "TV", 2, 7.0, 54.0), (2, "Movie", 1, None, 999.0)],
    "report_by_genre_count": [(1, 1, 1, 6.0, 99.0), (2, 2, 1, 8.0, 9.0)],
    "report_by_cast_size": [(1, "<5", 2, 7.0, 54.0)],
    "report_top_studios": [(1, "North", 2), (2, "South", 1)],
    "popularity_by_year": [
        (1, 2001, 1, math.log(10)),
        (2, 2002, 2, 2.5 * math.log(10)),
    ],
    "genre_scorecard": [
        ("Action", 1, 1, 8.0, math.log(10), 9.0, 1 / 3),
        ("Drama", 2, 2, 7.0, 1.5 * math.log(10), 54.0, 2 / 3),
    ],
    "company_scorecard": [
        (10, "North", 2, 2, 1, 2001, 2002, 7.0, 1.5 * math.log(10), 2),
        (11, "South", 1, 1, 0, 2002, 2002, 6.0, 2 * math.log(10), 2),
    ],
    "voice_actor_scorecard": [
        (30, "Aoi", 2, 1, 2, 1, 7.0, 1.5 * math.log(10)),
        (31, "Bo", 2, 1, 1, 1, 7.0, 1.5 * math.log(10)),
    ],
    "dub_coverage": [
        (year, *dub, 1.0)
        for year in (2001, 2002)
        for dub in (("English", 1, 2), ("Japanese", 1, 1))
    ],
    "track_record_features": [
        (1, 0, None, 0, None, 0, None),
        (2, 1, math.log(10), 0, None, 2, math.log(10)),
        (3, 0, None, 0, None, 0, None),
    ],
    "validate_start_dates": [
        ("anime", 9, 3, "soon", "corrected", CORRECTED_DATE),
        ("date_fixes", 1, 3, "2003-01-01", "superseded", CORRECTED_DATE),
        ("date_fixes", 2, 3, "2002-5-5", "applied", CORRECTED_DATE),
        ("date_fixes", 3, 3, "N/A", "blank", CORRECTED_DATE),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    return submit_jobs(
        spark,
        write_parquet(FEEDS, tmp_path_factory.mktemp("example")),
        selected_jobs(request),
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(results, job):
    assert_same_rows(results[job].result().rows, EXPECTED[job])


def test_best_studios_requires_ten_scored_credits_and_groups_by_normalized_name(
    spark, tmp_path
):
    scores = (
        dict.fromkeys(range(1, 6), 9.0) | dict.fromkeys(range(6, 11), 6.0) | {11: None}
    )
    anime_ids_by_company = {
        (20, "West", "Studio"): range(1, 11),
        (21, "East", "STUDIO"): range(1, 12),
        (22, "North", "Studio"): range(1, 6),
        (23, "nórth", "Studio"): range(1, 6),
        (24, "One short", "Studio"): range(2, 12),
        (25, "Backer", "Producer"): range(1, 11),
    }
    credits = [
        (anime_id, company_id, role)
        for (company_id, _, role), anime_ids in anime_ids_by_company.items()
        for anime_id in anime_ids
    ]
    feeds = {
        "anime": [title(anime_id, score=score) for anime_id, score in scores.items()],
        "entities": [
            entity(company_id, "studio", name)
            for company_id, name, _ in anime_ids_by_company
        ],
        "anime_companies": links("anime_id company_id role", *credits),
    }
    report_df = report_best_studios(spark, write_parquet(feeds, tmp_path))
    assert sorted(map(tuple, report_df.collect())) == [
        (1, "North", 10, 9.0),
        (2, "East", 10, 7.5),
        (3, "West", 10, 7.5),
    ]
