"""Small test catalogues. All names, values and data quality issues are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from titlemill.sources.exports import (
    CATALOG_FEEDS,
    DATE_FIX_FEED,
    TITLE_FEED,
    UPLOAD_FEED,
    Feed,
)

Feeds = Mapping[str, Sequence[dict]]

FEEDS = {feed.name: feed for feed in (*CATALOG_FEEDS, DATE_FIX_FEED, UPLOAD_FEED)}
JANUARY = date(2026, 1, 5)
FEBRUARY = date(2026, 2, 2)
MARCH = date(2026, 3, 2)
NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
STAR_EMOJI = "\N{GLOWING STAR}"
HUGE_ID, LOWEST_ID = 2**63 - 1, -(2**63)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def title(anime_id, **cells) -> dict:
    defaults = {
        "title": f"Title {anime_id}",
        "score": 7.0,
        "members": 100,
        "start_date": "2010-04-01",
        "type": "TV",
    }
    return {"anime_id": anime_id, **defaults, **cells}


def entity(entity_id, entity_type, name="Someone", **cells) -> dict:
    return {"entity_id": entity_id, "entity_type": entity_type, "name": name, **cells}


def to_arrow_table(feed: Feed, rows: Sequence[dict]) -> pa.Table:
    """Convert feed rows to an Arrow table. By default, ``line_no`` follows row order and ``export_date`` is January."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in feed.types.items()]
    )
    numbered_rows = [
        {"line_no": 3 * i, "export_date": JANUARY, **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_parquet(feeds: Feeds, folder: Path) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, feed in FEEDS.items():
        pq.write_table(
            to_arrow_table(feed, feeds.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_text(
    records: Sequence[Sequence],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


def make_edge_case_feeds(num_titles: int = 240, seed: int = 7) -> dict[str, list[dict]]:
    """Build a catalogue with duplicates, late-arriving rows, orphans, skewed keys and a case per cleaning rule."""
    rng = random.Random(seed)
    title_ids = [*range(1, num_titles - 1), HUGE_ID, LOWEST_ID]
    companies = range(1000, 1025)
    characters = range(2000, 2000 + num_titles)
    people = range(5000, 5060)

    def sample_id(ids):
        return rng.choices([rng.choice(ids), ids[0], None, 99_999], [67, 30, 1.5, 1.5])[
            0
        ]

    def make_rows(n, **columns):
        return [
            {
                name: (sample_id if name.endswith("_id") else rng.choice)(values)
                for name, values in columns.items()
            }
            for _ in range(n)
        ]

    genres = [
        *["Action", "Comedy", "Drama", "Sci-Fi", "Mêlée"] * 6,
        "melee",
        "MÊLÉE Mêlée",
        "Action action",
        " Drama\t",
        f"Comedy{WIDE_SPACE}COMEDY",
        f"Cafe{ACUTE} Life",
        "Café Life",
        f"Café{NBSP}Life",
        "Café  Life",
        "Go Go Go",
        "Ghost Story Ghost Story",
        f"{STAR_EMOJI} {STAR_EMOJI}",
        "Éa Ea",
        "x" * 100 + "a",
        "X" * 100 + "b",
        " N/A",
        "N/A",
        NBSP,
        None,
    ]
    company_roles = [
        *["Studio", "Producer", "Producer"] * 5,
        "STÚDIO",
        "producer",
        "Studio ",
        "Licensor",
        "null",
        None,
        "r" * 50 + "1",
        "R" * 50 + "2",
    ]
    character_roles = [
        *["Supporting"] * 14,
        "Main",
        "MAÍN",
        "Main ",
        "NA",
        None,
        STAR_EMOJI * 51,
    ]
    languages = [
        *["Japanese", "English", "Português"] * 4,
        "JAPANESE",
        "Japanese ",
        "portugues",
        "",
        "nan",
        None,
        "l" * 60,
    ]
    sequels = [
        {"anime_id": anime_id + offset, "character_id": 2000 + anime_id, "role": "Main"}
        for anime_id in range(100, 160)
        for offset in (0, 1)
    ]
    feeds = {
        "anime": _make_titles(rng, title_ids),
        "entities": _make_entities(rng, companies, characters, people),
        "anime_genres": make_rows(5 * num_titles, anime_id=title_ids, genre=genres),
        "anime_companies": make_rows(
            8 * num_titles, anime_id=title_ids, company_id=companies, role=company_roles
        ),
        "anime_characters": sequels
        + make_rows(
            5 * num_titles,
            anime_id=title_ids,
            character_id=characters,
            role=character_roles,
        ),
        "anime_voice_actors": make_rows(
            3 * num_titles,
            character_id=characters[::-1],
            person_id=people,
            language=languages,
        ),
    }
    for name, rows in feeds.items():
        for i, row in enumerate(rows):
            row |= {
                "line_no": 2 * i - 50,
                "export_date": rng.choices([JANUARY, FEBRUARY, MARCH], [6, 2, 2])[0],
            }
        if name not in ("anime", "entities"):
            rows += rng.sample(rows, 20)
        rng.shuffle(rows)
    fix_dates = ["2009-04-01", "1999-1-2", "about 2009", "2009-02-30", None]
    feeds["date_fixes"] = [
        {"fix_no": n, **fix}
        for n, fix in enumerate(
            make_rows(80, anime_id=title_ids[:60], start_date=fix_dates)
        )
    ]
    feeds["csv_uploads"] = _make_uploads()
    return feeds


def _make_titles(rng: random.Random, ids: Sequence[int]) -> list[dict]:
    def make_random_title(anime_id):
        score = round(rng.gauss(7, 0.7), 2)
        year = rng.choice([1998, 2011, 2012])
        title_type = rng.choice(
            ["TV", "TV", "TV", "tv", "Movie", "TV Special", "O.V`A's ${x}"]
        )
        members = int(
            math.exp(1.4 * score + 0.5 * (title_type == "TV") + rng.gauss(0, 0.8))
        )
        return title(
            anime_id,
            score=score,
            members=members,
            type=title_type,
            start_date=f"{year}-04-01",
            episodes="12",
            rank=5,
        )

    edge_cases = {
        "title": [
            None,
            "NA",
            STAR_EMOJI * 255,
            STAR_EMOJI * 256,
            '  "Quoted", \\ and\r\nbroken\r ',
            "#first",
        ],
        "score": [
            None,
            math.nan,
            math.inf,
            99.994,
            99.995,
            -99.995,
            8.125,
            2.675,
            -1.005,
            1e-7,
        ],
        "members": [None, -1, 0, 10**15],
        "type": [None, "n/a", "t" * 51, "TV ", "Móvie"],
        "start_date": [
            None,
            "",
            "2011",
            "2011-4-7",
            "2011-02-30",
            " 2011-04-07",
            "2011-04-07\n",
            "0000-01-01",
            "1500-1-1",
        ],
        "end_date": [
            "2012-2-29",
            "2011-04",
            "07/04/2011",
            "2011-04-07 10:00",
            "12011-01-01",
        ],
        "episodes": [
            "12.0",
            "12.7",
            "-1.9",
            " 13 ",
            "1e2",
            ".5",
            "12d",
            "1,024",
            "NaN",
            "inf",
            "2147483647",
            "2147483648",
            "-2147483648.5",
            "1e400",
            "0x1F",
            None,
        ],
        "image_url": ["u" * 500, "u" * 501],
        "synopsis": ['Line one,\n"line" two\\', "word " * 20_000, "None", " "],
    }
    rows = [make_random_title(anime_id) for anime_id in ids]
    for row, (name, value) in zip(
        rows[1:], ((n, v) for n, values in edge_cases.items() for v in values)
    ):
        row[name] = value
    duplicate_id_rows = [
        make_random_title(anime_id)
        for anime_id in (*ids[:30], *[ids[0]] * 40, None, None)
    ]
    return [
        *rows,
        *duplicate_id_rows,
        *map(dict, rows[70:90]),
        title(ids[95], title=None),
    ]


def _make_entities(
    rng: random.Random, companies: range, characters: range, people: range
) -> list[dict]:
    names = [
        "Studio Écho",
        "STUDIO ECHO",
        "Studio Echo ",
        f"Studio{NBSP}Echo",
        None,
        " nan ",
        "NAN",
        " N/A",
        "n" * 256,
    ]
    rows = [
        *(
            entity(
                i,
                rng.choice(["studio", "producer"]),
                (names[index:] or [f"Firm {i}"])[0],
            )
            for index, i in enumerate(companies)
        ),
        *(
            entity(
                i,
                rng.choice(
                    ["character"] * 8
                    + ["Cháracter", f"{WIDE_SPACE}character\t", "staff"]
                ),
            )
            for i in characters
        ),
        *(
            entity(
                i,
                rng.choice(["voice_actor"] * 12 + ["VOICE_ACTOR", "voice actor"]),
                f"Voice {i}",
            )
            for i in people
        ),
    ]
    return [
        *rows,
        *(entity(companies[10], "studio", name) for name in "ABA"),
        entity(companies[11], "character"),
        entity(companies[12], "STUDIO ", f"{NBSP}Padded{NBSP}"),
        entity(characters[0], "character", "Narrator"),
        entity(characters[-1], "character", "Crowd"),
        entity(people[0], "voice_actor", "Uncredited"),
        entity(characters[1], "voice_actor"),
        entity(characters[2], "character", image_url="NULL"),
        entity(characters[3], "character", "Rejected", image_url="u" * 501),
        entity(characters[4], "t" * 51),
        entity(characters[5], " None "),
        entity(None, "studio"),
    ]


def _make_uploads() -> list[dict]:
    columns = [
        name for name in TITLE_FEED.types if name not in ("line_no", "export_date")
    ]
    row = [
        "1",
        ' A, "b" ',
        "7.125",
        "3",
        "4.0",
        "5.5",
        'Two\r\nlines\\"\n\nmore',
        "2011",
        "",
        "TV",
        "12d",
        "NA",
    ]
    link_columns = ["anime_id", "character_id", "role"]
    contents_by_feed = {
        "anime": [
            to_csv_text(
                [
                    columns,
                    row,
                    [],
                    ["2.00", "Short"],
                    [*row, "extra"],
                    ["12x", *row[1:]],
                    ["", *row[1:]],
                ]
            ),
            to_csv_text(
                [
                    ["title", "anime_id", "remark", "score"],
                    ["Swapped", "+3", "x", "1e1"],
                    ["n/a", "4", "", " 7"],
                ],
                "\r\n",
            ),
            to_csv_text(
                [columns[:-1], row[:-1], ["5", "x" * 50_000 + '"' * 9_000]],
                quoting=csv.QUOTE_ALL,
            ).rstrip(),
            to_csv_text([columns]),
            None,
        ],
        "anime_characters": [
            to_csv_text(
                [
                    link_columns,
                    ["1", "2000", "Main"],
                    ["1", "2000.0", "Later"],
                    ["7", "2003"],
                    ["7", "2000", "None", "extra"],
                    [],
                    ["", "2000", ""],
                    ["12.5", "2000", ""],
                    [str(HUGE_ID), "2000", ""],
                    [str(2**63), "1", ""],
                    [" 8", "2000", ""],
                    ["70", "2000", STAR_EMOJI * 60],
                    [""],
                ]
            ),
            to_csv_text(
                [["character_id", "anime_id"], ["2000", "71"], ["NA", "x"]], "\r\n"
            ),
            to_csv_text(
                [
                    [*link_columns, "role", ""],
                    ["72", "2000", " first ", "second", "1"],
                    ["1", "2000", "Last"],
                ]
            ),
            "",
        ],
        "Anime": [to_csv_text([["only"], ["-1"], ["+2"]])],
    }
    files = [
        (feed, content)
        for feed, contents in contents_by_feed.items()
        for content in contents
    ]
    return [
        {"upload_id": 10 * i, "feed": feed, "content": content}
        for i, (feed, content) in enumerate(files)
    ]
