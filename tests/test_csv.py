"""Tests for CSV reads, writes and manual uploads. All files, including the malformed ones, are synthetic."""

import csv
import io
import random
import re
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from tests.catalogue import NBSP, STAR_EMOJI, to_csv_text
from tests.support import assert_same_rows, query, collect_rows
from titlemill.functions.text import MISSING_MARKERS
from titlemill.plans import loads, uploads
from titlemill.plans.schema import APPEARANCES, TITLES
from titlemill.runtime.session import create_small_df
from titlemill.sources.csv_files import load_csv, save_csv
from titlemill.sources.csv_text import split_records
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CASTING_FEED,
    CREDIT_FEED,
    ENTITY_FEED,
    TITLE_FEED,
    ExportReader,
)
from titlemill.sources.parquet_files import load_parquet
from titlemill.sources.tables import KeyedTable

CELL_FRAGMENTS = [
    "a",
    "é",
    STAR_EMOJI,
    " ",
    NBSP,
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "'",
]


def random_cell(rng, min_fragments=0) -> str:
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(min_fragments, 6)))


def parse_csv(content) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(content or "", newline=""))
        if record
    ]


def whole(cell):
    number = (
        int(cell.split(".")[0])
        if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", cell or "")
        else None
    )
    return number if number is not None and -(2**63) <= number < 2**63 else None


def decimal(cell):
    return (
        float(cell)
        if re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell or ""
        )
        else None
    )


def cells_by_header(header, cells) -> dict:
    return dict(reversed(list(zip(header, cells))))


def present(cell):
    return None if cell in MISSING_MARKERS else cell


def uploaded_records(source, feed):
    for upload_id, feed_name, content in sorted(
        query(source, "csv_uploads").fetchall()
    ):
        header, *records = parse_csv(content) or [[]]
        if feed_name == feed.name:
            yield from (
                (upload_id, record_no, header, cells)
                for record_no, cells in enumerate(records, 1)
            )


def test_save_csv_round_trips_arbitrary_text_and_overwrites(spark, tmp_path):
    rng = random.Random(2)
    schema = "id int, first string, last string"
    rows = [
        (n, random_cell(rng, 1), rng.choice([random_cell(rng, 1), None]))
        for n in range(3000)
    ]
    save_csv(create_small_df(spark, [(-1, "old", "old")], schema), tmp_path)
    save_csv(create_small_df(spark, rows, schema), tmp_path)
    assert_same_rows(load_csv(spark, tmp_path, schema), rows)


def test_split_records_matches_csv_module(spark):
    rng = random.Random(4)

    def random_csv_text():
        records = [
            [random_cell(rng) for _ in range(rng.randint(0, 4))]
            for _ in range(rng.randint(0, 5))
        ]
        lines = [
            to_csv_text(
                [record], "\r\n", rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            )[:-2]
            for record in records
        ]
        return rng.choice(["\n", "\r\n"]).join(lines + [""] * rng.randint(0, 1))

    files = [(n, random_csv_text()) for n in range(600)] + [(600, None)]
    actual_df = split_records(create_small_df(spark, files, "id int, content string"))
    expected = [
        (n, parse_csv(text)[0], i, cells)
        for n, text in files
        for i, cells in enumerate(parse_csv(text))
        if i
    ]
    assert_same_rows(actual_df.select("id", "header", "record_no", "cells"), expected)


def test_malformed_quoting_does_not_affect_other_files(spark):
    files_df = create_small_df(
        spark,
        [(1, 'a,b\n"open,2\n"'), (2, 'a,b\n5" disc,"x"y\n3,4'), (3, "a\n1")],
        "id int, content string",
    )
    last_cells = {
        row.id: row.cells
        for row in split_records(files_df).orderBy("record_no").collect()
    }
    assert (last_cells[2], last_cells[3]) == (["3", "4"], ["1"])


def test_csv_feeds_preserve_row_order_across_files_and_splits(spark, tmp_path):
    feed_dir = tmp_path / "anime_voice_actors.csv"
    feed_dir.mkdir()
    for name, ids in {
        "a.csv": range(1, 40),
        "b.csv": range(40, 3000),
        "c.csv": range(3000, 3200),
    }.items():
        (feed_dir / name).write_text(
            to_csv_text(
                [["person_id", "character_id"], *([f"{n}.0", "N/A"] for n in ids)]
            )
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    reader = ExportReader(session, tmp_path, strict=True)
    assert (
        reader.as_stored(CASTING_FEED)
        .select("_metadata.file_block_start")
        .distinct()
        .count()
        > 3
    )
    actual_df = reader[CASTING_FEED]
    assert_same_rows(actual_df, [(n, None, n, None, None) for n in range(1, 3200)])


def test_handles_missing_feeds_missing_columns_and_unparseable_values(spark, tmp_path):
    (tmp_path / "anime_companies.csv").write_text("anime_id,role\n1,Studio\n")
    (tmp_path / "entities.csv").write_text(
        'entity_id,entity_type,name,image_url\r\n12x,studio," A\n""B"",\\",u\r\n'
    )
    reader = ExportReader(spark, tmp_path)
    assert reader[APPEARANCE_FEED].isEmpty()
    assert collect_rows(reader[ENTITY_FEED]) == [
        (1, None, "studio", ' A\n"B",\\', "u", None)
    ]
    with pytest.raises(FileNotFoundError, match="anime.csv"):
        reader.validate([TITLE_FEED])
    with pytest.raises(ValueError, match="lacks the columns company_id"):
        reader.validate([CREDIT_FEED])
    with pytest.raises(PySparkException, match="Unreadable entity_id: 12x"):
        ExportReader(spark, tmp_path, strict=True)[ENTITY_FEED].collect()


def test_quarantines_corrupt_records_and_parses_padded_numbers(spark, tmp_path):
    records = [
        ",".join(TITLE_FEED.file_columns),
        '1,Padded, 7.5 ,1,2,\t5000,"two, or\nmore lines",2011-04-07,,TV,12,',
        "2,Hello, world,7.5,1,2,5000,text,2011-04-07,,TV,12,",
        "3,Endless,-Infinity,1,2,5000,text,2011-04-07,,TV,12,",
        "4,Wordy,7.5,1,2,many,text,2011-04-07,,TV,12,",
        '5,"Short, but, quoted,,,,,,,,,,",NaN',
    ]
    (tmp_path / "anime.csv").write_text("\n".join(records))
    titles_df = loads.load_titles(spark, tmp_path, tmp_path).selectExpr(
        "anime_id", "double(score)", "members"
    )
    assert_same_rows(titles_df, [(1, 7.5, 5000), (5, None, None)])
    quarantined_df = (
        KeyedTable(spark, tmp_path, TITLES).quarantined().select("line_no", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [
            (2, "record: malformed"),
            (3, "score: out_of_range"),
            (4, "members: unreadable"),
        ],
    )


def test_unclosed_quote_corrupts_only_one_line_of_link_feed(spark, tmp_path):
    (tmp_path / "anime_companies.csv").write_text(
        'anime_id,company_id,role\n1,"2,Studio\n3,4,Studio\n5,6,a,,\n'
    )
    reader = ExportReader(spark, tmp_path)
    assert collect_rows(reader[CREDIT_FEED]) == [(2, 3, 4, "Studio", None)]
    assert_same_rows(
        *reader.unreadable(CREDIT_FEED),
        [(1, "record: malformed"), (3, "record: malformed")],
    )


def test_csv_feed_columns_can_be_mapped_by_position(spark, tmp_path):
    (tmp_path / "anime_voice_actors.csv").write_text(
        "person_id,whatever\n1,2,Japanese,extra\n3,4\n"
    )
    actual_df = ExportReader(spark, tmp_path, by_position=True)[CASTING_FEED]
    assert_same_rows(actual_df, [(1, 1, 2, "Japanese", None), (2, 3, 4, None, None)])


def test_infers_upload_schemas(spark, source):
    file_counts = defaultdict(int)
    columns = defaultdict(list)
    for _, feed, content in query(source, "csv_uploads").fetchall():
        header, *records = parse_csv(content) or [[]]
        for name in set(header):
            file_counts[feed, name] += 1
            columns[feed, name] += [
                present(cells_by_header(header, r).get(name))
                for r in records
                if len(r) <= len(header)
            ]
    expected = []
    for key, cells in columns.items():
        values = [cell for cell in cells if cell is not None]
        text_count = sum(decimal(cell) is None for cell in values)
        all_integers = all(
            whole(cell) is not None and "." not in cell for cell in values
        )
        dtype = "string" if text_count else "bigint" if all_integers else "double"
        expected.append(
            (
                *key,
                file_counts[key],
                len(cells),
                len(values),
                text_count,
                dtype if values else None,
            )
        )
    assert_same_rows(uploads.infer_upload_schemas(spark, source), expected)


def test_reads_title_uploads_and_quarantines_invalid_records(spark, source, tmp_path):
    parsers = {"bigint": whole, "double": decimal, "string": present}
    valid_rows, invalid_rows = [], []
    for upload_id, record_no, header, cells in uploaded_records(source, TITLE_FEED):
        values = [
            parsers[dtype](cells_by_header(header, cells).get(name))
            for name, dtype in list(TITLE_FEED.types.items())[1:-1]
        ]
        if len(cells) <= len(header) and values[0] is not None:
            valid_rows.append((upload_id, record_no, *values))
        else:
            invalid_rows.append((upload_id, record_no))
    assert_same_rows(uploads.read_title_uploads(spark, source, tmp_path), valid_rows)
    saved_df = load_parquet(
        spark,
        tmp_path / "anime_uploads",
        "upload_id bigint, record_no int, part string",
    )
    assert_same_rows(saved_df.filter("part = 'quarantine'").drop("part"), invalid_rows)


def test_reads_character_uploads_with_validation_status(spark, source):
    expected = []
    for upload_id, record_no, header, cells in uploaded_records(
        source, APPEARANCE_FEED
    ):
        *ids, role = (
            present(cells_by_header(header, cells).get(name))
            for name in APPEARANCES.columns
        )
        errors = {
            "malformed": len(cells) > len(header),
            "missing_id": None in ids,
            "bad_id": None in map(whole, ids),
        }
        status = next(filter(errors.get, errors), "ok")
        expected.append(
            (
                upload_id,
                record_no,
                status,
                *([*map(whole, ids), role] if status == "ok" else [None] * 3),
            )
        )
    assert_same_rows(uploads.read_character_uploads(spark, source), expected)


def test_bulk_load_maps_columns_by_position_and_is_idempotent(spark, source, tmp_path):
    title_ids = {row[0] for row in query(source, "load_titles").fetchall()}
    character_ids = {
        row[0]
        for row in query(source, "staged_entities")
        .filter("master = 'character_entity'")
        .fetchall()
    }
    first_by_key = {}
    for upload_id, _, _, cells in uploaded_records(source, APPEARANCE_FEED):
        title_id, character_id, role = [*cells, None, None][:3]
        if None not in (ids := (whole(title_id), whole(character_id))):
            first_by_key.setdefault(
                ids,
                (
                    *ids,
                    role and role[:50],
                    upload_id,
                    ids[0] in title_ids and ids[1] in character_ids,
                ),
            )
    for _ in range(2):
        assert_same_rows(
            uploads.bulk_load_characters(spark, source, tmp_path), first_by_key.values()
        )
    assert_same_rows(
        KeyedTable(spark, tmp_path, APPEARANCES).read(),
        [row[:3] for row in first_by_key.values() if row[-1]],
    )
