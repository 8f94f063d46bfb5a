"""Tests for keyed tables, saved outputs, databases and scratch space."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_rows
from titlemill.operators.constraints import Field, TableSpec
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import create_scratch_folder, scratch_scope
from titlemill.runtime.session import run_concurrently, create_small_df
from titlemill.sources import tables
from titlemill.sources.tables import KeyedTable
from titlemill.sources.versions import ChangeType

NOTES_SPEC = TableSpec("notes", (Field("id", "bigint"), Field("note")), keys=("id",))


@pytest.fixture
def notes(spark, tmp_path):
    return KeyedTable(spark, tmp_path, NOTES_SPEC)


@pytest.fixture
def batch(spark):
    return lambda rows: create_small_df(spark, rows.items(), NOTES_SPEC.schema)


def content(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upsert_overwrites_and_insert_skips_existing_keys(notes, batch):
    assert content(notes.read()) == {}
    notes.upsert(batch({1: "A", 2: "B"}))
    notes.upsert(batch({1: None, 3: "C"}), "second")
    notes.insert_new(batch({2: "ignored", 4: "D"}))
    notes.upsert(batch({3: "c", 4: "d"}))
    assert content(notes.read()) == {1: None, 2: "B", 3: "c", 4: "d"}
    assert sorted(collect_rows(notes.keys())) == [(1,), (2,), (3,), (4,)]
    assert content(notes.read(before="second")) == {1: "A", 2: "B"}
    assert content(notes.read(after="second")) == {1: None, 2: "B", 3: "C"}


def test_writes_are_idempotent_per_run_until_table_is_recreated(notes, batch):
    notes.append(batch({1: "A"}), "run-1")
    notes.append(batch({2: "B"}), "run-1")
    assert content(notes.read()) == {1: "A"}
    notes.create()
    notes.append(batch({2: "B"}), "run-1")
    assert content(notes.read()) == {2: "B"}


def test_readers_never_see_uncommitted_writes(spark, notes, batch):
    notes.upsert(batch({1: "A"}))
    with pytest.raises(PySparkException):
        notes.upsert(
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('stop'), 'new') AS note"
            ),
            "next",
        )
    with pytest.raises(InterruptedError), notes.folder.writing(
        ChangeType.UPSERT, "next"
    ) as path:
        batch({1: "written, but not marked"}).write.parquet(f"{path}/part=stored")
        raise InterruptedError
    assert content(notes.read()) == {1: "A"}
    notes.upsert(batch({1: "B"}), "next")
    assert content(notes.read()) == {1: "B"}


@pytest.mark.parametrize(
    ("share", "rewritten"),
    [(0, {1, 2, 3}), (100, {1, 3})],
    ids=["whole", "changes only"],
)
def test_compaction_preserves_rows_run_history_and_open_snapshots(
    spark, notes, batch, monkeypatch, share, rewritten
):
    monkeypatch.setattr(tables, "MAX_LIVE_UPSERTS", 1)
    monkeypatch.setattr(tables, "REWRITE_SHARE", share)
    notes.upsert(batch({1: "A", 2: "B"}), "first")
    snapshot_df = notes.read()
    notes.upsert(batch({1: "C"}), "second")
    notes.upsert(batch({1: "D", 3: "E"}), "third")
    assert {
        row.id for row in spark.read.parquet(notes.folder.latest()).collect()
    } == rewritten
    assert content(notes.read()) == {1: "D", 2: "B", 3: "E"}
    assert content(notes.additions()) == {1: "first", 2: "first", 3: "third"}
    assert content(notes.written("second")) == {1: "C"}
    assert content(snapshot_df) == {1: "A", 2: "B"}


def test_mixed_upserts_and_inserts_match_dict_semantics(notes, batch, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 3)
    rng, expected = random.Random(6), {}
    for step, is_upsert in enumerate([0, 0, 0, 0, 1, 0, 1, 1, 0, 1, 1, 0, 1]):
        monkeypatch.setattr(tables, "REWRITE_SHARE", 0 if step == 9 else 100)
        rows = {
            key: rng.choice([None, f"step {step}"]) for key in rng.sample(range(30), 6)
        }
        (notes.upsert if is_upsert else notes.insert_new)(batch(rows))
        expected = expected | rows if is_upsert else rows | expected
        assert content(notes.read()) == expected


def test_rows_with_rejection_reason_are_quarantined(spark, notes):
    notes.upsert(
        create_small_df(
            spark,
            [(1, "A", 5, None), (2, "B", 6, "note: bad")],
            f"{NOTES_SPEC.schema}, line_no bigint, reason string",
        )
    )
    assert content(notes.read()) == {1: "A"}
    assert collect_rows(notes.quarantined()) == [(2, "B", 6, "note: bad")]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(create_scratch_folder(spark)).path).parent == Path(
        urlparse(checkpoint_dir).path
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_path = create_scratch_folder(spark)
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
    assert [filesystem.exists(spark, path) for path in (outer_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]
