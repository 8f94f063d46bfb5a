"""Test helpers for running jobs and comparing their results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.catalogue import FEEDS
from titlemill.jobs import JOBS
from titlemill.runtime import filesystem
from titlemill.sql_specs import build_duckdb_sql

Rows = DataFrame | duckdb.DuckDBPyRelation | Iterable[Sequence]


class JobResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def collect_rows(frame: DataFrame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def submit_jobs(
    spark: SparkSession, source: str, job_names: Iterable[str]
) -> dict[str, Future[JobResult]]:
    """Run jobs concurrently in separate Spark sessions, since running them serially leaves most cores idle."""

    def run_job(name: str) -> JobResult:
        df = JOBS[name](spark.newSession(), source)
        return JobResult(df.columns, collect_rows(df))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def selected_jobs(request) -> list[str]:
    """Return the distinct ``job`` parameter values of the selected tests in the requesting module."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            item.callspec.params["job"]
            for item in items
            if "job" in item.callspec.params
        )
    )


def query(source: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run a named SQL statement, or read a raw feed, in DuckDB using the exports in ``source``."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(source, f"{feed}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(feed)
    return duckdb.from_arrow(
        connection.sql(
            f"FROM {name}" if name in FEEDS else build_duckdb_sql(name)
        ).to_arrow_table()
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-8) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


@contextmanager
def stopping_before(*markers: str) -> Iterator[list[str]]:
    """Inject a failure after a write has stored its data files but before it creates its commit marker.

    Each regex in ``markers`` triggers once, on a matching marker path. Yields the patterns not yet triggered.
    """
    original_touch = filesystem.touch
    pending_patterns = list(markers)

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        for pattern in list(pending_patterns):
            if re.search(pattern, path):
                pending_patterns.remove(pattern)
                raise InterruptedError("stopped by the test")
        original_touch(spark, path)

    with mock.patch.object(filesystem, "touch", touch_or_fail):
        yield pending_patterns


def find_commit_markers(folder: Path) -> set[Path]:
    return set(Path(folder).rglob("_done.*"))


def final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, duckdb.DuckDBPyRelation):
        rows = rows.fetchall()
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10)
    return a == b
