"""Track which export files a job has ingested, so that late-arriving rows are also merged.

The files that are new when a job starts form a numbered *delivery*. It is recorded in a ledger before any merge,
so a restarted job processes exactly the same files. Each export date in a delivery is one run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from titlemill.operators.constraints import TableSpec, fields
from titlemill.runtime.session import create_small_df
from titlemill.sources.exports import DatedExportReader, ExportReader, Feed, FeedFile
from titlemill.sources.tables import KeyedTable

_FIELDS = fields(
    delivery="int",
    export_dates="array<date>",
    feed="string",
    path="string",
    length="bigint",
    modified="bigint",
)


class ExportRun(NamedTuple):
    """A delivery's rows for one export date, with the names of prior runs for the same date and for newer dates."""

    name: str
    rows: DatedExportReader
    same_date: Sequence[str]
    newer: Sequence[str]

    @property
    def export_date(self) -> date:
        return self.rows.export_date


def register_export_runs(
    exports: ExportReader, feeds: Sequence[Feed], folder: str, job: str
) -> list[ExportRun]:
    """Record new feed files in the ledger for ``job`` under ``folder``, and return all its runs so far, in order.

    A rewritten file counts as new. Earlier deliveries are read lazily, only when their rows are requested.
    """
    ledger = KeyedTable(
        exports.spark,
        folder,
        TableSpec(f"{job}_deliveries", _FIELDS, ("delivery", "path")),
    )
    entries = sorted(map(tuple, ledger.read().collect())) if ledger.runs() else []
    registered_files = {entry[2:] for entry in entries}
    if new_files := [
        file for file in exports.files(feeds) if file not in registered_files
    ]:
        delivery_id = len(ledger.runs()) + 1
        dates = ExportReader(
            exports.spark, exports.folder, only=new_files
        ).export_dates(feeds)
        new_entries = [(delivery_id, dates, *file) for file in new_files]
        ledger.append(
            create_small_df(exports.spark, new_entries, ledger.spec.schema).coalesce(1),
            f"delivery-{delivery_id}",
        )
        entries += new_entries

    runs: list[ExportRun] = []
    for (delivery_id, dates), delivery_entries in groupby(
        entries, lambda entry: entry[:2]
    ):
        reader = ExportReader(
            exports.spark,
            exports.folder,
            only=[FeedFile(*entry[2:]) for entry in delivery_entries],
        )
        for export_date in dates:
            same_date_runs = [
                run.name for run in runs if run.export_date == export_date
            ]
            newer_runs = [run.name for run in runs if run.export_date > export_date]
            dated_reader = DatedExportReader(
                reader, export_date, first=export_date == dates[0]
            )
            runs.append(
                ExportRun(
                    f"export-{export_date}-delivery-{delivery_id}",
                    dated_reader,
                    same_date_runs,
                    newer_runs,
                )
            )
    return runs
