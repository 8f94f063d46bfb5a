"""Versioned folders that isolate readers from in-progress writes.

Each write goes to a new ``version=<n>`` subfolder and is committed by creating an empty marker file next
to it. A job that fails midway leaves a subfolder without a commit marker, which readers ignore. The marker
also records the *run* ID, so a restarted job can skip writes it has already committed.

Nothing is overwritten or deleted. A folder supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from titlemill.runtime import filesystem

_COMMIT_MARKER_PATTERN = re.compile(r"_done\.(\d+)\.([a-z]+)\.run=([\w-]*)")
_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)")


class ChangeType(StrEnum):
    """How a version is applied on top of earlier versions."""

    RESET = "reset"
    REPLACE = "replace"
    APPEND = "append"
    UPSERT = "upsert"


@dataclass(frozen=True, order=True)
class Version:
    number: int
    change: ChangeType
    run: str


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def versions(self) -> list[Version]:
        """Return the versions committed since the last reset, oldest first."""
        committed = self._finished(filesystem.list_names(self.spark, self.path))
        last_reset = max(
            (
                version.number
                for version in committed
                if version.change is ChangeType.RESET
            ),
            default=0,
        )
        return [version for version in committed if version.number > last_reset]

    def has_run(self, run: str) -> bool:
        """Return whether ``run`` has committed a version. Always false for an empty run ID."""
        return bool(run) and any(version.run == run for version in self.versions())

    def latest_run(self) -> str | None:
        """Return the run ID of the latest committed version, if any."""
        return next((version.run for version in reversed(self.versions())), None)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved in {self.path}")
        return self.subfolder(versions[-1].number)

    def subfolder(self, version_number: int) -> str:
        return filesystem.join(self.path, f"version={version_number}")

    @contextmanager
    def writing(
        self, change_type: ChangeType = ChangeType.REPLACE, run: str = ""
    ) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an exception."""
        if not re.fullmatch(r"[\w-]*", run):
            raise ValueError(
                f"A run's name may hold only letters, digits, '_' and '-': {run!r}"
            )
        names = filesystem.list_names(self.spark, self.path)
        used_numbers = [
            int(match[1])
            for name in names
            if (
                match := _VERSION_FOLDER_PATTERN.fullmatch(name)
                or _COMMIT_MARKER_PATTERN.fullmatch(name)
            )
        ]
        version_number = max(used_numbers, default=0) + 1
        yield self.subfolder(version_number)
        filesystem.touch(
            self.spark,
            filesystem.join(
                self.path, f"_done.{version_number}.{change_type}.run={run}"
            ),
        )

    @staticmethod
    def _finished(names: list[str]) -> list[Version]:
        markers = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names))
        return sorted(
            Version(int(marker[1]), ChangeType(marker[2]), marker[3])
            for marker in markers
        )
