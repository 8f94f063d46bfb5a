"""Keyed Parquet tables that support inserts and upserts.

Parquet has no ``MERGE``, and rewriting a large table for every small batch is too expensive. Tables are
therefore merge-on-read: each write stores only its own rows as a new version, and reads drop superseded
rows with an anti join. To keep that join small, delta versions are periodically compacted into one, and
merged into the base version once they reach a significant fraction of its size.

Rows with a non-null ``reason`` go to the version's quarantine partition instead of the table. Valid and
quarantined rows are thus written in a single pass over the batch and committed atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import REASON_COLUMN, TableSpec
from titlemill.operators.joins import prefilter_by_keys
from titlemill.operators.merge import (
    last_per_key,
    filter_matching_keys,
    filter_new_keys,
    upsert,
)
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import PARQUET_CODEC
from titlemill.runtime.session import create_small_df
from titlemill.sources.versions import ChangeType, Version, VersionedFolder

MAX_LIVE_UPSERTS = 8
MAX_LIVE_VERSIONS = 64
REWRITE_SHARE = 0.1

_COMPACTION = "compaction"
_STORED = "stored"
_QUARANTINE = "quarantine"


class KeyedTable:
    """A table defined by ``spec`` and stored in a subfolder of ``folder``. Reads as empty until the first write.

    Writes that pass a ``run`` ID are idempotent: a run already committed to the table is skipped.
    Columns not in ``spec``, such as ``line_no``, are kept in the files for lineage.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = VersionedFolder(spark, filesystem.join(folder, spec.name))

    def read(self, before: str | None = None, after: str | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just ``before`` or ``after`` the given run committed."""
        return self._resolve(self._live(before, after))

    def keys(self) -> DataFrame:
        """Return the distinct keys. Cheaper than ``read`` because it skips resolving the latest row per key."""
        live_versions = self._live()
        keys_df = self._scan(live_versions).select(*self.spec.keys)
        return keys_df.distinct() if _filter_upsert_versions(live_versions) else keys_df

    def written(self, *runs: str, **extra_types: str) -> DataFrame:
        """Return the rows written by ``runs`` (all runs by default), including superseded rows.

        ``extra_types`` maps additional columns included in those writes to their data types.
        """
        return self._scan(self._writes(runs), **extra_types).drop("version")

    def quarantined(self, *runs: str, **extra_types: str) -> DataFrame:
        """Like ``written``, but return the quarantined rows with their ``line_no`` and ``reason``."""
        return self._scan(
            self._writes(runs),
            _QUARANTINE,
            line_no="bigint",
            reason="string",
            **extra_types,
        ).drop("version")

    def additions(self) -> DataFrame:
        """Return one row per stored key, with the ``run`` that first inserted it."""
        versions = self._writes()
        df = self._scan(versions)
        if any(version.change is not ChangeType.APPEND for version in versions):
            df = df.groupBy(*self.spec.keys).agg(F.min("version").alias("version"))
        run_map_args = (
            ", ".join(f"{version.number}, '{version.run}'" for version in versions)
            or "0, ''"
        )
        return df.selectExpr(*self.spec.keys, f"map({run_map_args})[version] AS run")

    def create(self) -> None:
        """Reset to an empty table with the declared schema. Earlier rows and runs are no longer visible."""
        with self.folder.writing(ChangeType.RESET) as path:
            create_small_df(self.spark, [], self.spec.schema).write.parquet(
                filesystem.join(path, f"part={_STORED}")
            )

    def runs(self) -> list[str]:
        """Return the IDs of the runs that have written to the table, oldest first."""
        return list(dict.fromkeys(version.run for version in self._writes()))

    def has_run(self, run: str) -> bool:
        return self.folder.has_run(run)

    def run_for(self, input_id: str) -> str:
        """Return the latest run's ID if it had the same ``input_id``, otherwise a new run ID.

        Repeating a load is therefore a no-op, while reverting to earlier inputs reapplies them.
        """
        runs = self.runs()
        is_rerun = runs[-1:] == [f"{input_id}-{len(runs)}"]
        return runs[-1] if is_rerun else f"{input_id}-{len(runs) + 1}"

    def upsert(self, rows: DataFrame, run: str = "") -> None:
        """Upsert ``rows``, which must be unique by key. Nulls also overwrite existing values."""
        self._commit(
            rows, ChangeType.UPSERT if self._live() else ChangeType.APPEND, run
        )

    def insert_new(
        self,
        rows: DataFrame,
        run: str = "",
        few: bool = False,
        named: DataFrame | None = None,
    ) -> None:
        """Insert the rows whose keys are not yet in the table. ``rows`` must be unique by key.

        Set ``few`` when ``rows`` is small relative to the table: it is evaluated twice to avoid shuffling the table.
        ``named`` is a cheap-to-read DataFrame with some key columns of every input row. It prefilters the
        existing keys so that most unrelated keys are not shuffled.
        """
        if self._live():
            existing_keys = (
                self.keys() if named is None else prefilter_by_keys(self.keys(), named)
            )
            rows = filter_new_keys(
                rows,
                (
                    filter_matching_keys(existing_keys, rows, self.spec.keys)
                    if few
                    else existing_keys
                ),
                self.spec.keys,
            )
        self._commit(rows, ChangeType.APPEND, run)

    def append(self, rows: DataFrame, run: str = "") -> None:
        """Append ``rows``. The caller must ensure that their keys are new."""
        self._commit(rows, ChangeType.APPEND, run)

    def replace(self, rows: DataFrame, run: str = "") -> None:
        """Replace the entire table with ``rows``."""
        self._commit(rows, ChangeType.REPLACE, run)

    def _commit(self, rows: DataFrame, change_type: ChangeType, run: str) -> None:
        if self.has_run(run):
            return
        self._write(rows, change_type, run)
        live_versions = self._live()
        if (
            len(_filter_upsert_versions(live_versions)) > MAX_LIVE_UPSERTS
            or len(live_versions) > MAX_LIVE_VERSIONS
        ):
            self._compact(live_versions)

    def _compact(self, live_versions: list[Version]) -> None:
        sizes = [
            filesystem.size_in_bytes(self.spark, self.folder.subfolder(version.number))
            for version in live_versions
        ]
        if sum(sizes[1:]) >= REWRITE_SHARE * sizes[0]:
            self._write(self._resolve(live_versions), ChangeType.REPLACE, _COMPACTION)
        else:
            self._write(
                self._resolve(live_versions[1:]),
                (
                    ChangeType.UPSERT
                    if _filter_upsert_versions(live_versions)
                    else ChangeType.APPEND
                ),
                _COMPACTION,
            )

    def _write(self, rows: DataFrame, change_type: ChangeType, run: str) -> None:
        extra_columns = [name for name in rows.columns if name not in self.spec.columns]
        typed_df = rows.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.spec.fields),
            *extra_columns,
        )
        with self.folder.writing(change_type, run) as path:
            if REASON_COLUMN in extra_columns:
                partition_expr = F.expr(
                    f"IF({REASON_COLUMN} IS NULL, '{_STORED}', '{_QUARANTINE}')"
                )
                typed_df.withColumn("part", partition_expr).write.partitionBy(
                    "part"
                ).parquet(path, compression=PARQUET_CODEC)
            else:
                typed_df.write.parquet(
                    filesystem.join(path, f"part={_STORED}"), compression=PARQUET_CODEC
                )

    def _live(
        self, before: str | None = None, after: str | None = None
    ) -> list[Version]:
        """Return the versions in the snapshot: the latest base version and the deltas after it."""
        live_versions: list[Version] = []
        for version in self.folder.versions():
            if version.run == before:
                break
            if version.change is ChangeType.REPLACE:
                live_versions.clear()
            elif version.run == _COMPACTION:
                del live_versions[1:]
            live_versions.append(version)
            if version.run == after:
                break
        return live_versions

    def _writes(self, runs: Sequence[str] = ()) -> list[Version]:
        versions = [
            version for version in self.folder.versions() if version.run != _COMPACTION
        ]
        return (
            [version for version in versions if version.run in runs]
            if runs
            else versions
        )

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        """Return the latest row for each key across ``versions``."""
        upsert_versions = _filter_upsert_versions(versions)
        base_df = self._scan(
            [version for version in versions if version not in upsert_versions]
        ).drop("version")
        if not upsert_versions:
            return base_df
        updates_df = self._scan(upsert_versions)
        if len(upsert_versions) > 1:
            updates_df = last_per_key(updates_df, self.spec.keys, "version")
        return upsert(base_df, updates_df.drop("version"), self.spec.keys)

    def _scan(
        self, versions: Sequence[Version], partition: str = _STORED, **extra_types: str
    ) -> DataFrame:
        extra_fields = [
            f"{name} {data_type}"
            for name, data_type in extra_types.items()
            if name not in self.spec.columns
        ]
        schema = ", ".join([self.spec.schema, *extra_fields, "version int"])
        if not versions:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, part string").option(
            "basePath", self.folder.path
        )
        df = reader.parquet(
            *(self.folder.subfolder(version.number) for version in versions)
        )
        return df.filter(f"part = '{partition}'").drop("part")


def _filter_upsert_versions(versions: Sequence[Version]) -> list[Version]:
    return [version for version in versions if version.change is ChangeType.UPSERT]
