"""Versioned storage for job outputs, with atomic commits.

Each job run writes to a new directory, ``<root>/<job>/<release>/``, and commits by adding a manifest with the next
version number to ``<root>/<job>/_releases/``. Readers use the highest version. As a result, all tables of a run are
published atomically, an interrupted run has no visible effect, and published files are never overwritten or deleted.
"""

import json
import logging
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from servicebay.operators.buckets import BUCKET, rebalance_by_bucket, with_bucket
from servicebay.operators.layout import source_bytes
from servicebay.session import run_in_parallel
from servicebay.sources import filesystem
from servicebay.sources.csv_files import read_csv, write_csv
from servicebay.sources.patches import (
    apply_patches,
    make_patch,
    merge_patches,
    get_upserted_rows,
    read_patch,
)
from servicebay.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

MANIFEST_DIR = "_releases"

# At this count, patches are compacted into one, or into the base table if they have reached this ratio of its size.
MAX_PATCHES = 16
_MAX_PATCH_RATIO = 0.25

_LOGGED_ROWS = 10


class MissingOutputError(LookupError):
    """Raised when a job requires an output that has not been published."""


class ConcurrentUpdateError(RuntimeError):
    """Raised when two runs try to commit on top of the same release."""


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table. Paths are relative to the job directory."""

    schema: dict
    folders: list[str]
    rows_written: int
    csv: bool = False
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)


@dataclass
class Release:
    """The tables, models and metadata (``notes``) written by a single job run."""

    workspace: "Workspace"
    job: str
    id: str
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    published_at: float | None = None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def path(self, name: str) -> str:
        """Return the path of the table or model ``name`` in this release."""
        return self._resolve(filesystem.join(self.id, name))

    def rows_written(self, name: str) -> int:
        """Return the row count of the table's last write, append or upsert."""
        return self.tables[name].rows_written

    def read(self, name: str) -> DataFrame:
        """Read a table as of this release, using the schema it was written with."""
        if name not in self:
            raise MissingOutputError(
                f"job '{self.job}' has published no table '{name}'"
            )
        table = self.tables[name]
        if table.csv:
            return read_csv(
                self.workspace.spark,
                self._resolve(table.folders[0]),
                StructType.fromJson(table.schema),
            )
        return apply_patches(*self._base_and_patches(table), table.key)

    def write(self, name: str, df: DataFrame, csv: bool = False) -> DataFrame:
        """Write a full table and read it back, so downstream steps do not recompute it."""
        rel_path, row_count = self._save(name, df, csv)
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), [rel_path], row_count, csv
        )
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> None:
        """Write several independent tables in parallel."""
        run_in_parallel(
            self.workspace.spark,
            *(partial(self.write, name, df) for name, df in tables.items()),
        )

    def report(self, name: str, summary_df: DataFrame) -> None:
        """Write a small summary table and log its first rows."""
        stored_df = self.write(name, summary_df)
        if log.isEnabledFor(logging.INFO):
            for row in stored_df.take(_LOGGED_ROWS):
                log.info("%s: %s %s", self.job, name, row.asDict())

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. Returns ``df`` read back from storage."""
        existing_paths = self.tables[name].folders if name in self else []
        rel_path, row_count = self._save(name, df)
        paths = (
            [*existing_paths, rel_path]
            if row_count or not existing_paths
            else existing_paths
        )
        self.tables[name] = StoredTable(df.schema.jsonValue(), paths, row_count)
        return self.workspace.spark.read.schema(df.schema).parquet(
            self._resolve(rel_path)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the stored rows whose key is in ``df`` or ``deleted`` with ``df``, writing only a patch.

        Returns ``df`` read back from storage.
        """
        if name not in self:
            return self.write(name, df)
        if len(self.tables[name].patches) >= MAX_PATCHES:
            self._compact(name)
        table = self.tables[name]
        rel_path, row_count = self._save(
            name, make_patch(df, key_cols, deleted), suffix=".patch"
        )
        patches = [*table.patches, rel_path] if row_count else table.patches
        self.tables[name] = replace(
            table, rows_written=row_count, key=list(key_cols), patches=patches
        )
        return get_upserted_rows(
            read_patch(self.workspace.spark, self._resolve(rel_path), df.schema)
        )

    def upsert_bucketed(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert into a table bucketed by its first key column, for use with ``read_buckets``."""
        deleted = None if deleted is None else with_bucket(deleted, key_cols[0])
        return self.upsert(
            name, with_bucket(df, key_cols[0]), [BUCKET, *key_cols], deleted
        ).drop(BUCKET)

    def read_buckets(self, name: str, predicate: Column) -> DataFrame:
        """Read the buckets matching a ``bucket_filter`` predicate, pruning the rest of the table and its patches."""
        base_df, patches = self._base_and_patches(self.tables[name])
        pruned_patches = [patch.filter(predicate) for patch in patches]
        return apply_patches(
            base_df.filter(predicate), pruned_patches, self.tables[name].key
        ).drop(BUCKET)

    def _base_and_patches(
        self, table: StoredTable
    ) -> tuple[DataFrame, list[DataFrame]]:
        spark = self.workspace.spark
        schema = StructType.fromJson(table.schema)
        patches = [
            read_patch(spark, self._resolve(patch), schema) for patch in table.patches
        ]
        return (
            spark.read.schema(schema).parquet(*map(self._resolve, table.folders)),
            patches,
        )

    def _compact(self, name: str) -> None:
        table = self.tables[name]
        base_df, patches = self._base_and_patches(table)
        if sum(map(source_bytes, patches)) >= source_bytes(base_df) * _MAX_PATCH_RATIO:
            self.write(name, self.read(name))
        else:
            rel_path, _ = self._save(
                name, merge_patches(patches, table.key), suffix=".patches"
            )
            self.tables[name] = replace(table, patches=[rel_path])

    def _resolve(self, rel_path: str) -> str:
        return filesystem.join(self.workspace.root, self.job, rel_path)

    def _save(
        self, name: str, df: DataFrame, csv: bool = False, suffix: str = ""
    ) -> tuple[str, int]:
        rel_path = filesystem.join(self.id, name + suffix)
        observation = Observation()
        df = rebalance_by_bucket(df) if BUCKET in df.columns else df
        observed_df = df.observe(observation, count(lit(1)).alias("rows"))
        if csv:
            write_csv(observed_df, self._resolve(rel_path))
        else:
            observed_df.write.parquet(self._resolve(rel_path))
        row_count = observation.get["rows"]
        log.info(
            "%s: wrote %s (%d rows, %d columns)",
            self.job,
            name,
            row_count,
            len(df.columns),
        )
        if self.workspace.after_write:
            self.workspace.after_write(self.job, name)
        return rel_path, row_count


@dataclass(frozen=True)
class Workspace:
    """A directory of published outputs, created on first use.

    The ``after_write`` hook is called with the job and table name after each write; raising from it aborts the job.
    """

    spark: SparkSession
    root: str
    after_write: Callable[[str, str], None] | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Return the workspace at ``root``, or by default a temporary one scoped to the application's lifetime."""
        return cls(spark, root or new_scratch_path(spark))

    def find(self, *jobs: str) -> Release | None:
        """Return the latest committed release, if any, of one job or of several that publish the same table."""
        versions = {job: self._last_number(job) for job in jobs}
        releases = [
            self._load(job, version) for job, version in versions.items() if version
        ]
        return max(releases, key=lambda release: release.published_at, default=None)

    def latest(self, *jobs: str) -> Release:
        """Like ``find``, but raise ``MissingOutputError`` if there is no release."""
        release = self.find(*jobs)
        if release is None:
            raise MissingOutputError(
                f"job '{jobs[0]}' has published nothing in {self.root}; run it first"
            )
        return release

    @contextmanager
    def publish(self, job: str, **notes: Any) -> Iterator[Release]:
        """Start an empty release and commit it if the ``with`` block exits without an error."""
        release = self._start(job, self._last_number(job) + 1, notes=notes)
        yield release
        self._finish(release, self._last_number(job) + 1)

    @contextmanager
    def amend(self, job: str) -> Iterator[Release]:
        """Like ``publish``, but start from the tables and notes of the current release."""
        version = self._last_number(job)
        base_release = self._load(job, version) if version else Release(self, job, "")
        release = self._start(
            job, version + 1, tables=base_release.tables, notes=base_release.notes
        )
        yield release
        self._finish(release, version + 1)

    def publish_table(self, name: str, df: DataFrame, csv: bool = False) -> DataFrame:
        """Publish a single table under a job of the same name and read it back."""
        with self.publish(name) as release:
            return release.write(name, df, csv)

    def expired_folders(self, job: str, keep: int = 1) -> list[str]:
        """List a job's older directories not referenced by its last ``keep`` releases, for the caller to delete."""
        last_version = self._last_number(job)
        retained = [
            self._load(job, version)
            for version in range(last_version, max(last_version - keep, 0), -1)
        ]
        tables = [table for release in retained for table in release.tables.values()]
        referenced_ids = {
            path.partition("/")[0]
            for table in tables
            for path in (*table.folders, *table.patches)
        }
        oldest_id = min((release.id for release in retained), default="")
        names = filesystem.list_names(self.spark, filesystem.join(self.root, job))
        return [
            filesystem.join(self.root, job, name)
            for name in names
            if "0" < name < oldest_id and name not in referenced_ids
        ]

    def _manifest(self, job: str, version: int) -> str:
        return filesystem.join(self.root, job, MANIFEST_DIR, f"{version:09d}.json")

    def _last_number(self, job: str) -> int:
        """Find the latest version. Versions are contiguous from 1, so a binary search avoids a directory listing."""

        def is_unused(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest(job, version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _load(self, job: str, version: int) -> Release:
        manifest = json.loads(
            filesystem.read_text(self.spark, self._manifest(job, version))
        )
        tables = {
            name: StoredTable(**entry) for name, entry in manifest.pop("tables").items()
        }
        return Release(self, job, tables=tables, **manifest)

    def _start(self, job: str, version: int, **release_fields: dict) -> Release:
        return Release(
            self, job, f"{version:09d}-{uuid.uuid4().hex[:8]}", **release_fields
        )

    def _finish(self, release: Release, version: int) -> None:
        path = self._manifest(release.job, version)
        if filesystem.exists(self.spark, path):
            raise ConcurrentUpdateError(
                f"another run of '{release.job}' published first; run this one again"
            )
        release.published_at = time.time()
        tables = {name: asdict(table) for name, table in release.tables.items()}
        manifest = {
            "id": release.id,
            "published_at": release.published_at,
            "tables": tables,
            "notes": release.notes,
        }
        filesystem.create_text(self.spark, path, json.dumps(manifest, default=str))
