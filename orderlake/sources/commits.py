"""Atomic commits for Parquet tables.

Overwriting a Parquet directory deletes it first, so a failed job would leave nothing to read. Versioned
tables instead write each change to a new directory, then publish a numbered commit file that lists
the table's current directories. Readers see either the old version or the new one, never a partial write.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.errors import ConcurrentWriteError, MissingInputError
from orderlake.sources import files
from orderlake.sources.folders import REPLACED_DIR
from orderlake.sources.parquet import InputState

CommitMetadata = Mapping[str, str | int]
Check = Callable[[DataFrame], None]

_COMMITS = "_commits"


@dataclass(frozen=True)
class Commit:
    """A table version. `notes` holds job progress metadata, which is committed atomically with the data."""

    number: int
    schema: StructType
    folders: Mapping[str, str]
    notes: CommitMetadata


class VersionedTable:
    """Base class that resolves a table's current version and commits the next. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._commits = files.join(path, _COMMITS)
        self._data = files.join(path, "_versions")
        self._newest: Commit | None = None

    def current(self) -> Commit | None:
        """Return the latest commit, or None if the table was never written. The commit log is listed only once."""
        if self._newest is None and (
            latest_path := files.last_match(self.spark, self._commits, "*.json")
        ):
            self._newest = self._load(latest_path)
        while self._newest and files.exists(
            self.spark, next_path := self._commit_path(self._newest.number + 1)
        ):
            self._newest = self._load(next_path)
        return self._newest

    def exists(self) -> bool:
        return self.current() is not None

    def version(self) -> int:
        return self._require_current().number

    def note(self, key: str) -> str | int | None:
        commit = self.current()
        return commit.notes.get(key) if commit else None

    def superseded_folders(self, keep: int) -> list[str]:
        """Return directories referenced only by versions before the last `keep`. Uncommitted writes are excluded."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        latest = self.current()
        commits = [
            self._load(self._commit_path(version))
            for version in range(latest.number if latest else 0, 0, -1)
        ]
        retained_paths = {
            folder for commit in commits[:keep] for folder in commit.folders.values()
        }
        older_paths = {
            folder for commit in commits[keep:] for folder in commit.folders.values()
        }
        return [
            folder
            for folder in sorted(older_paths - retained_paths)
            if files.exists(self.spark, folder)
        ]

    def _commit_path(self, version: int) -> str:
        return files.join(self._commits, _commit_name(version))

    def _load(self, path: str) -> Commit:
        payload = json.loads(files.read_text(self.spark, path))
        folders = {
            part: files.join(self._data, folder)
            for part, folder in payload["folders"].items()
        }
        return Commit(
            payload["number"],
            StructType.fromJson(payload["schema"]),
            folders,
            payload["notes"],
        )

    def _require_current(self) -> Commit:
        commit = self.current()
        if commit is None:
            raise MissingInputError({self.path: InputState.MISSING})
        return commit

    def _new_folder(self) -> AbstractContextManager[str]:
        return files.new_folder(self.spark, self._data, "data")

    def _publish(
        self,
        previous: Commit | None,
        schema: StructType,
        folders: Mapping[str, str],
        metadata: CommitMetadata | None,
    ) -> Commit:
        """Commit the version after `previous`, merging `metadata` over the previous commit's metadata."""
        version, previous_metadata = (
            (previous.number + 1, previous.notes) if previous else (1, {})
        )
        commit = Commit(
            version, schema, folders, {**previous_metadata, **(metadata or {})}
        )
        payload = {
            "number": version,
            "schema": schema.jsonValue(),
            "folders": {
                part: folder.removeprefix(f"{self._data}/")
                for part, folder in folders.items()
            },
            "notes": commit.notes,
        }
        if not files.create_atomically(
            self.spark,
            self._commits,
            _commit_name(version),
            json.dumps(payload).encode(),
        ):
            raise ConcurrentWriteError(
                f"another writer published version {version} of {self.path}"
            )
        return commit


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def find_superseded_paths(spark: SparkSession, folder: str, keep: int) -> Iterator[str]:
    """Recursively yield paths no longer used by the tables under `folder`. Landing batches are skipped."""
    names = files.list_subfolders(spark, folder)
    if _COMMITS in names:
        yield from VersionedTable(spark, folder).superseded_folders(keep)
    for table in (
        files.list_subfolders(spark, files.join(folder, REPLACED_DIR))
        if REPLACED_DIR in names
        else []
    ):
        backup_root = files.join(folder, REPLACED_DIR, table)
        yield from (
            files.join(backup_root, name)
            for name in files.list_subfolders(spark, backup_root)
        )
    for name in names:
        if not name.startswith("_") and "=" not in name:
            yield from find_superseded_paths(spark, files.join(folder, name), keep)
