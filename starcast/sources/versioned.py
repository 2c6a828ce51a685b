"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory and is published by a small commit file that lists the active directories. A
failed job leaves the previous version readable, and an upsert writes only the changed rows. Superseded directories
are retained until ``remove_superseded`` is called, since readers may still use them. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from starcast.sources import files

# Per table path: the latest version published by this run, and the directories superseded by each version.
_published_versions: dict[str, int] = {}
_superseded_folders: dict[str, deque[tuple[int, str]]] = defaultdict(deque)


def plain_join(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Perform a standard equi-join on the given key columns."""
    return left.join(right, on, how)


@dataclass(frozen=True)
class Commit:
    """A table version: a base directory, its delta directories (oldest first) and writer metadata in ``notes``."""

    version: int
    schema: dict
    base: str
    changes: list[str]
    notes: dict


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table at ``path``. New rows replace those with the same ``keys``; without keys they are appended.

    ``join`` is used to match rows by key, and ``options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_changes: int = 16
    join: Callable[[DataFrame, DataFrame, list[str], str], DataFrame] = plain_join
    options: Mapping[str, str | int] = field(default_factory=dict)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed yet."""
        if cached_version := _published_versions.get(self.path):
            exists, has_next = (
                files.exists(self.spark, self._commit_path(cached_version + offset))
                for offset in (0, 1)
            )
            if exists and not has_next:
                return self.commit(cached_version)
        latest_path = files.last_glob_match(self.spark, f"{self.path}/commits/*.json")
        return self._read_commit(latest_path) if latest_path else None

    def next_version(self) -> int:
        """Return the version number that the next write will create."""
        latest = self.latest()
        return latest.version + 1 if latest else 1

    def commit(self, version: int) -> Commit:
        """Load the commit for ``version``, which can be passed to ``read`` for time travel."""
        return self._read_commit(self._commit_path(version))

    def read(
        self, commit: Commit | None = None, key_filter: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, by default the latest. Later writes do not affect the result.

        If given, ``key_filter`` holds a subset of the key columns and only matching rows are returned. The semi-join
        is applied before deltas are merged into the base, so small lookups avoid shuffling the whole table.
        """
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        base = _filter_matching(self._scan(commit, commit.base), key_filter)
        if not commit.changes:
            return base
        changes = _filter_matching(self._merged_changes(commit), key_filter)
        if self.keys:
            base = self.join(base, changes, list(self.keys), "left_anti").select(
                base.columns
            )
        return base.unionByName(changes)

    def replace(self, rows: DataFrame, **notes) -> Commit:
        """Overwrite the table with ``rows``."""
        return self._publish(
            self.latest(), rows.schema.jsonValue(), self._write(rows), [], notes
        )

    def upsert(self, rows: DataFrame, **notes) -> Commit:
        """Insert or update ``rows``, which must be unique by key. Create the table if it does not exist."""
        previous = self.latest()
        if previous is None:
            return self.replace(rows, **notes)
        base, changes = previous.base, previous.changes
        if len(changes) >= self.max_changes:
            base, changes = self._compact(previous)
        delta_dir = self._write(
            rows.to(StructType.fromJson(previous.schema).toNullable())
        )
        return self._publish(
            previous,
            previous.schema,
            base,
            [*changes, delta_dir],
            previous.notes | notes,
        )

    def remove_superseded(self, keep_versions: int = 1) -> None:
        """Delete directories written by this run that the latest ``keep_versions`` versions no longer reference."""
        pending = _superseded_folders[self.path]
        while (
            pending
            and pending[0][0] <= _published_versions[self.path] - keep_versions + 1
        ):
            files.remove_managed_folder(
                self.spark, f"{self.path}/{pending.popleft()[1]}"
            )

    def _compact(self, commit: Commit) -> tuple[str, list[str]]:
        """Compact the deltas into one, or merge them into the base once they exceed a quarter of its size."""
        if 4 * sum(map(self._size, commit.changes)) > self._size(commit.base):
            return self._write(self.read(commit)), []
        return commit.base, [self._write(self._merged_changes(commit))]

    def _merged_changes(self, commit: Commit) -> DataFrame:
        if not self.keys or len(commit.changes) == 1:
            return self._scan(commit, *commit.changes)
        deltas = [
            self._scan(commit, directory).select(
                *self.keys, struct("*").alias("row"), lit(index).alias("place")
            )
            for index, directory in enumerate(commit.changes)
        ]
        latest_rows = (
            reduce(DataFrame.union, deltas)
            .groupBy(*self.keys)
            .agg(max_by("row", "place").alias("row"))
        )
        return latest_rows.select("row.*")

    def _scan(self, commit: Commit, *directories: str) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        dfs = [
            self.spark.read.schema(schema).parquet(f"{self.path}/{directory}")
            for directory in directories
        ]
        return reduce(DataFrame.unionByName, dfs).select(schema.names)

    def _write(self, rows: DataFrame) -> str:
        directory = f"data/{uuid.uuid4().hex}"
        writer = rows.write.options(**self.options).partitionBy(*self.partition_by)
        files.write_managed_folder(self.spark, writer, f"{self.path}/{directory}")
        return directory

    def _publish(
        self,
        previous: Commit | None,
        schema: dict,
        base: str,
        changes: list[str],
        notes: dict,
    ) -> Commit:
        commit = Commit(
            previous.version + 1 if previous else 1, schema, base, changes, notes
        )
        temp_path = f"{self.path}/commits/{uuid.uuid4().hex}.draft"
        files.write_text_atomically(
            self.spark,
            self._commit_path(commit.version),
            json.dumps(asdict(commit)),
            temp_path,
        )
        _published_versions[self.path] = commit.version
        superseded = (
            {previous.base, *previous.changes} - {base, *changes} if previous else ()
        )
        _superseded_folders[self.path].extend(
            (commit.version, directory) for directory in superseded
        )
        return commit

    def _size(self, directory: str) -> int:
        return files.size_in_bytes(self.spark, f"{self.path}/{directory}")

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _read_commit(self, path: str) -> Commit:
        return Commit(**json.loads(files.read_text(self.spark, path)))


def _filter_matching(rows: DataFrame, key_filter: DataFrame | None) -> DataFrame:
    if key_filter is None:
        return rows
    return rows.join(key_filter.distinct(), key_filter.columns, "left_semi").select(
        rows.columns
    )
