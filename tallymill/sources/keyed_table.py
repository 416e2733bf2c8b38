"""A Parquet table that supports upserts and tolerates writer failure at any point."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import fits_broadcast
from tallymill.operators.spreading import estimated_bytes, sort_evenly
from tallymill.sources.folders import (
    SUCCESS_MARKER,
    matching_paths,
    read_marker_file,
    replace_output,
    write_marker_file,
)
from tallymill.sources.records import as_struct_type, from_records

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_GENERATION = "generation-"
# Beyond this many directories, listing overhead slows every read, regardless of their size.
_MAX_LIVE_FOLDERS = 1000


class _Commit(NamedTuple):
    """A committed write. Its fields determine its directory path."""

    generation: int
    number: int
    kind: str
    write_id: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.write_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    ``combine`` reduces rows of ``schema`` to one per key and must be associative, like sum or max,
    so an upsert only has to write its own batch. Every ``compact_every`` upserts, if the changes
    are at least as large as the snapshot, both are compacted into a new snapshot sorted by
    ``sort_by``. This keeps compaction cost proportional to the amount of data written.

    Each write goes to a new directory, visible only once Spark writes its success marker. A table
    supports one writer at a time and any number of readers. Each subsequent snapshot starts a
    *generation*, a directory for that snapshot and its changes. Only the current generation is
    listed, regardless of the length of the history.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    sort_by: tuple[str, ...]
    compact_every: int = 16

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._live()

    def read(self) -> DataFrame:
        """Read the current rows. If the changes fit a broadcast, only changed keys are shuffled."""
        commits = self._live()
        if len(commits) < 2:
            return self._read(commits)
        base_df = self._read(commits[:1])
        changes_df = self._read(commits[1:])
        if commits[0].kind != _SNAPSHOT or not fits_broadcast(changes_df):
            return self.combine(self._read(commits))
        # Wrap the join keys in a struct for null-safe equality.
        changed_keys = F.broadcast(
            changes_df.select(F.struct(*self.sort_by).alias("_changed"))
        )
        join_cond = F.struct(*self.sort_by) == F.col("_changed")
        merged_df = self.combine(
            base_df.join(changed_keys, join_cond, "left_semi").unionByName(changes_df)
        )
        return base_df.join(changed_keys, join_cond, "left_anti").unionByName(merged_df)

    def upsert(self, rows: DataFrame, write_id: str) -> None:
        """Merge ``rows`` into the table. A no-op if ``write_id`` has already been committed."""
        commits = self._live()
        is_live = any(commit.write_id == write_id for commit in commits)
        if is_live or read_marker_file(self.spark, self._receipt(write_id)):
            return
        if self._is_worth_compacting(commits):
            self.replace(self.combine(self._read(commits).unionByName(rows)), write_id)
        else:
            self._write(self.combine(rows), _CHANGES, write_id, commits)

    def replace(self, rows: DataFrame, write_id: str) -> None:
        """Overwrite the table with ``rows``, which must have unique keys and may derive from it."""
        commits = self._live()
        for commit in commits:
            write_marker_file(self.spark, self._receipt(commit.write_id), commit.folder)
        snapshot = self._write(
            sort_evenly(rows, *self.sort_by), _SNAPSHOT, write_id, commits
        )
        write_marker_file(
            self.spark, f"{self.path}/_generation", str(snapshot.generation)
        )

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer use, for a retention policy to remove."""
        live_commits = self._live()
        generations = range(live_commits[0].generation + 1 if live_commits else 0)
        commits = (
            commit for generation in generations for commit in self._writes(generation)
        )
        return [
            self._path(commit)
            for commit in commits
            if commit.number < live_commits[0].number
        ]

    def _is_worth_compacting(self, commits: list[_Commit]) -> bool:
        if not commits or len(commits) % self.compact_every:
            return False
        base_size, changes_size = (
            estimated_bytes(self._read(group)) for group in (commits[:1], commits[1:])
        )
        return changes_size >= base_size or len(commits) >= _MAX_LIVE_FOLDERS

    def _live(self) -> list[_Commit]:
        """Return the latest snapshot and later commits, tolerating a stale or missing marker."""
        gen_hint = read_marker_file(self.spark, f"{self.path}/_generation")
        if not gen_hint:
            markers = matching_paths(
                self.spark, f"{self.path}/{_GENERATION}*/*/{SUCCESS_MARKER}"
            )
            gen_hint = (
                markers[-1].split("/")[-3].removeprefix(_GENERATION) if markers else 0
            )
        commits = self._writes(generation := int(gen_hint))
        while next_commits := self._writes(generation := generation + 1):
            commits = next_commits
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _writes(self, generation: int) -> list[_Commit]:
        markers = matching_paths(
            self.spark, f"{self._folder(generation)}/*.*.*/{SUCCESS_MARKER}"
        )
        names = (marker.split("/")[-2].split(".", 2) for marker in markers)
        return [
            _Commit(generation, int(number), kind, write_id)
            for number, kind, write_id in names
        ]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, commits))

    def _write(
        self, rows: DataFrame, kind: str, write_id: str, commits: list[_Commit]
    ) -> _Commit:
        version = (
            (commits[-1].generation + (kind == _SNAPSHOT), commits[-1].number + 1)
            if commits
            else (0, 0)
        )
        commit = _Commit(*version, kind, write_id)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        replace_output(
            rows.to(as_struct_type(self.schema)), self._path(commit), **options
        )
        return commit

    def _folder(self, generation: int) -> str:
        return (
            f"{self.path}/{_GENERATION}{generation:010d}" if generation else self.path
        )

    def _path(self, commit: _Commit) -> str:
        return f"{self._folder(commit.generation)}/{commit.folder}"

    def _receipt(self, write_id: str) -> str:
        """Return the path of the marker that records a commit after a snapshot supersedes it."""
        return f"{self.path}/_receipts/_{write_id}"
