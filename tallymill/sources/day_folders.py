"""A Parquet table partitioned by UTC day and designed for frequent small appends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import utc_day
from tallymill.sources.folders import (
    SUCCESS_MARKER,
    combine_globs,
    append_output,
    matching_paths,
    replace_output,
    resolve_path,
)
from tallymill.sources.records import from_records

_ALL_DAYS = ("*",)
_FILE_BYTES = 128 << 20
_UNDATED_FOLDERS = 1024


@dataclass(frozen=True)
class DayPartitionedTable:
    """A single-writer table partitioned by the day of ``timestamp``, or ``unknown`` if null.

    A partition is compacted into a new directory, ``day=<day>.<n>``, once its file count reaches
    ``spare_files`` plus twice the number expected for its size. The new version becomes active only
    after Spark writes its success marker, so compaction is safe to interrupt. Old versions are not
    deleted: use :meth:`read`, which skips them.

    ``undated_by`` names a column whose set of values changes over time. If set, rows with a null
    timestamp are hash-partitioned on it into ``unknown-<n>``, so no single partition accumulates
    their entire history.
    """

    spark: SparkSession
    path: str
    schema: str
    spare_files: int = 64
    undated_by: str | None = None

    def day(self) -> Column:
        """Return the expression for a row's ``day`` partition value."""
        undated_partition = F.lit("unknown")
        if self.undated_by:
            undated_partition = F.concat_ws(
                "-",
                undated_partition,
                F.pmod(F.hash(self.undated_by), _UNDATED_FOLDERS),
            )
        return F.coalesce(utc_day(F.col("timestamp")).cast("string"), undated_partition)

    def read(self, days: Sequence[str] = _ALL_DAYS) -> DataFrame:
        """Read the partitions for ``days`` (globs allowed) without listing other days' files."""
        paths = [self._folder(name) for name in self._current(days).values()]
        if not paths:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, days: Sequence[str]) -> None:
        """Compact partitions as needed, then append ``df``. All rows must belong to ``days``."""
        file_system, root = resolve_path(self.spark, self.path)
        active_partitions = self._current(days)
        for day, name in active_partitions.items():
            summary = file_system.getContentSummary(root.suffix(f"/day={name}"))
            num_full_files = summary.getLength() // _FILE_BYTES
            num_markers = int(name != day)
            if (
                summary.getFileCount() - num_markers
                >= self.spare_files + 2 * num_full_files
            ):
                active_partitions[day] = self._merge(name, num_full_files + 1)
        compacted_partitions = {
            day: name for day, name in active_partitions.items() if name != day
        }
        with_day_df = df.withColumn("day", self.day()).replace(
            compacted_partitions, subset="day"
        )
        sorted_df = with_day_df.hint("rebalance", "day").sortWithinPartitions(
            "day", "timestamp"
        )
        append_output(sorted_df, self.path, partition_by="day")

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer use, for a retention policy to delete."""
        active_partitions = self._current(_ALL_DAYS)
        superseded = (
            name
            for name in self._names("*")
            if name < active_partitions.get(_parse_day(name), "")
        )
        return [self._folder(name) for name in superseded]

    def _merge(self, name: str, num_files: int) -> str:
        day, _, version = name.partition(".")
        df = self.read([day])
        next_name = f"{day}.{int(version or 0) + 1:010d}"
        repartitioned_df = df.repartitionByRange(
            num_files, "timestamp", F.xxhash64(*df.columns)
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        replace_output(
            repartitioned_df.sortWithinPartitions("timestamp"),
            self._folder(next_name),
            **options,
        )
        return next_name

    def _current(self, days: Sequence[str]) -> dict[str, str]:
        """Map each requested day that has data to the name of its active partition directory."""
        uncompacted = [
            name
            for name in self._names(combine_globs(days))
            if name == _parse_day(name)
        ]
        compacted = self._names(f"{combine_globs(days)}.*/{SUCCESS_MARKER}")
        return {_parse_day(name): name for name in uncompacted + compacted}

    def _names(self, glob: str) -> list[str]:
        paths = matching_paths(self.spark, self._folder(glob))
        return [path.rpartition("/day=")[2].partition("/")[0] for path in paths]

    def _folder(self, name: str) -> str:
        return f"{self.path}/day={name}"


def _parse_day(name: str) -> str:
    return name.partition(".")[0]
