"""List, read and copy objects in a bucket or directory tree, entirely on executors.

Spark's built-in file sources collect the full listing on the driver and skip empty files and names
that start with ``_`` or ``.``, so they are unsuitable for jobs that must process every object.

A location is either a URI supported by ``pyarrow.fs``, such as ``s3://bucket/prefix``, or a plain
path, which is resolved against Spark's default file system.
"""

import contextlib
import hashlib
import os
import re
import shutil
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.python_rows import ROWS_PER_BATCH, map_partitions
from tallymill.operators.spreading import task_count
from tallymill.sources.folders import resolve_path
from tallymill.sources.records import from_records
from tallymill.sources.scratch import materialize

# Prefix of the top-level staging directories for in-progress copies. Listings exclude them.
_STAGING_PREFIX = ".unfinished-copies-"
_STAGING_FOLDER_PATTERN = re.compile(re.escape(_STAGING_PREFIX) + "[0-9a-f]{32}")
# Maximum directories a task lists per input directory; the rest are deferred to the next round.
_FOLDERS_PER_VISIT = 16
_CHUNK_BYTES = 1 << 20


def open_location(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``location`` to a file system usable on executors and a path within it."""
    if not urlsplit(location).scheme:
        # On a cluster, a plain path refers to the shared file system, not executor-local disk.
        file_system, path = resolve_path(spark, location)
        location = file_system.makeQualified(path).toUri().toASCIIString()
    return fs.FileSystem.from_uri(re.sub("^s3a://", "s3://", location))


class ObjectStore:
    """Executor-side client for a storage location. Keys are paths relative to that location."""

    def __init__(self, spark: SparkSession, location: str):
        self._files, root = open_location(spark, location)
        self._root = root.rstrip("/") + "/"

    def exists(self) -> bool:
        """Return whether the location exists as a bucket or directory."""
        return (
            self._files.get_file_info(self._root.rstrip("/")).type
            == fs.FileType.Directory
        )

    def entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """Yield the key and size of each direct child of ``folder``; folder keys end in ``/``."""
        path = self._root + folder
        is_local = isinstance(self._files, fs.LocalFileSystem)
        for name, size in (
            _scan_folder(path) if is_local else _list_folder(self._files, path)
        ):
            if size is not None:
                yield folder + name, size
            elif not _STAGING_FOLDER_PATTERN.fullmatch(folder + name):
                yield f"{folder}{name}/", None

    def open(self, key: str):
        """Open ``key`` as a raw byte stream, with no decompression regardless of its extension."""
        return self._files.open_input_stream(self._root + key, compression=None)

    @contextlib.contextmanager
    def receiving(self) -> Iterator[Callable[["ObjectStore", str], None]]:
        """Yield a function that copies an object from another store to this one.

        Each copy is written to a staging path and renamed when complete, so an interruption never
        leaves a partial object at its key. An object that already exists by then is left unchanged.
        """
        staging_dir = f"{self._root}{_STAGING_PREFIX}{uuid.uuid4().hex}"

        def copy_object(source: "ObjectStore", key: str) -> None:
            temp_path = f"{staging_dir}/object"
            target_path = self._root + key
            self._files.create_dir(staging_dir)
            with source.open(key) as src, self._files.open_output_stream(
                temp_path
            ) as dst:
                shutil.copyfileobj(src, dst, _CHUNK_BYTES)
            if self._files.get_file_info(target_path).type != fs.FileType.File:
                self._files.create_dir(target_path.rpartition("/")[0])
                self._files.move(temp_path, target_path)

        try:
            yield copy_object
        finally:
            with contextlib.suppress(OSError):
                self._files.delete_dir(staging_dir)


def list_objects(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """List the ``object_key`` and ``size_bytes`` of every object whose key starts with ``prefix``.

    The tree is traversed in rounds. Each round repartitions the pending directories across tasks
    and materializes their listings, so one large subtree does not cause task skew.
    """
    store = ObjectStore(spark, location)

    def list_subtree(root: str) -> Iterator[tuple[str, int | None]]:
        pending = deque([root])
        for _ in range(_FOLDERS_PER_VISIT):
            if not pending:
                break
            for key, size in store.entries(pending.popleft()):
                if size is None and (key.startswith(prefix) or prefix.startswith(key)):
                    pending.append(key)
                elif key.startswith(prefix):
                    yield key, size
        yield from ((folder, None) for folder in pending)

    schema = "object_key string, size_bytes bigint"
    is_folder = F.col("size_bytes").isNull()
    objects_df = from_records(spark, [], schema)
    folders_df = from_records(spark, [("",)], "object_key string")
    while not folders_df.isEmpty():
        entries_df = materialize(_map_keys(folders_df, list_subtree, schema), "listing")
        objects_df = objects_df.union(entries_df.filter(~is_folder))
        folders_df = entries_df.filter(is_folder)
    return objects_df


def read_objects(keys_df: DataFrame, location: str) -> DataFrame:
    """Return ``object_key`` and the full ``body`` for each key; ``body`` is null if unreadable."""
    store = ObjectStore(keys_df.sparkSession, location)

    def read_object(key: str) -> list[tuple[str, bytes | None]]:
        try:
            with store.open(key) as body:
                return [(key, body.read())]
        except OSError:
            return [(key, None)]

    return _map_keys(
        keys_df, read_object, "object_key string, body binary", rows_per_batch=16
    )


def required_body() -> Column:
    """Return the ``body`` column from :func:`read_objects`, failing on unreadable objects."""
    return F.coalesce(
        "body", F.raise_error(F.concat(F.lit("Cannot read "), "object_key"))
    )


def fingerprint_objects(keys_df: DataFrame, location: str) -> DataFrame:
    """Compute ``size_bytes`` and ``sha256`` per ``object_key``; both are null if unreadable."""
    store = ObjectStore(keys_df.sparkSession, location)

    def hash_object(key: str) -> list[tuple[str, int | None, str | None]]:
        digest, size = hashlib.sha256(), 0
        try:
            with store.open(key) as body:
                while chunk := body.read(_CHUNK_BYTES):
                    digest.update(chunk)
                    size += len(chunk)
        except OSError:
            return [(key, None, None)]
        return [(key, size, digest.hexdigest())]

    schema = "object_key string, size_bytes bigint, sha256 string"
    return _map_keys(keys_df, hash_object, schema)


def copy_objects(keys_df: DataFrame, source: str, target: str) -> DataFrame:
    """Eagerly copy each object and return ``object_key`` and ``error`` (null on success).

    A storage error fails only the affected object. Retried tasks keep their earlier copies.
    """
    source_store, target_store = (
        ObjectStore(keys_df.sparkSession, loc) for loc in (source, target)
    )

    def copy_partition(rows: Iterator[tuple[str]]) -> Iterator[tuple[str, str | None]]:
        with target_store.receiving() as copy_object:
            for (key,) in rows:
                try:
                    copy_object(source_store, key)
                except OSError as error:
                    yield key, str(error)
                else:
                    yield key, None

    results_df = map_partitions(
        _repartition_keys(keys_df), copy_partition, "object_key string, error string"
    )
    return materialize(results_df, "copies")


def _scan_folder(path: str) -> Iterator[tuple[str, int | None]]:
    """Lazily yield the entries of a local or mounted directory, using constant memory."""
    if not os.path.isdir(path):
        return
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.is_dir():
                yield entry.name, None
            elif entry.is_file():
                yield entry.name, entry.stat().st_size


def _list_folder(
    file_system: fs.FileSystem, path: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the entries of a remote directory. ``pyarrow.fs`` always loads the full listing."""
    for entry in file_system.get_file_info(
        fs.FileSelector(path.rstrip("/"), allow_not_found=True)
    ):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield entry.base_name, entry.size if entry.is_file else None


def _repartition_keys(keys_df: DataFrame) -> DataFrame:
    """Repartition keys across all cores, since each key is tiny but expensive to process."""
    num_partitions = max(
        keys_df.sparkSession.sparkContext.defaultParallelism, task_count(keys_df)
    )
    return keys_df.select("object_key").repartition(num_partitions, "object_key")


def _map_keys(
    keys_df: DataFrame,
    map_fn: Callable[[str], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    def process_partition(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (key,) in rows:
            yield from map_fn(key)

    return map_partitions(
        _repartition_keys(keys_df), process_partition, schema, rows_per_batch
    )
