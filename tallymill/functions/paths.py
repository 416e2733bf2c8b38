"""Object key parsing. Crawls are stored under ``<community>-<yyyy-MM-dd-HH-mm-ss-ffffff>/``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.text import empty_to_null

_TIMESTAMP_PATTERN = r"\d{4}(?:-\d\d){5}-\d{6}"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd-HH-mm-ss-ffffff")


def top_folder(key: Column) -> Column:
    """Return the first path segment, or the whole key if it has no slash."""
    return F.substring_index(key, "/", 1)


def file_name(key: Column) -> Column:
    """Return the last path segment, or the whole key if it has no slash."""
    return F.substring_index(key, "/", -1)


def snapshot_folder(key: Column) -> Column:
    """Return the snapshot folder containing ``key``, or null if there is none."""
    return empty_to_null(F.regexp_extract(key, rf"\A([^/]*-{_TIMESTAMP_PATTERN})/", 1))


def snapshot_community(folder: Column) -> Column:
    """Extract the community name, which may contain hyphens, from a snapshot folder name."""
    return F.left(folder, F.length(folder) - _TIMESTAMP_LENGTH - 1)


def snapshot_stamp(key: Column) -> Column:
    """Return the top-level folder's timestamp suffix as a sortable string, or null if absent."""
    return empty_to_null(F.regexp_extract(key, rf"\A[^/]*({_TIMESTAMP_PATTERN})/", 1))
