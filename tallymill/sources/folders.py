"""Utilities to list, overwrite and append to directories on any Spark-supported file system."""

import re
import secrets
from collections.abc import Callable, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.records import from_records

SUCCESS_MARKER = "_SUCCESS"
# Entries an interrupted Spark job can leave behind: part files, partitions and staging directories.
_WRITTEN_BY_SPARK = re.compile(
    r"part-\d.*|\w+=.*|_temporary|__magic.*|\.spark-staging.*|\..*\.crc"
)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if a path or glob has no match, so a typo isn't read as empty."""
    file_system, folder = resolve_path(spark, path)
    if not file_system.exists(folder) and not file_system.globStatus(folder):
        raise FileNotFoundError(f"There is no folder {path}")


def write_marker_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small marker file, overwriting any existing content."""
    file_system, file = resolve_path(spark, path)
    stream = file_system.create(file, True)
    stream.writeUTF(text)
    stream.close()


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_marker_file`; return None if missing or incomplete."""
    file_system, file = resolve_path(spark, path)
    if not file_system.exists(file):
        return None
    stream = file_system.open(file)
    try:
        return stream.readUTF()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "EOFException",
            "ChecksumException",
        ):
            return None
        raise
    finally:
        stream.close()


def combine_globs(patterns: Sequence[str]) -> str:
    """Combine ``patterns`` into a single glob that matches any of them."""
    if not patterns:
        raise ValueError("At least one mask is needed")
    return "{" + ",".join(patterns) + "}"


def matching_paths(spark: SparkSession, mask: str) -> list[str]:
    """Return sorted paths matching the glob ``mask``. Use for a few directories, not data files."""
    file_system, pattern = resolve_path(spark, mask)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(pattern) or ()
    )


def relative_key(spark: SparkSession, root: str, uri: Column | None = None) -> Column:
    """Return the path of ``uri`` relative to ``root``. Defaults to the current input file."""
    uri = F.col("_metadata.file_path") if uri is None else uri
    file_system, folder = resolve_path(spark, root)
    prefix = file_system.makeQualified(folder).toString().rstrip("/") + "/"
    # File paths are URIs, so escape plus signs to keep them from being decoded as spaces.
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(prefix) + 1))


def read_or_empty(
    spark: SparkSession, read_fn: Callable[[], DataFrame], schema: StructType | str
) -> DataFrame:
    """Call ``read_fn``, returning an empty DataFrame if its path or glob matches nothing."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return from_records(spark, [], schema)


def replace_output(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: Any,
) -> None:
    """Write ``rows`` to the directory ``path``, overwriting any previous job output.

    Raises ``FileExistsError`` if the existing content of ``path`` was not written by Spark.
    """
    file_system, folder = resolve_path(rows.sparkSession, path)
    if file_system.exists(folder) and not file_system.exists(
        folder.suffix(f"/{SUCCESS_MARKER}")
    ):
        for entry in file_system.listStatus(folder):
            if not _WRITTEN_BY_SPARK.fullmatch(name := entry.getPath().getName()):
                raise FileExistsError(
                    f"{path} is not the output of a job: it holds {name!r}"
                )
    rows.write.save(path, file_format, "overwrite", partition_by, **options)


def append_output(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``rows`` to the Parquet table at ``path``."""
    rows.write.save(
        path, "parquet", "append", partition_by, **isolated_staging_options()
    )


def isolated_staging_options() -> dict[str, str]:
    """Return write options that give an append its own staging directory.

    Appends share one by default, so a later append would also commit files left by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
