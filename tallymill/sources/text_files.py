"""Plain-text I/O for lines, whole files and ``key<TAB>value`` records."""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.folders import replace_output
from tallymill.sources.objects import (
    ObjectStore,
    list_objects,
    read_objects,
    required_body,
)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a directory, glob or list of them into a ``text`` column with one row per line."""
    return spark.read.text(path).toDF("text")


def read_whole_files(
    spark: SparkSession, location: str, containing: str = ""
) -> DataFrame:
    """Recursively read files whose key includes ``containing`` as ``object_key`` and ``content``.

    Includes empty and hidden files. Content is unchanged, or null if it is not valid UTF-8.
    """
    if not ObjectStore(spark, location).exists():
        raise FileNotFoundError("The bucket or folder does not exist")
    keys_df = list_objects(spark, location).filter(
        F.col("object_key").contains(containing)
    )
    content = F.try_validate_utf8(required_body()).alias("content")
    return read_objects(keys_df, location).select("object_key", content)


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one row per line, with ``file_name`` (the full path), ``line_no`` and ``line``.

    ``line_no`` starts at 1 in each file and increases monotonically, with gaps at split boundaries.
    The gaps let each split be numbered independently, in one pass and without a shuffle.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
    return lines_df.mapInArrow(
        _number_lines, "file_name string, line_no bigint, line string"
    )


def write_key_values(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``key<TAB>value`` line per row of a two-column DataFrame.

    Each file is sorted by key. Nulls are written as empty strings. Keys may contain tabs, but
    neither column may contain line feeds.
    """
    key, value = (F.coalesce(df[name].cast("string"), F.lit("")) for name in df.columns)
    lines_df = df.sortWithinPartitions(df.columns[0]).select(
        F.concat(key, F.lit("\t"), value)
    )
    replace_output(lines_df, path, "text")


def read_key_values(
    spark: SparkSession, path: str, value_type: str = "bigint"
) -> DataFrame:
    """Read ``key<TAB>value`` lines as ``key`` and ``value``, splitting on the last tab."""
    line = F.col("value")
    value = F.substring_index(line, "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.left(line, F.length(line) - F.length(value) - 1).alias("key"),
        value.try_cast(value_type).alias("value"),
    )


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines_seen: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        files, offsets, lines = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        boundaries = [
            0,
            *(i + 1 for i in pc.indices_nonzero(is_new_split).to_pylist()),
            len(batch),
        ]
        line_nos = np.empty(len(batch), np.int64)
        for start, end in pairwise(boundaries):
            file = files[start].as_py()
            offset = offsets[start].as_py()
            # Earlier splits contain at most offset + 1 lines, so line numbers cannot collide.
            line_nos[start:end] = (
                2 * offset + lines_seen[file, offset] + np.arange(1, end - start + 1)
            )
            lines_seen[file, offset] += end - start
        yield pa.record_batch({"file_name": files, "line_no": line_nos, "line": lines})
