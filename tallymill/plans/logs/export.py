"""Ingest the collector's partitioned JSON logs, or export them as CSV for downstream loads.

A line that is not a single JSON object produces no record. It is counted and quarantined with its
source file name.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.strict_json import parse_json_object
from tallymill.session import default_setting
from tallymill.sources.csv_files import CsvLayout
from tallymill.sources.folders import (
    combine_globs,
    relative_key,
    read_or_empty,
    require_folder,
)
from tallymill.sources.scratch import materialize, write_table
from tallymill.sources.tables import HUB_LOGS_SCHEMA

logger = logging.getLogger(__name__)

RAW_LOG_CSV = CsvLayout(separator=";")
POD_KEYS = ("container_image", "host", "pod_name")
PARTITION_LEVELS = ("year", "month", "day", "hour")
COLLECTOR_RECORD_SCHEMA = f"""
    date string, kubernetes struct<{", ".join(f"{key}: string" for key in POD_KEYS)}>,
    log string, stream string, time string
"""
# Each pod writes a small file per hour. Spark adds a 4 MB open cost per file when packing tasks, so
# by default task and output file counts would scale with directory count instead of data size.
_FILE_OPEN_COST = "128k"


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read exported raw logs, which may contain multiline values."""
    return RAW_LOG_CSV.read(spark, path, HUB_LOGS_SCHEMA)


def export_raw_logs(
    spark: SparkSession,
    root: str,
    partition_glob: str,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Export records matching a ``year/month/day/hour`` glob as CSV, overwriting ``output_path``.

    ``2023/01/*/*`` and ``2023/01`` are equivalent. Directories may be named ``01`` or ``month=01``,
    and non-matching ones are never listed. ``root`` may itself be a glob matching several roots.
    """
    lines = _read_lines(spark, root, PARTITION_LEVELS, partition_glob, quarantine_path)
    records = lines.filter(F.isnull("line")).select("record.*")
    RAW_LOG_CSV.write(
        records.withColumn("kubernetes", _format_pod_metadata(F.col("kubernetes"))),
        output_path,
    )
    return read_raw_logs(spark, output_path)


def ingest_pod_logs(
    spark: SparkSession, root: str, partition_glob: str, output_path: str
) -> DataFrame:
    """Ingest logs matching a ``pod/year/month/day/hour`` glob from per-pod directories.

    Overwrites ``<output_path>/records`` and ``<output_path>/damaged``. Returns counts per pod and
    day of ``records``, ``damaged_lines``, and ``hours`` with at least one record.
    """
    levels = ("pod", *PARTITION_LEVELS)
    lines = _read_lines(spark, root, levels, partition_glob, f"{output_path}/damaged")
    # Use a separate column so each path is decoded and split once, however often it is referenced.
    path_columns = {"folders": F.split(relative_key(spark, root, F.col("file")), "/")}
    pod, year, month, day, hour = (
        _parse_partition_value(F.get("folders", depth), level)
        for depth, level in enumerate(levels)
    )
    is_valid = F.isnull("line")
    records = lines.filter(is_valid).withColumns(path_columns)
    write_table(records.select(pod.alias("pod"), "record.*"), f"{output_path}/records")
    file_stats = lines.groupBy("file").agg(
        F.count_if(is_valid).alias("records"), F.count("line").alias("damaged_lines")
    )
    # Materialize so downstream filters and joins are not pushed down to individual lines.
    file_stats = materialize(file_stats, "files").withColumns(path_columns)
    date = F.concat_ws("-", year, month, day).try_cast("date")
    return file_stats.groupBy(pod.alias("pod"), date.alias("day")).agg(
        F.sum("records").alias("records"),
        F.sum("damaged_lines").alias("damaged_lines"),
        F.count_distinct(F.when(F.col("records") > 0, hour)).cast("int").alias("hours"),
    )


def _read_lines(
    spark: SparkSession,
    root: str,
    levels: Sequence[str],
    partition_glob: str,
    quarantine_path: str,
) -> DataFrame:
    """Return each line's ``file`` and parsed ``record``, or the raw ``line`` if malformed."""
    require_folder(spark, root)
    segments = partition_glob.strip("/").split("/")
    if len(segments) > len(levels):
        raise ValueError(
            f"Expected a mask of the form {'/'.join(levels)}, got {partition_glob!r}"
        )
    while len(segments) > 1 and segments[-1] == "*":
        segments.pop()
    # A segment with a leading wildcard already matches both plain and Hive-style directory names.
    path_glob = "/".join(
        (
            segment
            if segment.startswith("*")
            else combine_globs([segment, f"{level}={segment}"])
        )
        for level, segment in zip(levels, segments)
    )

    def read_text_files() -> DataFrame:
        text = spark.read.text(f"{root}/{path_glob}", recursiveFileLookup=True)
        return text.select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
        )

    lines = read_or_empty(spark, read_text_files, "file string, line string")
    parsed = lines.withColumn(
        "record", parse_json_object(F.col("line"), COLLECTOR_RECORD_SCHEMA)
    )
    with default_setting(spark, "spark.sql.files.openCostInBytes", _FILE_OPEN_COST):
        result = materialize(
            parsed.withColumn("line", F.when(F.isnull("record"), F.col("line")))
        )
    if malformed_count := write_table(
        result.dropna(subset="line").drop("record"), quarantine_path
    ).count():
        logger.warning(
            "Set %d damaged lines aside in %s", malformed_count, quarantine_path
        )
    return result


def _parse_partition_value(dir_name: Column, level: str) -> Column:
    """Parse the partition value from a directory name, URL-decoding the ``level=value`` form."""
    encoded = F.replace(
        F.substr(dir_name, F.lit(len(level) + 2)), F.lit("+"), F.lit("%2B")
    )
    return F.when(
        dir_name.startswith(f"{level}="), F.try_url_decode(encoded)
    ).otherwise(dir_name)


def _format_pod_metadata(pod: Column) -> Column:
    """Format pod metadata as the string ``Row(container_image='a', host=None, pod_name='c')``."""
    quote = F.lit("'")
    values = (
        F.coalesce(F.concat(quote, pod[key], quote), F.lit("None")) for key in POD_KEYS
    )
    return F.format_string(
        f"Row({', '.join(f'{key}=%s' for key in POD_KEYS)})", *values
    )
