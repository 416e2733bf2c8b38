"""Intermediate tables for multi-step jobs, cleaned up as soon as the job ends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.folders import resolve_path
from tallymill.sources.scratch import new_scratch_folder, unique_name, write_table

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared scratch directory.

    A materialized step survives executor loss, so its shuffle files are cleaned up immediately.
    The tables are deleted on exit, so write the job's result elsewhere first.
    """
    scratch_dir = new_scratch_folder(spark, "workspace")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield lambda df: write_table(df, f"{scratch_dir}/{unique_name('step')}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        file_system, path = resolve_path(spark, scratch_dir)
        file_system.delete(path, True)
