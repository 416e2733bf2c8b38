"""Scratch space that outlives executors, under the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_local
from tallymill.sources.folders import replace_output, resolve_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_open_scopes: list[ExitStack] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a unique suffix that is valid in paths and SQL identifiers."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    folder = f"{get_shared_folder(spark)}/{unique_name(prefix)}"
    _schedule_removal(spark, folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, remove only the scratch directories and databases created within this context.

    Wrap the whole job in it: DataFrames created inside may read those directories, so do not use
    them after exit. The context covers all threads, so concurrent jobs in a process must share one.
    """
    with ExitStack() as scope:
        _open_scopes.append(scope)
        scope.callback(_open_scopes.remove, scope)
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when :func:`temporary_scratch` exits. A no-op outside that context."""
    if _open_scopes:
        _open_scopes[-1].callback(callback)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    replace_output(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Compute ``df`` once, write it to a scratch table and read it back.

    Unlike a cache, the result survives executor loss unchanged and has accurate size statistics.
    """
    return write_table(df, new_scratch_folder(df.sparkSession, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Like :func:`materialize`, but preserves partitioning and row order."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if folder not in (spark.sparkContext.getCheckpointDir() or ""):
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed_df = df.checkpoint()
    _schedule_removal(
        spark,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )
    return checkpointed_df


def _schedule_removal(spark: SparkSession, scratch_dir: str) -> None:
    def remove() -> None:
        file_system, path = resolve_path(spark, scratch_dir)
        file_system.delete(path, True)

    register_cleanup(remove)
