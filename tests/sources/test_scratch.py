from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.sources.catalog import Database
from tallymill.sources.scratch import (
    CHECKPOINT_DIR,
    checkpoint,
    materialize,
    get_shared_folder,
    temporary_scratch,
)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_DIR) in path for path in files)


def test_temporary_scratch_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with temporary_scratch():
        assert materialize(existing_df).count() == 3
        assert len(set(Path(get_shared_folder(spark)).iterdir()) - paths_before) == 1
        database = Database.in_scratch(spark, "test")
        database.rebuild("numbers", "id bigint", existing_df)
    assert not spark.catalog.databaseExists(database.name)
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert existing_df.count() == 3


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_scratch_cleans_up_checkpoints(spark):
    def list_checkpoints():
        return set(Path(get_shared_folder(spark)).glob("*/rdd-*"))

    checkpoints_before = list_checkpoints()
    with temporary_scratch():
        assert checkpoint(spark.range(3)).count() == 3
        assert list_checkpoints() > checkpoints_before
    assert list_checkpoints() == checkpoints_before
