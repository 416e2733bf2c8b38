import shutil
from datetime import UTC, datetime

import pytest

from tallymill.sources.day_folders import DayPartitionedTable
from tests.support import assert_same_rows

SCHEMA = "timestamp timestamp, batch int"
DAY = "2024-03-01"
LATE = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)


@pytest.fixture
def days(spark, tmp_path):
    return DayPartitionedTable(spark, str(tmp_path / "table"), SCHEMA, spare_files=3)


def test_compaction_bounds_active_file_count_across_appends(days, frame):
    assert days.read().isEmpty()
    for batch in range(7):
        days.append(frame([(LATE, batch), (None, batch)], SCHEMA), [DAY, "unknown"])
        assert len(days.read().inputFiles()) <= 2 * days.spare_files
    superseded = days.superseded_folders()
    assert len(superseded) == 4
    assert_same_rows(days.read([DAY]).select("batch"), [(batch,) for batch in range(7)])
    for folder in superseded:
        shutil.rmtree(folder)
    assert_same_rows(days.read().select("batch"), [(batch,) for batch in range(7)] * 2)


def test_uncommitted_compaction_is_ignored_and_retried(days, frame):
    days.append(frame([(LATE, 0)], SCHEMA), [DAY])
    writer = days.read().write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{days.path}/day={DAY}.0000000001")
    assert (days.read().count(), days.superseded_folders()) == (1, [])
    for batch in range(1, 4):
        days.append(frame([(LATE, batch)], SCHEMA), [DAY])
    assert days.superseded_folders() == [f"{days.path}/day={DAY}"]
    assert_same_rows(days.read().select("batch"), [(batch,) for batch in range(4)])
