from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.sources import keyed_table
from tallymill.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, physical_plan

SCHEMA = "key string, n bigint"


@pytest.fixture
def sums(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(
        spark, str(tmp_path / "sums"), SCHEMA, sum_by_key, ("key",), compact_every=3
    )


def test_new_table_is_empty(sums):
    assert sums.read().columns == ["key", "n"]
    assert sums.read().isEmpty()


def test_upsert_is_idempotent_before_and_after_compaction(sums, frame):
    for i in range(1, 6):
        for write_id in (f"w{i}", f"w{i}", "w1"):
            sums.upsert(frame([("a", 1), ("a", 1), (None, 10)], SCHEMA), write_id)
        assert_same_rows(sums.read(), [("a", 2 * i), (None, 10 * i)])
    superseded = sums.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder in path for folder in superseded for path in sums.read().inputFiles()
    )


def test_small_upserts_do_not_rewrite_large_table(spark, sums, frame):
    sums.replace(spark.range(10_000).selectExpr("string(id) AS key", "id AS n"), "load")
    for i in range(4):
        sums.upsert(frame([("7", 1)], SCHEMA), f"w{i}")
    assert sums.superseded_folders() == []
    assert_same_rows(sums.read().filter("key = '7'"), [("7", 11)])


def test_failed_replace_leaves_table_unchanged(sums, frame):
    sums.upsert(frame([("a", 1)], SCHEMA), "first")
    with pytest.raises(Exception, match="stopped"):
        sums.replace(
            sums.read().withColumn("n", F.raise_error("stopped").cast("bigint")),
            "second",
        )
    assert_same_rows(sums.read(), [("a", 1)])


def test_uncommitted_write_is_ignored_and_can_be_retried(sums, frame):
    uncommitted_dir = Path(sums.path, "0000000000.changes.first")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000.parquet").write_bytes(b"half")
    assert sums.read().isEmpty()
    sums.upsert(frame([("a", 1)], SCHEMA), "first")
    assert_same_rows(sums.read(), [("a", 1)])


def test_unchanged_rows_are_not_shuffled_after_small_upsert(spark, sums, frame):
    sums.replace(
        spark.range(1000).selectExpr("string(nullif(id, 0)) AS key", "1L AS n"), "load"
    )
    sums.upsert(frame([("7", 1), (None, 2), ("new", 5)], SCHEMA), "change")
    unchanged_plan, changed_plan = physical_plan(sums.read()).split("HashAggregate", 1)
    assert "LeftAnti" in unchanged_plan and "hashpartitioning" not in unchanged_plan
    assert changed_plan.index("hashpartitioning") < changed_plan.index("LeftSemi")
    assert_same_rows(sums.read().filter("n > 1"), [("7", 2), (None, 3), ("new", 5)])


def test_file_listing_does_not_grow_with_write_history(sums, frame, monkeypatch):
    listing_sizes = []
    original_matching_paths = keyed_table.matching_paths

    def spy_matching_paths(spark, pattern):
        listing_sizes.append(len(paths := original_matching_paths(spark, pattern)))
        return paths

    monkeypatch.setattr(keyed_table, "matching_paths", spy_matching_paths)
    for i in (*range(14), 0, 13):
        sums.upsert(frame([("a", 1)], SCHEMA), f"w{i}")
    assert_same_rows(sums.read(), [("a", 14)])
    assert max(listing_sizes) <= sums.compact_every


@pytest.mark.parametrize("note", [b"", b"\x00\x010"])
def test_read_tolerates_truncated_or_stale_generation_marker(sums, frame, note):
    for i in range(3):
        sums.replace(frame([("a", i)], SCHEMA), f"load{i}")
    Path(sums.path, "_generation").write_bytes(note)
    assert_same_rows(sums.read(), [("a", 2)])
