import datetime
import gzip
import random
import shutil

import pytest
from pyspark.sql import functions as F

from tallymill.sources import text_files
from tallymill.sources.csv_files import CsvLayout
from tallymill.sources.folders import append_output, replace_output
from tallymill.sources.json_files import read_json_arrays
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "layout", [CsvLayout(";"), CsvLayout(header=False), CsvLayout(keep_empty_text=True)]
)
def test_csv_round_trips_arbitrary_text(spark, frame, tmp_path, layout):
    rng = random.Random(2)

    def random_value():
        text = "".join(rng.choices("a я😀;,\"'\\\n\r\t\0#", k=rng.randint(0, 6)))
        return None if rng.random() < 0.2 else text

    rows = [(random_value(), random_value(), random_value()) for _ in range(5000)]
    schema = "a string, b string, c string"
    layout.write(frame(rows, schema), str(tmp_path))
    if not layout.keep_empty_text:
        rows = [tuple(text or None for text in row) for row in rows]
    assert_same_rows(layout.read(spark, str(tmp_path), schema), rows)


def test_writes_single_csv_file_with_truncated_utc_timestamps(spark, tmp_path):
    layout = CsvLayout(header=False, timestamp_format="yyyy-MM-dd HH:mm:ss.SS")
    df = spark.range(0, 2, numPartitions=2).select(F.timestamp_millis(F.lit(999)))
    layout.write(df, str(tmp_path), files=1)
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text() == "1970-01-01 00:00:00.99\n" * 2
    expected_timestamp = datetime.datetime(1970, 1, 1, microsecond=990_000)
    assert_same_rows(
        layout.read(spark, str(tmp_path), "at timestamp"), [(expected_timestamp,)] * 2
    )


@pytest.mark.parametrize("rows_per_batch", ["1", "70"])
def test_line_numbers_increase_from_1_across_splits(
    spark, tmp_path, setting, rows_per_batch
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.files.openCostInBytes", "1")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(1, 1500)]
    (tmp_path / "long.txt").write_text("\r\n".join(lines))
    (tmp_path / "short.txt").write_text("a\nb\n")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"only\n"))
    rows = sorted(collect_rows(text_files.read_numbered_lines(spark, str(tmp_path))))
    assert [line for _, _, line in rows] == [*lines, "only", "a", "b"]
    assert [line for _, number, line in rows if number == 1] == ["line 1", "only", "a"]
    assert len({row[:2] for row in rows}) == len(rows)


def test_whole_files_are_read_as_utf8(spark, tmp_path):
    texts = {"a.txt": "\ufeffодин\r\n\\n два\n", "_deep/.empty.txt": ""}
    (tmp_path / "_deep").mkdir()
    for key, text in (texts | {"a.TXT": "other case"}).items():
        (tmp_path / key).write_bytes(text.encode())
    (tmp_path / "latin1.txt").write_bytes(b"\xe9")
    files_df = text_files.read_whole_files(spark, str(tmp_path), containing=".txt")
    assert_same_rows(files_df, [*texts.items(), ("latin1.txt", None)])


def test_keys_with_tabs_and_carriage_returns_round_trip(spark, frame, tmp_path):
    pairs = [("a\tb", 1), ("c\r", 2), ("", 3), ('"', None)]
    text_files.write_key_values(frame(pairs, "key string, n bigint"), str(tmp_path))
    assert_same_rows(text_files.read_key_values(spark, str(tmp_path)), pairs)


def test_malformed_json_array_raises_on_read(spark, tmp_path):
    # Synthetic test data, deliberately truncated.
    (tmp_path / "cut.json").write_text('[{"id": 1}, {"id"')
    with pytest.raises(Exception, match="cut.json"):
        read_json_arrays(spark, str(tmp_path), "id bigint").collect()


def test_replace_overwrites_complete_and_partial_output(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000-unfinished.parquet").write_bytes(b"")
    for row_count in (3, 2):
        replace_output(spark.range(row_count), str(tmp_path))
        assert spark.read.parquet(str(tmp_path)).count() == row_count


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_replace_refuses_to_overwrite_non_spark_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_output(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    append_output(spark.range(0, 1, numPartitions=1), str(tmp_path))
    orphaned_task_dir = tmp_path / "_temporary" / "0" / "task_1_0001_m_000000"
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("*.parquet")),
        orphaned_task_dir / "part-00000-orphan.parquet",
    )
    append_output(spark.range(1, 2), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0,), (1,)])
