"""Tests for reading wall dumps from files. All posts are synthetic."""

import datetime
import json
from pathlib import Path

import pytest

from tallymill.plans.walls import dumps
from tallymill.plans.walls.duckdb_sql import POSTS
from tallymill.sources.tables import read_table
from tests.awkward_tables import GROUP, post
from tests.support import assert_matches_sql, assert_same_rows

FILES = {
    "a-1/wall_1.json": {
        "count": 1,
        "groups": [GROUP] * 2,
        "items": [post(1, "x"), post(2, "x")],
    },
    "a-1/walls/wall_2.json": {"count": 2, "items": [post(text="no group")]},
    "b-1/wall_3.json": {"count": 3, "groups": [GROUP], "items": [{}]},
    "b-1/closed.json": {},
}


@pytest.fixture
def root(tmp_path):
    for key, dump in FILES.items():
        path = tmp_path / "dumps" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(dump))
    return str(tmp_path / "dumps")


@pytest.fixture
def read(spark, root, tmp_path):
    return lambda globs=(): dumps.read_dumps(
        spark, f"{root}/", str(tmp_path / "cut"), globs
    )


@pytest.mark.parametrize(
    ("masks", "counts"),
    [
        ("*/wall_*.json", [1, 3]),
        ("a-1/wall*", [1]),
        (["a-*/wall_*.json", "*/walls/*.json"], [1, 2]),
        (["*/wall_*.json", "a-1/wall_1.json"], [1, 3]),
        ("c-*/*.json", []),
    ],
)
def test_globs_match_full_key_and_read_each_file_once(read, masks, counts):
    assert_same_rows(read(masks).select("count"), [(n,) for n in counts])


def test_glob_does_not_recurse_into_matching_directories(spark, root, read, tmp_path):
    # This synthetic file is deliberately corrupt and would be quarantined if it were opened.
    Path(root, "a-1/walls/broken.json.gz").write_bytes(b"not gzip")
    assert_same_rows(read("a-1/wall*").select("count"), [(1,)])
    assert spark.read.parquet(str(tmp_path / "cut")).isEmpty()


def test_posts_are_counted_once_per_group_entry(read):
    counts = dumps.count_posts_per_group(read())
    assert_same_rows(counts, [(GROUP["name"], GROUP["type"], 2 * 2 + 1)])


def test_schema_inference_distinguishes_numeric_strings_from_numbers(spark, root):
    field_types = dict(dumps.discover_fields(spark, root).collect())
    assert field_types["groups[].screen_name"] == "string"
    assert field_types["items[].likes.count"] == "bigint"
    assert "items[].views.count" not in field_types


def test_write_posts_handles_missing_fields(read, tmp_path):
    posts = dumps.write_posts(read(), str(tmp_path / "posts"))
    assert_same_rows(
        posts, [(datetime.datetime(2022, 11, 9, 13, 20), "x", 2, 1, 1), (None,) * 5]
    )


def test_posts_from_json_match_reference_sql(spark, data_dir, tmp_path):
    json_dir = str(tmp_path / "json")
    read_table(spark, data_dir, "wall_dumps").drop("object_key").write.json(json_dir)
    dumps_df = dumps.read_dump_lines(spark, json_dir, str(tmp_path / "cut"))
    posts = dumps.write_posts(dumps_df, str(tmp_path / "posts"))
    assert_matches_sql(posts, data_dir, POSTS)


def test_ingest_reports_status_of_every_file(spark, root, tmp_path):
    valid = json.dumps(FILES["a-1/wall_1.json"], indent=2).encode()
    # These payloads are deliberately malformed for the test.
    malformed = [
        valid[:-1],
        valid * 2,
        valid + b"," + valid,
        valid + b"]",
        b"[%b]" % valid,
    ]
    malformed += [b"", b"null", b"7", b"{'count': 1}", b'{"name": "\xe9"}']
    bad_files = {f"_hidden/{i}.json": body for i, body in enumerate(malformed)}
    Path(root, "_hidden").mkdir()
    for key, body in (
        bad_files | {"_hidden/.indented": valid, "none": b'{"items": []}\n'}
    ).items():
        Path(root, key).write_bytes(body)
    expected = [
        ("a-1/wall_1.json", "complete", 2),
        ("a-1/walls/wall_2.json", "no_groups", 1),
        ("b-1/wall_3.json", "complete", 1),
        ("b-1/closed.json", "closed", None),
        ("_hidden/.indented", "complete", 2),
        ("none", "empty", 0),
    ]
    status_df = dumps.ingest_dumps(spark, root, str(tmp_path / "out"))
    assert_same_rows(
        status_df, expected + [(key, "unreadable", None) for key in bad_files]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/unreadable")), list(bad_files.items())
    )
    assert spark.read.parquet(str(tmp_path / "out/dumps")).count() == len(expected)
