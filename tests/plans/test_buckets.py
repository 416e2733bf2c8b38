import hashlib
import io
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.plans.buckets.descriptions import describe_communities
from tallymill.plans.buckets.manifest import build_file_manifest
from tallymill.plans.buckets.members import track_members
from tallymill.plans.buckets.sync import sync_buckets
from tallymill.sources.objects import ObjectStore, list_objects
from tests.awkward_tables import NEW, OLD
from tests.support import assert_same_rows

EDGE_CASE_FILES = {
    "_DONE": b"",
    ".hidden/я 1%20.gz": b"not gzip",
    "a/b/c.bin": bytes(range(256)) * 9000,
}


def bucket(root: Path, files: dict[str, bytes]) -> str:
    for key, body in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
    return str(root)


def content(root: str) -> dict[str, bytes]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def test_wide_and_deep_trees_are_listed_completely(spark, tmp_path):
    files = {f"wide/{n}/{m}/f": b"x" for n in range(40) for m in range(2)}
    files |= {"deep/" * 40 + "f": b""} | EDGE_CASE_FILES
    listing_df = list_objects(spark, bucket(tmp_path, files))
    assert_same_rows(listing_df, [(key, len(body)) for key, body in files.items()])


def test_manifest_filters_by_prefix_and_substring(spark, tmp_path):
    keys = ["ab/c/x", "ab/cd/x", "ab/cx", "ab/c/X", "ab/x", "x"]
    root = bucket(tmp_path, dict.fromkeys(keys, b"1"))
    assert_same_rows(
        build_file_manifest(spark, root, prefix="ab/c", containing="x"),
        [("ab/c/x", "ab", "x", 1), ("ab/cd/x", "ab", "x", 1), ("ab/cx", "ab", "cx", 1)],
    )


def test_sync_copies_missing_objects_and_preserves_existing_ones(spark, tmp_path):
    existing_files = {"both": b"stale", "extra": b"1"}
    source = bucket(tmp_path / "source", EDGE_CASE_FILES | {"both": b"new"})
    target = bucket(tmp_path / "target", existing_files)
    report = sync_buckets(spark, source, target)
    assert (report.in_source, report.in_target, report.to_copy, report.failed) == (
        4,
        2,
        3,
        0,
    )
    assert content(target) == EDGE_CASE_FILES | existing_files
    status_by_key = {"both": "skipped", "extra": "target_only"}
    expected = [
        (
            key,
            status_by_key.get(key, "copied"),
            len(body),
            hashlib.sha256(body).hexdigest(),
        )
        for key, body in content(target).items()
    ]
    assert_same_rows(report.verified(), expected)
    assert sync_buckets(spark, source, target).to_copy == 0


def test_sync_continues_after_failed_copy(spark, tmp_path):
    source = bucket(tmp_path / "source", {"blocked/file": b"1", "fine": b"2"})
    target = bucket(tmp_path / "target", {"blocked": b"a file, not a folder"})
    report = sync_buckets(spark, source, target)
    assert report.failed == 1
    failures_df = report.verified().filter("status = 'failed'")
    assert_same_rows(failures_df, [("blocked/file", "failed", None, None)])
    assert set(content(target)) == {"blocked", "fine"}


def test_sync_creates_missing_target_but_raises_on_missing_source(spark, tmp_path):
    source = bucket(tmp_path / "source", {"a": b"1"})
    sync_buckets(spark, source, str(tmp_path / "new"))
    assert content(str(tmp_path / "new")) == {"a": b"1"}
    with pytest.raises(FileNotFoundError):
        sync_buckets(spark, str(tmp_path / "mistyped"), source)


def test_partial_copy_is_hidden_and_cleaned_up_on_failure(spark, tmp_path):
    target = str(tmp_path)

    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            if chunk := super().read(size):
                return chunk
            assert len(content(target)) == 1
            assert list_objects(spark, target).isEmpty()
            raise OSError("connection lost")

    source = SimpleNamespace(open=lambda _key: FailingStream(b"first half"))
    with pytest.raises(OSError, match="lost"), ObjectStore(
        spark, target
    ).receiving() as copy_object:
        copy_object(source, "key")
    assert list(tmp_path.iterdir()) == []


def test_missing_and_unreadable_descriptions_are_reported(spark, tmp_path):
    # Synthetic data; the second file is deliberately truncated.
    files = {
        f"a-{NEW}/a.json": b'[{"name": "A"}]',
        f"a-b-{NEW}/a-b.json": b'[{"name"',
        f"c-{OLD}/c.json": b'[{"name": "old"}]',
        f"c-{NEW}/other": b"",
    }
    problems_path = str(tmp_path / "problems")
    descriptions_df = describe_communities(
        spark, bucket(tmp_path / "bucket", files), problems_path
    )
    assert_same_rows(descriptions_df, [("a", "A", None, None)])
    problems_df = spark.read.parquet(problems_path).select("community", "problem")
    assert_same_rows(problems_df, [("a-b", "unreadable"), ("c", "missing")])


def test_flat_directory_listing_uses_bounded_memory(spark, tmp_path):
    store = ObjectStore(
        spark, bucket(tmp_path, {f"{n:0100}": b"" for n in range(5000)})
    )
    tracemalloc.start()
    count = sum(1 for _ in store.entries(""))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 5000 and peak_bytes < 100_000


def test_member_lists_are_compared_with_last_readable_snapshot(spark, tmp_path):
    # Synthetic data; the intermediate member lists are deliberately malformed.
    malformed = [
        b"[1, 2",
        b"[1.0]",
        b"[9223372036854775808]",
        b"[null]",
        b'["1"]',
        b"[01]",
        b"[1],",
    ]
    bodies = [b"[1, 2, 2, -3]", *malformed, b" [4,\n2, 5]\n", b"[ ]"]
    snapshots = [
        f"a-b-2022-11-{day:02}-00-00-00-000000" for day in range(len(bodies) + 1)
    ]
    files = {
        f"{snapshot}/members_a-b.json": body
        for snapshot, body in zip(snapshots, bodies)
    }
    root = bucket(
        tmp_path / "bucket", files | {f"{snapshots[-1]}/members_a.json": b"[1]"}
    )
    assert_same_rows(
        track_members(spark, root, str(tmp_path / "out")),
        [
            ("a-b", snapshots[0], None, 3, None, None),
            ("a-b", snapshots[8], snapshots[0], 3, 2, 2),
            ("a-b", snapshots[9], snapshots[8], 0, 0, 3),
        ],
    )
    problems = [
        *((snapshot, "unreadable") for snapshot in snapshots[1:8]),
        (snapshots[-1], "missing"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/problems")), problems)
