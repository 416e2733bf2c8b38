from tallymill.sources.collection import Collection
from tests.support import assert_same_rows

SCHEMA = "id bigint, tags array<string>"


def test_insert_deduplicates_by_key_and_never_overwrites(spark, frame, tmp_path):
    collection = Collection(spark, str(tmp_path / "new"), SCHEMA, key="id")
    collection.insert(
        frame([(1, ["b"])] * 3 + [(1, ["c"]), (2, None), (None, [])], SCHEMA)
    )
    collection.insert(frame([(["a"], 1), ([], 3)], "tags array<string>, id bigint"))
    assert_same_rows(collection.documents(), [(1, ("b",)), (2, None), (3, ())])
    assert_same_rows(
        collection.rejected(),
        [(1, ("b",), 2), (1, ("c",), 1), (None, (), 1), (1, ("a",), 1)],
    )


def test_collection_without_key_keeps_duplicates(spark, frame, tmp_path):
    collection = Collection(spark, str(tmp_path), SCHEMA)
    for _ in range(2):
        collection.insert(frame([(1, [])], SCHEMA))
    assert_same_rows(collection.documents(), [(1, ())] * 2)
    assert collection.rejected().isEmpty()
