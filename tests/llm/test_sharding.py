import zlib
from collections import Counter

import pytest

from tallymill.llm import queries
from tallymill.llm.sharding import assign_shards, write_shards
from tests.support import assert_same_rows, collect_rows


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = [sum(shard == n for shard, _ in assignments) for n in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.fixture
def skewed(spark):
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 11) END AS source"
    return spark.range(3001).selectExpr("id AS doc_id", source_expr)


def test_query_returns_metadata_for_every_document(spark, small_dir, small_texts):
    actual = collect_rows(queries.mixed_shards(spark, small_dir))
    encoded = [(doc_id, text.encode()) for doc_id, text in small_texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_balanced_and_contiguous([row[4:6] for row in actual], 8)


def test_shards_are_stratified_by_source(skewed):
    rows = collect_rows(assign_shards(skewed, 8))
    assert_balanced_and_contiguous([row[2:] for row in rows], 8)
    row_counts = Counter((source, shard) for _, source, shard, _ in rows)
    for source, total in Counter(source for _, source, _, _ in rows).items():
        assert all(abs(row_counts[source, shard] - total / 8) < 2 for shard in range(8))


def test_order_depends_on_seed_not_partitioning(skewed, spark, tmp_path):
    baseline_df = assign_shards(skewed, 4, seed=1)
    write_shards(skewed.repartition(5), str(tmp_path), 4, seed=1)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(baseline_df.columns), baseline_df
    )
    assert (
        len(
            set(collect_rows(baseline_df))
            & set(collect_rows(assign_shards(skewed, 4, seed=2)))
        )
        < 100
    )


def test_edge_case_rows_with_more_shards_than_rows(awkward):
    sharded_df = assign_shards(awkward.withColumnRenamed("key", "slot"), 32)
    assert_same_rows(sharded_df.drop("shard", "slot"), awkward.drop("key"))
    assert_balanced_and_contiguous(collect_rows(sharded_df.select("shard", "slot")), 32)


def test_empty_input(no_documents):
    assert collect_rows(assign_shards(no_documents, 8)) == []
