import pytest
from pyspark.sql import functions as F

from tallymill.llm.sampling import draw
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("size", [0, 20, 50_000])
def test_sample_matches_order_by_limit(spark, size):
    df = spark.range(size, numPartitions=7)
    sort_key = F.xxhash64("id")
    assert_same_rows(draw(df, 50, sort_key), df.orderBy(sort_key).limit(50))


def test_sample_excludes_duplicates(spark):
    df, sort_key = spark.range(6000), F.xxhash64("id")
    lowest_hash_id = df.orderBy(sort_key).first().id
    with_duplicates_df = df.union(
        spark.range(3000).select(F.lit(lowest_hash_id).cast("long"))
    )
    assert len(set(collect_rows(draw(with_duplicates_df, 50, sort_key)))) == 50
