from pyspark.sql import functions as F

from tallymill.operators.filters import filter_computed
from tests.support import assert_same_rows, physical_plan


def test_filter_computed_matches_where_and_evaluates_column_once(spark):
    text = F.when(F.col("id") > 10, F.col("id").cast("string"))
    df = spark.range(100).select(F.md5(text).alias("digest"))
    condition = F.col("digest").startswith("a") | F.col("digest").endswith("a")
    assert_same_rows(filter_computed(df, condition), df.filter(condition))
    assert physical_plan(df.filter(condition)).count("md5(") == 3
    assert physical_plan(filter_computed(df, condition)).count("md5(") == 1
