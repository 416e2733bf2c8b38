"""Wall jobs and queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.walls import dumps, engagement
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table


def latest_member_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the distinct posts on member walls in each community's latest snapshot."""
    return materialize(
        dumps.get_latest_member_posts(_read_dumps(spark, data_dir)), "posts"
    )


def wall_group_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each dump to one row per (group, post) pair."""
    return dumps.build_group_item_pairs(_read_dumps(spark, data_dir))


def wall_post_search(
    spark: SparkSession,
    data_dir: str,
    post_type: str = "copy",
    group_text: str = "Клуб Ж",
) -> DataFrame:
    """Pair posts of ``post_type`` with each mentioned group whose name contains ``group_text``."""
    return dumps.find_pairs(
        _read_dumps(spark, data_dir), "post_type", post_type, group_text
    )


def wall_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each owner, post type, post ID and group in the flattened walls."""
    item_fields = ["owner_id", "post_type", "id"]
    return dumps.count_pair_values(
        _read_dumps(spark, data_dir), item_fields, ["screen_name"]
    )


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts for each of comments, likes and reposts."""
    return engagement.get_top_posts(_load_posts(spark, data_dir))


def engagement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of likes, reposts and comments per post."""
    return engagement.build_time_series(_load_counters(spark, data_dir))


def weekday_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum comments, likes and reposts by the weekday of posting."""
    return engagement.sum_by_weekday(_load_counters(spark, data_dir))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of likes with reposts and with comments."""
    return engagement.compute_correlation_with_likes(_load_counters(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for words of four or more characters that occur 50 to 1,000 times in posts."""
    return engagement.compute_word_frequencies(_load_posts(spark, data_dir))


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wall_dumps")


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.get_distinct_posts(_read_dumps(spark, data_dir))


def _load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.get_post_counters(_read_dumps(spark, data_dir))
