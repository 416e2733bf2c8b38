"""Streaming upserts of each post's latest state from incoming wall snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.paths import snapshot_stamp
from tallymill.plans.walls.dumps import COUNTERS, post_fields
from tallymill.sources.folders import relative_key
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import WALL_DUMPS_SCHEMA
from tallymill.streaming.feed import Feed

_POST_KEY = ("owner_id", "post_id")
# The last two columns record a state's source location and break ties within a snapshot.
_POST_STATE = """
    owner_id bigint, post_id bigint, snapshot string, posted_at timestamp, text string,
    comments bigint, likes bigint, reposts bigint, views bigint, object_key string, position int
"""


def posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding each post's full row from the latest snapshot that contains it."""
    return KeyedTable(spark, path, _POST_STATE, _get_latest_states, sort_by=_POST_KEY)


def current_posts(table: KeyedTable) -> DataFrame:
    """Read the posts in :func:`posts_table`, dropping the tie-breaker columns used for merging."""
    return table.read().drop("object_key", "position")


def track_posts(feed: Feed, table: KeyedTable) -> StreamingQuery:
    """Upsert each batch of dumps into ``table``, retaining posts missing from later snapshots.

    A JSON feed reads the crawler's directory tree, where a dump's relative path is its key.
    Other formats provide the key in the ``object_key`` column.
    """
    dumps_df = feed.arrivals(table.spark, WALL_DUMPS_SCHEMA)
    if feed.file_format == "json":
        dumps_df = dumps_df.withColumn(
            "object_key", relative_key(table.spark, feed.folder)
        )
    return feed.consume(_extract_post_states(dumps_df), table.upsert)


def _extract_post_states(dumps_df: DataFrame) -> DataFrame:
    snapshot = snapshot_stamp(F.col("object_key")).alias("snapshot")
    snapshots_df = dumps_df.select("object_key", snapshot, "items").dropna(
        subset="snapshot"
    )
    items_df = snapshots_df.select("*", F.posexplode("items").alias("position", "item"))
    item = F.col("item")
    return items_df.select(
        item["owner_id"].alias("owner_id"),
        item["id"].alias("post_id"),
        "snapshot",
        *post_fields(item, (*COUNTERS, "views")),
        "object_key",
        "position",
    ).dropna(subset=list(_POST_KEY))


def _get_latest_states(states: DataFrame) -> DataFrame:
    ordering_key = F.struct("snapshot", "object_key", -F.col("position"))
    latest_state = F.max_by(F.struct("*"), ordering_key).alias("state")
    return states.groupBy(*_POST_KEY).agg(latest_state).select("state.*")
