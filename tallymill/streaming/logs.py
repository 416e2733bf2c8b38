"""Streaming ingestion of raw logs into the log warehouse."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import utc_hour_start
from tallymill.operators.joins import fits_broadcast
from tallymill.plans.logs import warehouse
from tallymill.plans.logs.activity import (
    activities_of,
    classify_lines,
    extract_activity,
    quarantine_dropped_lines,
)
from tallymill.plans.logs.warehouse import EMAIL_DOMAIN, LOG_COLUMNS, LOGS
from tallymill.sources.day_folders import DayPartitionedTable
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import HUB_LOGS_SCHEMA
from tallymill.streaming.feed import Feed

HOURLY_COUNTS_SCHEMA = "hour_start timestamp, event_code int, events bigint"
USER_DIMENSION_SCHEMA = (
    "login string, name string, email string, activities bigint, last_seen timestamp"
)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the logs table that :func:`append_new_logs` wrote to ``path``."""
    return DayPartitionedTable(spark, path, LOGS).read()


def append_new_logs(logs: DataFrame, path: str, time_range: dict | None = None) -> None:
    """Deduplicate ``logs`` and append the rows not already in the table at ``path``.

    The table is a :class:`DayPartitionedTable`, so small files are compacted. Only the day
    partitions of ``logs`` are listed, and only its time range is read. Computing those takes an
    extra pass unless ``time_range`` holds the results of :func:`_time_range_aggregates`.
    ``logs`` may be evaluated more than once and should be cached. Rows without a timestamp are
    partitioned by hub pod, so those from earlier pods are also pruned. The append is idempotent:
    a retry, even after a partial write, adds only the missing rows.
    """
    table = _logs_table(logs.sparkSession, path)
    timestamp = F.col("timestamp")
    time_range = (
        time_range
        or logs.agg(*_time_range_aggregates(table, F.lit(True))).first().asDict()
    )
    days = time_range["days"]
    bounds = (time_range["first"], time_range["last"])
    if not days:
        return
    in_range = timestamp.isNull() | timestamp.between(
        *(F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
    )
    existing_df = table.read(days).filter(in_range)
    deduplicated_df = logs.distinct()
    if fits_broadcast(deduplicated_df):
        # For a small batch, prefiltering with a semi join avoids shuffling the existing rows.
        lookup_df = _join_on_all_columns(existing_df, deduplicated_df, "left_semi")
    else:
        # Force a sort-merge join: logs compress so well that small files make a large broadcast.
        lookup_df = existing_df.hint("merge")
    table.append(_join_on_all_columns(deduplicated_df, lookup_df, "left_anti"), days)


def ingest_logs(
    feed: Feed, rules: DataFrame, path: str, quarantine_path: str
) -> StreamingQuery:
    """Append each batch's new activities to ``path`` and its other lines to ``quarantine_path``."""

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        classified_df = classify_lines(batch_df, rules).persist()
        observation = Observation()
        try:
            # Collect the activities' days and time range in the same pass as the quarantine write.
            metrics = _time_range_aggregates(
                _logs_table(classified_df.sparkSession, path), F.isnotnull("activity")
            )
            flattened_df = classified_df.select(
                "*", "activity.timestamp", "activity.hub"
            )
            observed_df = flattened_df.observe(observation, *metrics)
            quarantine_dropped_lines(observed_df, f"{quarantine_path}/batch={batch_id}")
            append_new_logs(
                warehouse.logs(activities_of(classified_df)), path, observation.get
            )
        finally:
            classified_df.unpersist()

    return feed.consume(
        feed.arrivals(rules.sparkSession, HUB_LOGS_SCHEMA), ingest_batch
    )


def hourly_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of activity counts per UTC hour and event code."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start", "event_code").agg(
            F.sum("events").alias("events")
        )

    return KeyedTable(
        spark, path, HOURLY_COUNTS_SCHEMA, sum_counts, sort_by=("hour_start",)
    )


def track_hourly_counts(
    feed: Feed, rules: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Count activities per event-time hour, however late they arrive."""

    def upsert_counts(batch_df: DataFrame, batch_id: str) -> None:
        hour_start = utc_hour_start(F.col("timestamp")).alias("hour_start")
        hourly_groups = extract_activity(batch_df, rules).groupBy(
            hour_start, "event_code"
        )
        counts_df = hourly_groups.agg(F.count("timestamp").alias("events"))
        table.upsert(counts_df.filter(F.col("events") > 0), batch_id)

    return feed.consume(feed.arrivals(table.spark, HUB_LOGS_SCHEMA), upsert_counts)


def user_dimension_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the user dimension: each login with its activity count and latest activity time."""

    def merge_users(users_df: DataFrame) -> DataFrame:
        return users_df.groupBy("login").agg(
            F.min("name").alias("name"),
            F.min("email").alias("email"),
            F.sum("activities").alias("activities"),
            F.max("last_seen").alias("last_seen"),
        )

    return KeyedTable(
        spark, path, USER_DIMENSION_SCHEMA, merge_users, sort_by=("login",)
    )


def track_users(
    feed: Feed, rules: DataFrame, table: KeyedTable, domain: str = EMAIL_DOMAIN
) -> StreamingQuery:
    """Upsert each batch's users into ``table``, keyed by login."""

    def upsert_users(batch_df: DataFrame, batch_id: str) -> None:
        user_activity_df = (
            extract_activity(batch_df, rules)
            .groupBy("login")
            .agg(
                F.count("*").alias("activities"), F.max("timestamp").alias("last_seen")
            )
        )
        table.upsert(warehouse.with_identity(user_activity_df, domain), batch_id)

    return feed.consume(feed.arrivals(table.spark, HUB_LOGS_SCHEMA), upsert_users)


def _logs_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, path, LOGS, undated_by="hub")


def _time_range_aggregates(
    table: DayPartitionedTable, condition: Column
) -> list[Column]:
    """Build aggregates for the matching rows' ``days`` and ``first``/``last`` epoch microsecond."""
    micros = F.when(condition, F.unix_micros("timestamp"))
    days = F.collect_set(F.when(condition, table.day()))
    return [
        days.alias("days"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    ]


def _join_on_all_columns(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in LOG_COLUMNS
    ]
    return left.alias("a").join(right.alias("b"), join_conditions, how)
