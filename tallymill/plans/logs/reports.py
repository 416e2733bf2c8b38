"""Reporting queries over the log warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import utc_day
from tallymill.operators.filters import filter_computed
from tallymill.operators.joins import fits_broadcast, lookup_join
from tallymill.operators.ranking import rank_descending, value_counts
from tallymill.operators.sketches import estimate_distinct
from tallymill.operators.spreading import sort_evenly
from tallymill.sources.catalog import Database
from tallymill.sources.records import from_records
from tallymill.sources.scratch import materialize

PULSE_SCHEMA = "timestamp timestamp, event_code int, name string"

# Pre-aggregate both sides by join key so a high-volume user contributes only one row to the join.
_COUNT_USER_ENTRIES = """
    WITH entries AS (
        SELECT IDENTIFIER(:key) AS user_key, count(*) AS n FROM IDENTIFIER(:logs) GROUP BY 1
    ), accounts AS (
        SELECT IDENTIFIER(:key) AS user_key, count(*) AS n FROM IDENTIFIER(:users)
        WHERE email = :email GROUP BY 1
    )
    SELECT :email AS email, coalesce(sum(entries.n * accounts.n), 0) AS entries
    FROM entries JOIN accounts USING (user_key)
"""


def count_restarts_and_users(logs: DataFrame) -> DataFrame:
    """Count hub starts (each creates a new pod name) and distinct users."""
    return logs.agg(
        F.count_distinct("hub").alias("restarts"),
        F.count_distinct("login").alias("users"),
    )


def rank_events_by_frequency(logs: DataFrame) -> DataFrame:
    """Count entries by event type and label, ranked by descending count; ties share a rank."""
    ranked = rank_descending(
        value_counts(logs, ["event_type", "log"], "events"), "events"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def find_activity_extremes(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return the most and least active logins, including ties, with their names and emails."""
    counts = value_counts(logs, ["login"], "activities")
    min_max_counts = counts.agg(
        F.max("activities").alias("most"), F.min("activities").alias("least")
    ).unpivot([], ["most", "least"], "extreme", "activities")
    logins = counts.join(F.broadcast(min_max_counts), "activities")
    # Each login appears at most twice, so this join needs no skew handling.
    enriched = logins.join(
        users.select("login", "name", "email").distinct(), "login", "left"
    )
    return enriched.select("extreme", "login", "name", "email", "activities")


def join_logs_with_users(
    logs: DataFrame, users: DataFrame, email: str | None = None
) -> DataFrame:
    """Enrich log entries with the user's login, name and email, which are null for unknown users.

    If ``email`` is given, return only the entries of users with that email.
    """
    if email is not None:
        users = users.filter(F.col("email") == email)
    entries = logs.select(
        "timestamp", "event_code", "log", F.col("login").alias("user_key")
    )
    accounts = users.select(F.col("login").alias("user_key"), "login", "name", "email")
    if not fits_broadcast(accounts):
        # A salted join scans the entries twice; materialize them to avoid re-parsing the logs.
        entries = materialize(entries, "entries")
    joined = lookup_join(
        entries, accounts, "user_key", "left" if email is None else "inner"
    )
    return joined.select("timestamp", "event_code", "login", "name", "email", "log")


def count_user_entries(
    spark: SparkSession, logs_table: str, users_table: str, join_key: str, email: str
) -> DataFrame:
    """Count log entries for the user with ``email``, using a parameterized query."""
    params = {"logs": logs_table, "users": users_table, "key": join_key, "email": email}
    return spark.sql(_COUNT_USER_ENTRIES, params)


def search_users(spark: SparkSession, users_table: str, pattern: str) -> DataFrame:
    """Return users whose name matches a LIKE pattern (``%`` is any string, ``_`` one character)."""
    return spark.sql(
        "SELECT login, name, email FROM IDENTIFIER(:users) WHERE name LIKE :pattern",
        {"users": users_table, "pattern": pattern.replace("\\", "\\\\")},
    )


def estimate_daily_active_users(logs: DataFrame) -> DataFrame:
    """Return the exact entry count and approximate distinct user count per UTC day."""
    dated_logs = filter_computed(
        logs.withColumn("day", utc_day(F.col("timestamp"))), F.isnotnull("day")
    )
    return estimate_distinct(
        dated_logs, ["day"], "activities", {"active_users": "login"}
    )


def rebuild_pulse(
    database: Database, logs_table: str, users_table: str, join_key: str = "login"
) -> DataFrame:
    """Rebuild the ``pulse`` dashboard table (timestamp, event code, user name), sorted by time."""
    logs = database.spark.table(logs_table).select("timestamp", "event_code", join_key)
    users = database.spark.table(users_table).select(join_key, "name")
    joined = lookup_join(logs, users, join_key, "left").select(
        "timestamp", F.col("event_code").cast("int"), "name"
    )
    if not fits_broadcast(users):
        # The sort samples its input first; materialize to avoid running the shuffle join twice.
        joined = materialize(joined, "pulse")
    database.rebuild("pulse", PULSE_SCHEMA, sort_evenly(joined, "timestamp"))
    return database.read("pulse")


def reconcile(relational_logs: DataFrame, catalog_logs: DataFrame) -> DataFrame:
    """Compare two log tables on counts of rows, restarts, users and entries per label."""
    tables = {"relational_value": relational_logs, "catalog_value": catalog_logs}
    # Seed the totals so they are reported even if neither table contributes to them.
    totals = [(measure, "") for measure in ("rows", "restarts", "users")]
    metrics = from_records(
        relational_logs.sparkSession, totals, "measure string, item string"
    )
    for value_col, logs in tables.items():
        metrics = metrics.unionByName(
            _reconciliation_metrics(logs, value_col), allowMissingColumns=True
        )
    sum_exprs = (
        F.zeroifnull(F.sum(value_col)).alias(value_col) for value_col in tables
    )
    comparison = metrics.groupBy("measure", "item").agg(*sum_exprs)
    return comparison.withColumn(
        "same", F.col("relational_value") == F.col("catalog_value")
    )


def _reconciliation_metrics(logs: DataFrame, value_col: str) -> DataFrame:
    """Compute partial counts in a single scan, to be summed by ``measure`` and ``item``."""
    measures = logs.select(
        F.lit("").alias("rows"),
        F.col("hub").alias("restarts"),
        F.col("login").alias("users"),
        F.col("log").alias("events"),
    )
    unpivoted = measures.unpivot([], measures.columns, "measure", "value").dropna(
        subset="value"
    )
    # Hubs and logins are distinct counts: each contributes 1 regardless of its number of entries.
    is_distinct_count = F.col("measure").isin("restarts", "users")
    return value_counts(unpivoted, ["measure", "value"], "entries").select(
        "measure",
        F.when(is_distinct_count, "").otherwise(F.col("value")).alias("item"),
        F.when(is_distinct_count, 1).otherwise(F.col("entries")).alias(value_col),
    )
