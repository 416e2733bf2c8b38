"""Log jobs and reports over a directory of input tables.

Any output is written to a new directory in the shared scratch space.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.profiling import profile_text_columns
from tallymill.operators.sql import run_query
from tallymill.plans.logs import inspection, parsing, reports
from tallymill.plans.logs.activity import extract_activity
from tallymill.sources.catalog import Database, register_temp_view
from tallymill.sources.jdbc import SqlDatabase
from tallymill.sources.scratch import materialize, new_scratch_folder
from tallymill.sources.tables import read_table


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw log line into its header fields and message."""
    lines = parsing.with_line_fields(_read_hub_logs(spark, data_dir))
    return lines.select("time", *parsing.HEADER_FIELDS, "message")


def extract_pod_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image, pod name and host from each raw record."""
    return parsing.with_pod_fields(_read_hub_logs(spark, data_dir)).select(
        "time", *parsing.POD_FIELDS
    )


def hub_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per user activity; all warehouse tables derive from these rows."""
    return extract_activity(
        _read_hub_logs(spark, data_dir), _read_rules(spark, data_dir)
    )


def hub_activity_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user activity, including events from shadowed rules such as logouts."""
    raw_logs = _read_hub_logs(spark, data_dir)
    rules = _read_rules(spark, data_dir)
    return extract_activity(raw_logs, rules, include_shadowed=True)


def log_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that yield no activity, and count all lines by outcome."""
    raw_logs = _read_hub_logs(spark, data_dir)
    rules = _read_rules(spark, data_dir)
    return inspection.count_line_outcomes(
        raw_logs, rules, new_scratch_folder(spark, "dropped_lines")
    )


def event_code_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first two messages for each event code."""
    return inspection.get_event_code_examples(_read_hub_logs(spark, data_dir))


def message_search(
    spark: SparkSession, data_dir: str, pattern: str = "start"
) -> DataFrame:
    """Return lines whose message matches a regular expression."""
    return inspection.search_messages(_read_hub_logs(spark, data_dir), pattern)


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each raw column."""
    return profile_text_columns(_read_hub_logs(spark, data_dir))


def sql_over_raw_logs(
    spark: SparkSession,
    data_dir: str,
    query: str = "SELECT time, log, stream FROM hub_logs WHERE stream = 'stdout'",
) -> DataFrame:
    """Run a SQL query against ``hub_logs``; the default selects the hub's stdout lines."""
    return run_query(spark, query, {"hub_logs": _read_hub_logs(spark, data_dir)})


def pulse_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's data mart of event times, event codes and user names."""
    entries = hub_activity(spark, data_dir).select("timestamp", "event_code", "login")
    logs_view = register_temp_view(materialize(entries, "logs"), "logs")
    users_view = register_temp_view(_read_users(spark, data_dir), "users")
    return reports.rebuild_pulse(
        Database.in_scratch(spark, "mart"), logs_view, users_view
    )


def hub_restarts_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hub restarts and distinct users."""
    return reports.count_restarts_and_users(hub_activity(spark, data_dir))


def event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events, grouped by type and label, from most to least frequent."""
    return reports.rank_events_by_frequency(hub_activity(spark, data_dir))


def user_activity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and email of the most and least active users."""
    return reports.find_activity_extremes(
        hub_activity(spark, data_dir), _read_users(spark, data_dir)
    )


def logs_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich log entries with user name and email, keeping entries with no matching user."""
    return reports.join_logs_with_users(
        hub_activity(spark, data_dir), _read_users(spark, data_dir)
    )


def user_log_entries(
    spark: SparkSession, data_dir: str, email: str = "labwatch@hub.example"
) -> DataFrame:
    """Return all log entries for the user with the given email."""
    return reports.join_logs_with_users(
        hub_activity(spark, data_dir), _read_users(spark, data_dir), email
    )


def user_log_count(
    spark: SparkSession, data_dir: str, email: str = "labwatch@hub.example"
) -> DataFrame:
    """Count log entries for the user with the given email."""
    logs_view = register_temp_view(hub_activity(spark, data_dir), "logs")
    users_view = register_temp_view(_read_users(spark, data_dir), "users")
    return reports.count_user_entries(spark, logs_view, users_view, "login", email)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per day."""
    return reports.estimate_daily_active_users(hub_activity(spark, data_dir))


def _read_hub_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_logs")


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_rules")


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_users")
