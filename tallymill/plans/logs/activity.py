"""Extract user activity: log lines from which a rule can parse a login.

Rules are keyed by event code. Each specifies how to split the message (``separator``, or runs of
whitespace if null), which token contains the login (``piece_index``, zero-based, or -1 for the
last), and which substrings to remove from that token (``removals``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import empty_to_null, tokens
from tallymill.functions.times import millisecond_timestamp
from tallymill.operators.filters import filter_computed
from tallymill.operators.joins import join_config_table
from tallymill.plans.logs.parsing import with_line_fields, with_pod_fields
from tallymill.sources.folders import replace_output

ACTIVITY = "activity"


def extract_activity(
    raw_logs: DataFrame, rules: DataFrame, include_shadowed: bool = False
) -> DataFrame:
    """Return one typed row per raw record that yields a login, keeping duplicates.

    Rules marked ``shadowed`` apply only with ``include_shadowed``, which also adds that column.
    """
    if not include_shadowed:
        rules = rules.filter(~F.col("shadowed"))
    lines = _join_rules(raw_logs, rules, "inner").withColumn("login", _extract_login())
    activity = with_pod_fields(filter_computed(lines, F.col("login") != ""))
    return activity.select(
        *_activity_fields(), *(["shadowed"] if include_shadowed else [])
    )


def classify_lines(raw_logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``event_code`` and ``outcome`` of each raw record, parsing it only once.

    The outcome is ``activity`` or the first matching drop reason: ``no_header``, ``unknown_code``,
    ``shadowed_rule`` or ``no_login``. Exactly one struct is populated: ``activity`` with the typed
    row, or ``dropped`` with the raw record.
    """
    outcome = (
        F.when(F.col("head") == "", "no_header")
        .when(F.col("label").isNull(), "unknown_code")
        .when(F.col("shadowed"), "shadowed_rule")
        .when(F.col("login") == "", "no_login")
        .otherwise(ACTIVITY)
    )
    lines = _join_rules(raw_logs, rules, "left").withColumn("login", _extract_login())
    is_activity = F.col("outcome") == ACTIVITY
    return with_pod_fields(lines.withColumn("outcome", outcome)).select(
        "event_code",
        "outcome",
        F.when(is_activity, F.struct(*_activity_fields())).alias("activity"),
        F.when(~is_activity, F.struct(*raw_logs.columns)).alias("dropped"),
    )


def activities_of(classified: DataFrame) -> DataFrame:
    """Select the :func:`extract_activity` rows from materialized :func:`classify_lines` output."""
    return classified.filter(F.col("outcome") == ACTIVITY).select("activity.*")


def quarantine_dropped_lines(classified: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with the dropped raw records and their drop reasons."""
    dropped = classified.filter(F.col("outcome") != ACTIVITY)
    replace_output(dropped.select("dropped.*", "event_code", "outcome"), path)


def _activity_fields() -> list[Column | str]:
    return [
        millisecond_timestamp(F.col("timestamp")).alias("timestamp"),
        "hub",
        "img",
        "host",
        F.col("event_code").try_cast("int").alias("event_code"),
        "event_type",
        F.col("label").alias("log"),
        "login",
    ]


def _join_rules(raw_logs: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    # Lines without a header have an empty event code, which must not match any rule.
    normalized_rules = rules.withColumn(
        "event_code", empty_to_null(F.col("event_code"))
    )
    return join_config_table(
        with_line_fields(raw_logs), normalized_rules, "event_code", how
    )


def _extract_login() -> Column:
    """Extract the login from the message using the joined rule; default to an empty string."""
    index = F.col("piece_index")
    separator = F.col("separator")
    message = F.col("message")
    position = F.when(index < 0, index).otherwise(index + 1)
    token = F.when(
        separator.isNull(), F.try_element_at(tokens(message), position)
    ).otherwise(F.split_part(message, separator, position))
    login = F.aggregate(
        "removals", token, lambda acc, substring: F.replace(acc, substring)
    )
    return F.coalesce(login, F.lit(""))
