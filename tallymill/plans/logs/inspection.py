"""Helpers for exploring raw logs when writing activity rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.filters import filter_computed
from tallymill.operators.ranking import top_k_per_group, value_counts
from tallymill.plans.logs.activity import classify_lines, quarantine_dropped_lines
from tallymill.plans.logs.parsing import with_line_fields
from tallymill.sources.scratch import materialize


def count_line_outcomes(
    raw_logs: DataFrame, rules: DataFrame, quarantine_path: str
) -> DataFrame:
    """Count lines by outcome and event code, writing dropped lines to ``quarantine_path``."""
    lines = materialize(classify_lines(raw_logs, rules).drop("activity"), "lines")
    quarantine_dropped_lines(lines, quarantine_path)
    return value_counts(lines, ["outcome", "event_code"], "lines")


def get_event_code_examples(
    raw_logs: DataFrame, examples_per_code: int = 2
) -> DataFrame:
    """Return the earliest messages and the total line count for each event code."""
    lines = materialize(
        with_line_fields(raw_logs).select("event_code", "time", "message"), "lines"
    )
    order_by = [F.asc_nulls_last("time"), F.asc_nulls_last("message")]
    examples = top_k_per_group(
        lines, ["event_code"], examples_per_code, order_by, "example_no"
    )
    counts = value_counts(lines, ["event_code"], "lines")
    return examples.select("event_code", "example_no", "message").join(
        counts, "event_code"
    )


def search_messages(raw_logs: DataFrame, pattern: str) -> DataFrame:
    """Return lines whose message contains a match for the regular expression ``pattern``."""
    matches = filter_computed(
        with_line_fields(raw_logs), F.col("message").rlike(pattern)
    )
    return matches.select("time", "event_type", "event_code", "message")
