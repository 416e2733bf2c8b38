"""Ingestion and reports for the timetable collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ranking import top_k, value_counts
from tallymill.session import run_concurrently
from tallymill.sources.collection import Collection
from tallymill.sources.folders import replace_output
from tallymill.sources.json_files import read_json_arrays
from tallymill.sources.tables import TIMETABLE_SCHEMA


def load_timetable(spark: SparkSession, input_path: str, path: str) -> Collection:
    """Append JSON arrays of classes to the collection at ``path``, which has no unique key."""
    collection = Collection(spark, path, TIMETABLE_SCHEMA)
    collection.insert(read_json_arrays(spark, input_path, TIMETABLE_SCHEMA))
    return collection


def flag_entries(entries_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all-day classes and classes with no educator under ``output_dir``; return counts."""
    is_all_day = F.col("all_day")
    has_no_educators = ~F.col("has_educators")
    run_concurrently(
        entries_df.sparkSession,
        lambda: replace_output(entries_df.filter(is_all_day), f"{output_dir}/all_day"),
        lambda: replace_output(
            entries_df.filter(has_no_educators), f"{output_dir}/untaught"
        ),
    )
    return entries_df.agg(
        F.count("*").alias("entries"),
        F.count_if(is_all_day).alias("all_day_entries"),
        F.count_if(has_no_educators).alias("untaught_entries"),
        F.count_if(is_all_day & has_no_educators).alias("all_day_untaught_entries"),
    )


def find_busiest_slots(entries_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` time slots by number of classes."""
    counts_df = value_counts(entries_df, ["time_interval_string"], "entries")
    return top_k(
        counts_df, limit, [F.desc("entries"), F.asc_nulls_last("time_interval_string")]
    )
