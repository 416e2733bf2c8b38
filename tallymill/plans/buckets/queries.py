"""Bucket reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.buckets import manifest
from tallymill.plans.buckets.descriptions import description_keys, read_descriptions
from tallymill.plans.buckets.members import write_member_changes
from tallymill.sources.scratch import materialize, new_scratch_folder
from tallymill.sources.tables import read_table


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's latest snapshot folder in the source bucket."""
    return manifest.get_latest_snapshots(_read_source_objects(spark, data_dir))


def community_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description entries from each community's latest snapshot."""
    objects_df = _read_source_objects(spark, data_dir)
    keys_df = materialize(description_keys(objects_df), "description_keys")
    return read_descriptions(
        keys_df, objects_df, new_scratch_folder(spark, "description_problems")
    )


def community_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the total, joined and departed member counts per community snapshot."""
    objects_df = _read_source_objects(spark, data_dir)
    return write_member_changes(
        objects_df, objects_df, new_scratch_folder(spark, "members")
    )


def _read_source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects").filter(
        F.col("bucket") == "source"
    )
