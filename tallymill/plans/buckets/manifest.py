"""File manifests and snapshot summaries for a bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.paths import (
    file_name,
    snapshot_community,
    snapshot_folder,
    top_folder,
)
from tallymill.operators.ranking import value_counts
from tallymill.sources.objects import list_objects


def build_file_manifest(
    spark: SparkSession, location: str, prefix: str = "", containing: str = ""
) -> DataFrame:
    """List files under ``location`` whose keys start with ``prefix`` and include ``containing``."""
    listing_df = list_objects(spark, location, prefix)
    return with_key_parts(listing_df.filter(F.col("object_key").contains(containing)))


def with_key_parts(listing_df: DataFrame) -> DataFrame:
    """Return each object's key, top-level folder, file name and size."""
    key = F.col("object_key")
    return listing_df.select(
        key,
        top_folder(key).alias("top_folder"),
        file_name(key).alias("file_name"),
        "size_bytes",
    )


def get_latest_snapshots(listing_df: DataFrame) -> DataFrame:
    """Return each community's latest snapshot folder, snapshot count and latest file count."""
    folders_df = value_counts(
        listing_df, [snapshot_folder(F.col("object_key")).alias("folder")], "files"
    )
    community = snapshot_community(F.col("folder")).alias("community")
    communities_df = folders_df.groupBy(community).agg(
        F.max("folder").alias("latest_folder"),
        F.count("*").alias("snapshots"),
        F.max_by("files", "folder").alias("latest_files"),
    )
    return communities_df.dropna(subset="latest_folder")
