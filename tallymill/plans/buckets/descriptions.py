"""Community descriptions, read from ``<community>.json`` in each community's latest snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.strict_json import STRICT_JSON_OPTIONS, is_single_json_value
from tallymill.plans.buckets.manifest import get_latest_snapshots
from tallymill.sources.folders import replace_output
from tallymill.sources.objects import list_objects, read_objects
from tallymill.sources.scratch import materialize

_ENTRIES_SCHEMA = "array<struct<name: string, description: string, status: string>>"


def description_keys(listing_df: DataFrame) -> DataFrame:
    """Return each ``community`` with the expected ``object_key`` of its latest description."""
    key = F.format_string("%s/%s.json", "latest_folder", "community")
    return get_latest_snapshots(listing_df).select("community", key.alias("object_key"))


def read_descriptions(
    keys_df: DataFrame, objects_df: DataFrame, errors_path: str
) -> DataFrame:
    """Return one row per entry of each file in ``keys_df``, reading its body from ``objects_df``.

    Files that are ``missing``, or ``unreadable`` as a JSON array of objects, produce no rows and
    are recorded in the table at ``errors_path``. There is no fallback to an older snapshot.
    """
    body = F.col("body")
    # Unlike an outer join, a semi join lets Spark broadcast a small set of keys, which avoids
    # shuffling the bodies of all other objects.
    matched_df = objects_df.join(keys_df, "object_key", "left_semi").filter(
        body.isNotNull()
    )
    parsed_df = matched_df.select(
        "object_key", _parse_entries(body).alias("entries"), F.lit(True).alias("found")
    )
    files_df = materialize(
        keys_df.join(parsed_df, "object_key", "left"), "descriptions"
    )
    reason = F.when(F.col("found"), "unreadable").otherwise("missing").alias("problem")
    failed_df = files_df.filter(F.col("entries").isNull()).select(
        "community", "object_key", reason
    )
    replace_output(failed_df, errors_path)
    return files_df.select("community", F.inline("entries"))


def describe_communities(
    spark: SparkSession, location: str, errors_path: str
) -> DataFrame:
    """Run :func:`read_descriptions` on a bucket, opening only the description files."""
    keys_df = description_keys(list_objects(spark, location))
    return read_descriptions(keys_df, read_objects(keys_df, location), errors_path)


def _parse_entries(body: Column) -> Column:
    """Parse ``body`` as exactly one UTF-8 JSON array of objects, or return null if invalid."""
    # from_json accepts a single object as an array at the top level, but rejects it in a field.
    text = F.try_validate_utf8(body)
    wrapped = F.concat(F.lit('{"entries":'), text, F.lit(',"whole":true}'))
    document = F.from_json(
        wrapped, f"entries {_ENTRIES_SCHEMA}, whole boolean", STRICT_JSON_OPTIONS
    )
    entries = document["entries"]
    return F.when(
        is_single_json_value(text) & document["whole"] & F.forall(entries, F.isnotnull),
        entries,
    )
