"""Community membership changes, computed from ``members_<community>.json`` in each snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.paths import snapshot_community, snapshot_folder
from tallymill.sources.folders import replace_output
from tallymill.sources.objects import list_objects, read_objects
from tallymill.sources.scratch import materialize, write_table

_WHITESPACE = r"[ \t\r\n]*+"
_INTEGER = "-?(?:0|[1-9][0-9]*+)"
_ELEMENT = f"{_WHITESPACE}{_INTEGER}{_WHITESPACE}"
_INTEGER_ARRAY = (
    rf"\A{_WHITESPACE}\[(?:{_ELEMENT}(?:,{_ELEMENT})*+|{_WHITESPACE})\]{_WHITESPACE}\z"
)


def write_member_changes(
    listing_df: DataFrame, objects_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``<output_dir>/changes``: total, joined and departed members per snapshot.

    ``listing_df`` must contain all keys, and ``objects_df`` the ``body`` of at least the member
    lists. Each list is compared with the community's previous valid list. Snapshots whose list is
    ``missing``, or ``unreadable`` as an array of 64-bit integers, are skipped and recorded in
    ``<output_dir>/problems``.
    """
    parsed_df = objects_df.filter(_is_member_list()).select(
        _folder(), _ids(F.col("body")).alias("ids")
    )
    member_lists_df = materialize(parsed_df, "member_lists")
    snapshots_df = listing_df.select(_folder()).dropna().distinct()
    status_df = snapshots_df.join(
        member_lists_df.select("folder", F.isnull("ids").alias("failed")),
        "folder",
        "left",
    )
    reason = F.when(F.col("failed"), "unreadable").when(F.isnull("failed"), "missing")
    replace_output(
        status_df.select("folder", reason.alias("problem")).dropna(),
        f"{output_dir}/problems",
    )

    valid_df = member_lists_df.dropna(subset="ids")
    window = Window.partitionBy("community").orderBy("folder")
    # Window over folder names only, then join the lists back so pairs are compared in parallel.
    folders_df = valid_df.select(
        "folder", snapshot_community(F.col("folder")).alias("community")
    )
    lagged_df = folders_df.withColumn("previous_folder", F.lag("folder").over(window))
    previous_df = valid_df.toDF("previous_folder", "earlier")
    pairs_df = lagged_df.join(valid_df, "folder").join(
        previous_df, "previous_folder", "left"
    )
    changes_df = pairs_df.select(
        "community",
        "folder",
        "previous_folder",
        F.array_size("ids").cast("bigint").alias("members"),
        F.array_size(F.array_except("ids", "earlier")).cast("bigint").alias("joined"),
        F.array_size(F.array_except("earlier", "ids")).cast("bigint").alias("departed"),
    )
    return write_table(changes_df, f"{output_dir}/changes")


def track_members(spark: SparkSession, location: str, output_dir: str) -> DataFrame:
    """Run :func:`write_member_changes` on a bucket, opening only the member list files."""
    listing_df = list_objects(spark, location)
    return write_member_changes(
        listing_df,
        read_objects(listing_df.filter(_is_member_list()), location),
        output_dir,
    )


def _folder() -> Column:
    return snapshot_folder(F.col("object_key")).alias("folder")


def _is_member_list() -> Column:
    key_suffix = F.concat(
        F.lit("/members_"), snapshot_community(_folder()), F.lit(".json")
    )
    return F.col("object_key") == F.concat(_folder(), key_suffix)


def _ids(body: Column) -> Column:
    """Parse the distinct IDs in ``body``; return null unless it is an array of 64-bit integers."""
    text = F.try_validate_utf8(body)
    ids = F.regexp_extract_all(text, F.lit(_INTEGER), 0).try_cast("array<bigint>")
    return F.when(
        text.rlike(_INTEGER_ARRAY) & F.forall(ids, F.isnotnull), F.array_distinct(ids)
    )
