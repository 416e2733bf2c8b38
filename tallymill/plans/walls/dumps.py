"""Read and flatten wall dumps.

A dump lists a wall's posts (``items``) and the ``groups`` that they mention.
"""

import logging
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.paths import snapshot_community, snapshot_folder
from tallymill.functions.strict_json import parse_json_object
from tallymill.functions.text import literal_pattern
from tallymill.functions.times import from_epoch_seconds
from tallymill.operators.joins import lookup_join
from tallymill.operators.nested import flatten_structs, find_populated_paths, unnest
from tallymill.sources.folders import relative_key, replace_output, require_folder
from tallymill.sources.objects import list_objects, read_objects, required_body
from tallymill.sources.scratch import materialize, write_table
from tallymill.sources.tables import WALL_DUMP_SCHEMA

logger = logging.getLogger(__name__)

COUNTERS = ("comments", "likes", "reposts")
_MEMBER_WALL_PATTERN = r"(?s)\A[^/]*/walls/wall_owner_id_.*\.json\z"


def read_dumps(
    spark: SparkSession,
    root: str,
    quarantine_path: str,
    globs: str | Sequence[str] = (),
) -> DataFrame:
    """Read a crawl with one dump per file, using each file's relative path as ``object_key``.

    If ``globs`` is given, only files whose full key matches a glob are opened; ``*`` matches any
    characters except ``/``. Missing fields are null. Files that are not a single JSON object (any
    indentation is allowed) are counted and written to ``quarantine_path`` with their content.
    Listing and reading run on the executors, so no single process holds the full file list.
    """
    return _filter_valid_dumps(
        _parse(_read_dump_files(spark, root, globs), quarantine_path)
    )


def read_dump_lines(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """Like :func:`read_dumps`, but read a JSON Lines export with one dump per line."""
    lines_df = spark.read.text(root, recursiveFileLookup=True)
    raw_df = lines_df.select(relative_key(spark, root), F.col("value").cast("binary"))
    return _filter_valid_dumps(
        _parse(raw_df.toDF("object_key", "body"), quarantine_path)
    )


def ingest_dumps(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Ingest a crawl into ``<output_dir>/dumps`` and ``<output_dir>/unreadable``.

    Returns one row per file with its ``object_key``, number of ``posts`` and first matching
    ``outcome``: ``unreadable``, ``closed`` (null ``items``), ``empty``, ``no_groups`` or
    ``complete``.
    """
    parsed_df = _parse(_read_dump_files(spark, root, ()), f"{output_dir}/unreadable")
    replace_output(_filter_valid_dumps(parsed_df), f"{output_dir}/dumps")
    post_count = F.array_size("dump.items").cast("bigint")
    outcome = (
        F.when(F.isnull("dump"), "unreadable")
        .when(post_count.isNull(), "closed")
        .when(post_count == 0, "empty")
        .when(F.array_size("dump.groups") > 0, "complete")
        .otherwise("no_groups")
    )
    report_df = parsed_df.select(
        "object_key", outcome.alias("outcome"), post_count.alias("posts")
    )
    logger.info(
        "Files per outcome: %s", dict(report_df.groupBy("outcome").count().collect())
    )
    return report_df


def discover_fields(spark: SparkSession, path: str) -> DataFrame:
    """Return the path and type of every field populated in at least one dump at ``path``."""
    return find_populated_paths(spark.read.json(path, recursiveFileLookup=True))


def post_fields(item: Column, counters: Sequence[str] = COUNTERS) -> list[Column]:
    """Extract ``posted_at``, ``text`` and the given ``counters`` from an ``items`` element."""
    return [
        from_epoch_seconds(item["date"]).alias("posted_at"),
        item["text"].alias("text"),
        *(item[name]["count"].alias(name) for name in counters),
    ]


def get_distinct_posts(dumps_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each distinct version of each post from dumps that mention at least one group.

    Posts are deduplicated on timestamp, text and counters. Dump columns listed in
    ``extra_columns`` are included in both the output and the deduplication key.
    """
    return _explode_posts(dumps_df, *extra_columns).distinct()


def get_post_counters(dumps_df: DataFrame) -> DataFrame:
    """Like :func:`get_distinct_posts`, but omit ``text`` and shuffle only its hash."""
    text_hash = F.unhex(F.sha2("text", 256))
    return (
        _explode_posts(dumps_df).withColumn("text", text_hash).distinct().drop("text")
    )


def write_posts(dumps_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with the rows of :func:`get_distinct_posts` and return them."""
    return write_table(get_distinct_posts(dumps_df), output_path)


def get_latest_member_posts(dumps_df: DataFrame) -> DataFrame:
    """Return the distinct posts on member walls in each community's latest snapshot."""
    snapshots_df = dumps_df.withColumn("folder", snapshot_folder(F.col("object_key")))
    community = snapshot_community(F.col("folder")).alias("community")
    latest_df = snapshots_df.groupBy(community).agg(F.max("folder").alias("folder"))
    member_walls_df = snapshots_df.filter(
        F.col("object_key").rlike(_MEMBER_WALL_PATTERN)
    )
    return get_distinct_posts(
        lookup_join(member_walls_df, latest_df, "folder"), "community"
    )


def build_group_item_pairs(dumps_df: DataFrame) -> DataFrame:
    """Flatten each dump to one row per (group, post) pair, with ``parent_child`` column names."""
    pairs_df = unnest(
        dumps_df.select("object_key", "groups", "items"), "groups", "items"
    )
    flat_df = flatten_structs(flatten_structs(pairs_df))
    return flat_df.withColumn("items_date", from_epoch_seconds(F.col("items_date")))


def find_pairs(
    dumps_df: DataFrame, field: str, value: int | str, group_text: str
) -> DataFrame:
    """Return the rows of :func:`build_group_item_pairs` that match a post and a group filter.

    The post's ``field`` must equal ``value``, and the group's name must contain ``group_text``.
    Both arrays are filtered before they are exploded, so only matching pairs are built.
    """
    filtered_arrays = {
        "items": F.filter("items", lambda item: item[field] == value),
        "groups": F.filter("groups", lambda group: group["name"].contains(group_text)),
    }
    return build_group_item_pairs(dumps_df.withColumns(filtered_arrays))


def count_posts_per_group(dumps_df: DataFrame) -> DataFrame:
    """Count (group, post) pairs by group name and type without building the pairs."""
    mentions_df = dumps_df.filter(_array_size("items") > 0).select(
        F.explode("groups").alias("group"), _array_size("items").alias("posts")
    )
    keys = F.col("group.name").alias("group_name"), F.col("group.type").alias(
        "group_type"
    )
    return mentions_df.groupBy(*keys).agg(F.sum("posts").alias("posts"))


def count_pair_values(
    dumps_df: DataFrame, item_fields: Sequence[str], group_fields: Sequence[str]
) -> DataFrame:
    """Count (group, post) pairs per value of each given field without building the pairs.

    Each post is weighted by its dump's group count, and each group by its dump's post count.
    """

    def build_field_struct(
        array_column: str, field: str, other_array_column: str
    ) -> Column:
        return F.struct(
            F.lit(f"{array_column}_{field}").alias("field"),
            F.col(f"{array_column}.{field}").cast("array<string>").alias("values"),
            _array_size(other_array_column).alias("pairs"),
        )

    structs = [build_field_struct("items", field, "groups") for field in item_fields]
    structs += [build_field_struct("groups", field, "items") for field in group_fields]
    weighted_df = dumps_df.select(F.inline(F.array(*structs))).filter(
        F.col("pairs") > 0
    )
    values_df = weighted_df.withColumn("value", F.explode("values"))
    return values_df.groupBy("field", "value").agg(F.sum("pairs").alias("pairs"))


def _read_dump_files(
    spark: SparkSession, root: str, globs: str | Sequence[str]
) -> DataFrame:
    require_folder(spark, root)
    globs = [globs] if isinstance(globs, str) else list(globs)
    prefix = commonprefix([glob.partition("*")[0] for glob in globs])
    files_df = read_objects(
        list_objects(spark, root, prefix).filter(_key_matches(globs)), root
    )
    return files_df.withColumn("body", required_body())


def _parse(raw_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return ``object_key`` and the parsed ``dump``, which is null for quarantined records."""
    parsed_df = raw_df.withColumn(
        "dump", parse_json_object(F.col("body"), WALL_DUMP_SCHEMA)
    )
    materialized_df = materialize(
        parsed_df.withColumn("body", F.when(F.isnull("dump"), F.col("body"))), "dumps"
    )
    malformed_df = materialized_df.dropna(subset="body").drop("dump")
    if count := write_table(malformed_df, quarantine_path).count():
        logger.warning("Set %d unreadable dumps aside in %s", count, quarantine_path)
    return materialized_df.drop("body")


def _filter_valid_dumps(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("dump")).select("object_key", "dump.*")


def _key_matches(globs: list[str]) -> Column:
    if not globs:
        return F.lit(True)
    patterns = ("[^/]*".join(map(literal_pattern, glob.split("*"))) for glob in globs)
    return F.col("object_key").rlike(rf"\A(?:{'|'.join(patterns)})\z")


def _explode_posts(dumps_df: DataFrame, *extra_columns: str) -> DataFrame:
    items_df = dumps_df.filter(_array_size("groups") > 0).select(
        *extra_columns, F.explode("items").alias("item")
    )
    return items_df.select(*extra_columns, *post_fields(F.col("item")))


def _array_size(array_column: str) -> Column:
    """Return an array's size from its ``id`` field, so column pruning skips the text fields."""
    return F.array_size(f"{array_column}.id")
