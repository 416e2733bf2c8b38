"""Ingestion and reports for the staff collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.nested_lookup import nest_matches, nest_pages
from tallymill.operators.ranking import number_rows, value_counts
from tallymill.sources.collection import Collection
from tallymill.sources.json_files import read_json_arrays
from tallymill.sources.tables import TEACHERS_SCHEMA


def load_teachers(spark: SparkSession, input_path: str, path: str) -> Collection:
    """Load JSON arrays of staff into the collection at ``path``, deduplicating by ``id``."""
    collection = Collection(spark, path, TEACHERS_SCHEMA, key="id")
    collection.insert(read_json_arrays(spark, input_path, TEACHERS_SCHEMA))
    return collection


def with_rejection_counts(collection: Collection) -> DataFrame:
    """Return each stored teacher with the count of ``rejected`` documents for that ID."""
    counts_df = (
        collection.rejected().groupBy("id").agg(F.sum("copies").alias("rejected"))
    )
    return collection.documents().join(counts_df, "id", "left").fillna(0, "rejected")


def count_by_name(teachers_df: DataFrame) -> DataFrame:
    """Count documents per full name, sorted by count descending.

    A count above one indicates duplicates or different people with the same name.
    """
    counts_df = value_counts(teachers_df, ["full_name"], "documents")
    return counts_df.orderBy(F.desc("documents"), "full_name")


def sort_by_name(teachers_df: DataFrame) -> DataFrame:
    """Assign each teacher a row number, ``seq``, in descending name order."""
    return number_rows(
        teachers_df.select("id", "full_name"), "seq", [F.desc("full_name"), "id"]
    )


def count_by_position(teachers_df: DataFrame) -> DataFrame:
    """Count employments per position and rank the positions by count descending."""
    counts_df = value_counts(
        _explode_positions(teachers_df), ["position"], "employments"
    )
    ranked_df = number_rows(
        counts_df, "rank", [F.desc("employments"), F.asc_nulls_last("position")]
    )
    return ranked_df.select("position", "employments", F.col("rank").cast("int"))


def with_courses(teachers_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """Add a ``related_courses`` array to each teacher, sorted by course title."""
    return nest_matches(
        teachers_df, courses_df, "id", "related_courses", ["course", "full_name"]
    )


def with_course_pages(
    teachers_df: DataFrame, courses_df: DataFrame, page_size: int = 20
) -> DataFrame:
    """Like :func:`with_courses`, but paginate course lists that may be too large for one row."""
    order_by = ["course", "full_name"]
    return nest_pages(
        teachers_df, courses_df, "id", "related_courses", page_size, order_by
    )


def compute_position_course_load(
    teachers_df: DataFrame, courses_df: DataFrame
) -> DataFrame:
    """Count the staff, teaching staff and courses taught for each position."""
    # Deduplicate and pre-aggregate so the join yields one row per (teacher, position) pair.
    course_counts_df = value_counts(courses_df, ["id"], "given")
    holders_df = (
        _explode_positions(teachers_df).distinct().join(course_counts_df, "id", "left")
    )
    return holders_df.groupBy("position").agg(
        F.count("*").alias("holders"),
        F.count("given").alias("teaching_holders"),
        F.zeroifnull(F.sum("given")).alias("courses"),
    )


def _explode_positions(teachers_df: DataFrame) -> DataFrame:
    return teachers_df.select("id", F.explode("employments.position").alias("position"))
