"""Staff and timetable queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.search import search_russian_names, search_words
from tallymill.plans.staff import teachers, timetable
from tallymill.sources.tables import read_table


def teacher_name_search(
    spark: SparkSession, data_dir: str, text: str = "вельмаров Дорвецкий"
) -> DataFrame:
    """Return teachers whose name contains any word in ``text`` (case-insensitive)."""
    return search_words(
        _read_teachers(spark, data_dir).select("id", "full_name"), "full_name", text
    )


def teacher_name_search_stemmed(
    spark: SparkSession, data_dir: str, text: str = "о Вельмарове и Дорвецком"
) -> DataFrame:
    """Return teachers named in the Russian ``text``, ignoring grammatical case and gender."""
    names_df = _read_teachers(spark, data_dir).select("id", "full_name")
    return search_russian_names(names_df, "full_name", text)


def teacher_mention_search(
    spark: SparkSession, data_dir: str, text: str = "о Жилавце и Тумрёновой"
) -> DataFrame:
    """Search orders and notices for mentions of the people named in the Russian ``text``."""
    return search_russian_names(
        read_table(spark, data_dir, "teacher_mentions"), "full_name", text
    )


def teacher_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per full name, sorted by count descending."""
    return teachers.count_by_name(_read_teachers(spark, data_dir))


def teachers_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all teachers with row numbers assigned in descending name order."""
    return teachers.sort_by_name(_read_teachers(spark, data_dir))


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employments per position and rank the positions by that count."""
    return teachers.count_by_position(_read_teachers(spark, data_dir))


def teachers_with_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher document with a nested array of its courses."""
    return teachers.with_courses(
        _read_teachers(spark, data_dir), _read_courses(spark, data_dir)
    )


def teacher_course_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher document with its nested courses, paginated at 20 per row."""
    return teachers.with_course_pages(
        _read_teachers(spark, data_dir), _read_courses(spark, data_dir)
    )


def teacher_course_lookup(
    spark: SparkSession, data_dir: str, text: str = "Вельмаров"
) -> DataFrame:
    """Return teachers whose name contains any word in ``text``, with their nested courses."""
    matched_df = search_words(_read_teachers(spark, data_dir), "full_name", text)
    return teachers.with_courses(matched_df, _read_courses(spark, data_dir))


def position_course_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses taught by the staff in each position."""
    return teachers.compute_position_course_load(
        _read_teachers(spark, data_dir), _read_courses(spark, data_dir)
    )


def timetable_busiest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five time slots with the most classes."""
    return timetable.find_busiest_slots(read_table(spark, data_dir, "timetable"))


def _read_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teachers")


def _read_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "courses")
