"""Parse raw CSV lines. Each line is one record, so a malformed line cannot corrupt the next."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.delimited import split_raw_fields, unquote
from tallymill.functions.numbers import decimal_number
from tallymill.functions.text import empty_to_null, strip

# Field names for each file type, in column order.
REVIEW_FIELDS = ("review", "rating")
COIN_FIELDS = (
    "coin",
    "symbol",
    "price",
    "change_1h",
    "change_24h",
    "change_7d",
    "volume",
    "market_cap",
    "date",
)
GAME_FIELDS = (
    "sales_rank",
    "name",
    "platform",
    "year",
    "genre",
    "publisher",
    "na_sales",
    "eu_sales",
    "jp_sales",
    "other_sales",
    "global_sales",
)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header row (``line_no`` 1) of each file."""
    return lines.filter(F.col("line_no") != 1)


def parse_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse lines into ``file_name`` and one string column per field; missing fields are null."""
    split_lines = lines.select(
        "file_name", split_raw_fields(F.col("line")).alias("fields")
    )
    fields = (
        unquote(F.get("fields", index)).alias(name)
        for index, name in enumerate(field_names)
    )
    return split_lines.select("file_name", *fields)


def reviews(lines: DataFrame) -> DataFrame:
    """Parse hotel reviews. ``rating`` is the raw string, or null if empty."""
    return parse_fields(lines, REVIEW_FIELDS).withColumn(
        "rating", empty_to_null(F.col("rating"))
    )


def coins(lines: DataFrame) -> DataFrame:
    """Parse ``coin``, ``date`` and 24-hour ``volume`` (null unless a finite number)."""
    return parse_fields(lines, COIN_FIELDS).select(
        "file_name",
        strip(F.col("coin")).alias("coin"),
        empty_to_null(strip(F.col("date"))).alias("date"),
        decimal_number(strip(F.col("volume"))).alias("volume"),
    )


def games(lines: DataFrame) -> DataFrame:
    """Parse each game's ``name``, ``platform`` and ``jp_sales`` (null unless a finite number)."""
    return parse_fields(lines, GAME_FIELDS).select(
        empty_to_null(F.col("name")).alias("name"),
        empty_to_null(F.col("platform")).alias("platform"),
        decimal_number(strip(F.col("jp_sales"))).alias("jp_sales"),
    )
