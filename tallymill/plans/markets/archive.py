"""Read and write market data: daily Parquet datasets of quotes and a CSV of listed companies."""

import calendar
import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import decimal_number
from tallymill.functions.paths import top_folder
from tallymill.functions.text import empty_to_null
from tallymill.functions.times import month_first_date
from tallymill.sources.csv_files import CsvLayout
from tallymill.sources.folders import (
    relative_key,
    matching_paths,
    read_or_empty,
    replace_output,
    require_folder,
)
from tallymill.sources.scratch import materialize, write_table
from tallymill.sources.tables import OPTION_QUOTES_SCHEMA

logger = logging.getLogger(__name__)

MARKETS_CSV = CsvLayout(keep_empty_text=True)
# Maps each column name to its CSV header. The column name itself is also accepted as a header.
MARKET_HEADERS = {
    "ticker": "Ticker",
    "sector": "Sector",
    "industry": "Industry",
    "country": "Country",
    "market_cap": "Market Cap",
}
# Partition value for quotes without a valid date. It never matches a year's glob pattern.
QUARANTINE = "quarantine"


def quote_date() -> Column:
    """Parse a raw quote's trading date, returning null unless it is a valid ``MM/dd/yyyy``."""
    return month_first_date(F.col("date"))


def read_markets(spark: SparkSession, path: str) -> DataFrame:
    """Read the listed companies from CSV by header name, raising if a column is missing."""
    records = MARKETS_CSV.read_fields(spark, path).filter("NOT is_header")
    columns = (
        F.when(_header_position(name) > 0, _field(name))
        .otherwise(F.raise_error(F.concat("file", F.lit(f" has no column {header}"))))
        .alias(name)
        for name, header in MARKET_HEADERS.items()
    )
    market_cap = F.col("market_cap").try_cast("double")
    return materialize(
        records.select(*columns).withColumn("market_cap", market_cap), "markets"
    )


def import_markets(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Import CSV files with varying schemas into ``<output>/markets`` and return the table.

    Missing columns, empty strings and market caps that are not finite numbers become null.
    ``<output>/columns`` reports the ``absent`` and ``unknown`` columns of each file.
    """
    records = materialize(MARKETS_CSV.read_fields(spark, path), "listings")
    missing_headers = (
        F.when(_header_position(name) == 0, header)
        for name, header in MARKET_HEADERS.items()
    )
    known_headers = F.lit([*MARKET_HEADERS, *MARKET_HEADERS.values()])
    schema_report = records.filter("is_header").select(
        "file",
        F.array_compact(F.array(*missing_headers)).alias("absent"),
        F.array_except(F.array_compact("header"), known_headers).alias("unknown"),
    )
    replace_output(schema_report, f"{output}/columns")
    columns = (empty_to_null(_field(name)).alias(name) for name in MARKET_HEADERS)
    markets = records.filter("NOT is_header").select(*columns)
    market_cap = decimal_number(F.trim("market_cap"))
    return write_table(
        markets.withColumn("market_cap", market_cap), f"{output}/markets"
    )


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read quotes from a Parquet path or glob using the declared schema."""
    return (
        spark.read.schema(OPTION_QUOTES_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def write_daily_datasets(quotes: DataFrame, archive_path: str) -> None:
    """Replace ``archive`` with one dataset ``day=yyyyMMdd`` per day, plus ``day=quarantine``."""
    day = F.coalesce(F.date_format(quote_date(), "yyyyMMdd"), F.lit(QUARANTINE))
    # Rebalance so that small partitions get one file and skewed ones are split across tasks.
    rebalanced = quotes.withColumn("day", day).hint("rebalance", "day")
    replace_output(rebalanced, archive_path, partition_by="day")


def read_year(spark: SparkSession, archive_path: str, year: int) -> DataFrame:
    """Read one year of :func:`write_daily_datasets` output without opening other partitions."""
    require_folder(spark, archive_path)
    year_glob = f"{archive_path}/day={year:04d}*"
    return read_or_empty(
        spark, lambda: read_quotes(spark, year_glob), OPTION_QUOTES_SCHEMA
    )


def read_for_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read with :func:`read_year` if ``path`` is partitioned by day; otherwise read all quotes."""
    if matching_paths(spark, f"{path}/day=*"):
        return read_year(spark, path, year)
    return read_quotes(spark, path)


def import_datasets(
    spark: SparkSession, source_dir: str, name_pattern: str, table: str
) -> list[str]:
    """Import the datasets in ``source_dir`` that match ``name_pattern`` into ``table``.

    The pattern must match the whole name, with ``*`` as the only wildcard. Each dataset overwrites
    its own partition, even if it is now empty; other partitions are preserved. Returns the
    imported names and logs a warning if there are none.
    """
    require_folder(spark, source_dir)
    path_glob = f"{source_dir}/" + re.sub(r"([\\?\[\]{}])", r"\\\1", name_pattern)
    names = [path.rpartition("/")[2] for path in matching_paths(spark, path_glob)]
    if not names:
        logger.warning("No dataset matches %r; nothing was imported", name_pattern)
        return names
    quotes = read_quotes(spark, path_glob).withColumn(
        "dataset", top_folder(relative_key(spark, source_dir))
    )
    quotes.write.save(
        table, "parquet", "overwrite", "dataset", partitionOverwriteMode="dynamic"
    )
    non_empty_names = {
        name for (name,) in quotes.select("dataset").distinct().collect()
    }
    escape = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    )
    for name in set(names) - non_empty_names:
        replace_output(
            quotes.drop("dataset").limit(0), f"{table}/dataset={escape(name)}"
        )
    return names


def read_imported(spark: SparkSession, table: str) -> DataFrame:
    """Read the quotes written by :func:`import_datasets`, including their ``dataset`` name."""
    schema = f"{OPTION_QUOTES_SCHEMA}, dataset string"
    quotes = read_or_empty(
        spark, lambda: spark.read.schema(schema).parquet(table), schema
    )
    return quotes.select("dataset", *quotes.columns[:-1])


def filter_quotes_by_year(quotes: DataFrame, year: int) -> DataFrame:
    """Return the quotes with a valid date in ``year``."""
    # An IN list avoids parsing every date and lets predicate pushdown skip row groups.
    date_literals = (
        f"'{month:02d}/{day:02d}/{year:04d}'"
        for month in range(1, 13)
        for day in range(1, calendar.monthrange(year, month)[1] + 1)
    )
    return quotes.filter(f"date IN ({', '.join(date_literals)})")


def compute_monthly_coverage(quotes: DataFrame) -> DataFrame:
    """Summarize one year's quotes by month: quote count, trading days, and first and last date."""
    daily_counts = quotes.groupBy("date").count().withColumn("date", quote_date())
    return daily_counts.groupBy(F.month("date").alias("month")).agg(
        F.sum("count").alias("quotes"),
        F.count("*").alias("trading_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _header_position(name: str) -> Column:
    """Return the 1-based position of column ``name`` in a record's header, or 0 if missing."""
    return F.greatest(
        *(F.array_position("header", alias) for alias in (name, MARKET_HEADERS[name]))
    )


def _field(name: str) -> Column:
    return F.get("fields", (_header_position(name) - 1).cast("int"))
