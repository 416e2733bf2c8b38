"""Streaming aggregation of per-option totals from incoming quote files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.markets.totals import TOTALS_SCHEMA, add_up, compute_contributions
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import OPTION_QUOTES_SCHEMA
from tallymill.streaming.feed import Feed


def option_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of quote counts and traded volume per option."""
    return KeyedTable(spark, path, TOTALS_SCHEMA, add_up, sort_by=("option_symbol",))


def track_option_totals(feed: Feed, table: KeyedTable) -> StreamingQuery:
    """Add each batch of quotes to the totals in ``table``."""
    return feed.consume(
        compute_contributions(feed.arrivals(table.spark, OPTION_QUOTES_SCHEMA)),
        table.upsert,
    )
