"""Streaming upserts of incoming puts into a cell table."""

from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import CELL_PUTS_SCHEMA
from tallymill.streaming.feed import Feed


def apply_puts(feed: Feed, table: KeyedTable) -> StreamingQuery:
    """Upsert each batch of puts into a cell table. A late put never overwrites a newer version."""
    return feed.consume(feed.arrivals(table.spark, CELL_PUTS_SCHEMA), table.upsert)
