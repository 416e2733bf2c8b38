"""Run DuckDB queries against a single Parquet table."""

import duckdb
import pyarrow.parquet as pq


def rows_from_sql(data_dir, table: str, sql: str) -> list[tuple]:
    """Run ``sql`` against ``table`` from ``data_dir`` and return the result rows."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return duckdb.connect().register(table, arrow_table).sql(sql).fetchall()
