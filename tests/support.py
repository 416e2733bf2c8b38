"""Helpers for comparing Spark results with DuckDB results and literal rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, converting timestamps to naive UTC and nested values to tuples."""
    table = _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return the result rows."""
    return collect_rows(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert the rows match, including duplicates, in any order and within float tolerance."""
    left, right = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    actual = _strip_timezones(df.toArrow())
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``read_counter`` increases by 1 each time a job reads a row."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_ids = (
        df.select(F.spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, float)]
    return exact_key, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
