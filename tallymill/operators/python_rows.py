"""Stream the rows of each partition through a Python generator."""

import math
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.sources.records import arrow_schema, as_struct_type, record_batch

ROWS_PER_BATCH = 10_000


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType | str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Apply ``func`` to each partition of ``df``, returning a DataFrame with the given ``schema``.

    Rows are transferred to and from Python in Arrow batches, with one batch in memory at a time.
    Rows, structs and arrays are all passed as tuples.
    """
    schema = as_struct_type(schema).toNullable()
    batch_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches = (
            zip(*map(_to_python_values, batch.columns), strict=True)
            for batch in batches
        )
        output_rows = func(chain.from_iterable(row_batches))
        while records := list(islice(output_rows, rows_per_batch)):
            yield record_batch(records, batch_schema)

    return df.mapInArrow(process_partition, schema)


def _to_python_values(column: pa.Array) -> list:
    values = column.to_pylist()
    if pa.types.is_nested(column.type) or pa.types.is_floating(column.type):
        return [_to_group_key(value) for value in values]
    return values


def _to_group_key(value: Any) -> Any:
    """Make ``value`` hashable and normalize NaNs to one object, to match Spark's grouping."""
    if isinstance(value, dict):
        return tuple(map(_to_group_key, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_group_key, value))
    return math.nan if isinstance(value, float) and math.isnan(value) else value
