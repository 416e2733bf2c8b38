"""Build small DataFrames from in-memory Python records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(as_struct_type(schema))


def record_batch(records: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert ``records`` to an Arrow batch. Values must follow the field order of ``schema``."""
    columns = zip(*records, strict=True) if records else [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def from_records(
    spark: SparkSession, records: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal records.

    Passing them as Arrow embeds them in the query plan, so no Python worker is needed to read them
    and the optimizer has accurate size statistics.
    """
    schema = as_struct_type(schema)
    batch = record_batch(records, arrow_schema(schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), schema)
