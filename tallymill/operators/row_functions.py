"""Row-wise Python UDFs built from user-supplied functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallymill.functions.numbers import measurement
from tallymill.sources.records import as_struct_type


@dataclass(frozen=True)
class RowFunction:
    """A Python function with its input columns (``inputs``) and DDL output schema (``results``).

    The function returns a single value for one output column, and a tuple or None for several.
    Float inputs are passed as doubles; both null and NaN are passed as None.
    """

    function: Callable[..., Any]
    inputs: Sequence[str]
    results: str


def apply_row_functions(df: DataFrame, *functions: RowFunction) -> DataFrame:
    """Add the outputs of ``functions`` as named columns, in one Arrow round trip to Python."""
    new_columns: dict[str, Column] = {}
    for function in functions:
        schema = as_struct_type(function.results)
        has_one_field = len(schema) == 1
        udf = F.udf(
            function.function,
            schema[0].dataType if has_one_field else schema,
            useArrow=True,
        )
        result = udf(*(_input_column(df, name) for name in function.inputs))
        new_columns |= {
            name: result if has_one_field else result[name] for name in schema.names
        }
    return df.withColumns(new_columns)


def _input_column(df: DataFrame, name: str) -> Column:
    is_float = isinstance(df.schema[name].dataType, FloatType | DoubleType)
    return measurement(name) if is_float else F.col(name)
