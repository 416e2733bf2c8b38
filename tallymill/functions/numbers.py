"""Numeric parsing for sensor readings and text files. Non-numeric values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "NaN", "Infinity", "1d" and hexadecimal notation.
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def measurement(column: Column | str) -> Column:
    """Cast ``column`` to double and replace NaN with null so aggregates and comparisons skip it."""
    value = F.col(column) if isinstance(column, str) else column
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def decimal_number(text: Column) -> Column:
    """Parse a finite double with optional sign, fraction and exponent; return null if invalid."""
    value = F.when(text.rlike(_DECIMAL), text).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)
