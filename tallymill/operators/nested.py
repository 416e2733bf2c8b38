"""Flatten and inspect nested columns."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallymill.functions.text import quote_identifier

# Path to a nested value. Each segment is a struct field name, or None for array elements.
_FieldPath = tuple[str | None, ...]


def flatten_structs(df: DataFrame, prefix: str | None = None) -> DataFrame:
    """Flatten each struct column by one level into ``<parent>_<field>`` columns.

    Non-struct columns come first and arrays are unchanged. If given, ``prefix`` replaces the parent
    names. Raises ``ValueError`` on a column name collision.
    """
    flat_cols, nested_cols = [], []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            nested_cols += [
                (f"{prefix or field.name}_{name}", _quoted_col(field.name)[name])
                for name in field.dataType.names
            ]
        else:
            flat_cols.append((field.name, _quoted_col(field.name)))
    name_counts = Counter(name.lower() for name, _ in flat_cols + nested_cols)
    if collisions := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"Flattening would give several columns the same name: {collisions}"
        )
    return df.select(*(column.alias(name) for name, column in flat_cols + nested_cols))


def unnest(df: DataFrame, *array_cols: str) -> DataFrame:
    """Explode each of ``array_cols`` in order. Rows with an empty array are dropped."""
    for name in array_cols:
        df = df.withColumn(name, F.explode(name))
    return df


def find_populated_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``data_type`` of each leaf field with at least one non-null value.

    Paths look like ``items[].likes.count``. The schema alone is not enough, because schema
    inference also includes fields that are always null or empty, typing them as strings.
    """
    leaves = [
        F.struct(
            F.lit(
                field.name
                + "".join(
                    "[]" if segment is None else f".{segment}" for segment in path
                )
            ),
            F.lit(data_type.simpleString()),
            F.bool_or(_has_value(_quoted_col(field.name), path)),
        )
        for field in df.schema
        for path, data_type in _iter_leaf_fields(field.dataType)
    ]
    leaf_array = F.array(*leaves).cast(
        "array<struct<path: string, data_type: string, held: boolean>>"
    )
    return (
        df.agg(leaf_array.alias("leaves"))
        .select(F.inline("leaves"))
        .filter("held")
        .drop("held")
    )


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def _iter_leaf_fields(
    data_type: DataType, path: _FieldPath = ()
) -> Iterator[tuple[_FieldPath, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, (*path, None))
    else:
        yield path, data_type


def _has_value(column: Column, path: _FieldPath) -> Column:
    if not path:
        return column.isNotNull()
    if path[0] is None:
        return F.exists(column, lambda element: _has_value(element, path[1:]))
    return _has_value(column[path[0]], path[1:])
