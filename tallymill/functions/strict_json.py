"""Strict JSON parsing that requires the input to be exactly one valid value.

``from_json`` ignores trailing text and returns partial results on errors. To detect both, the input
is wrapped in an array and followed by a sentinel: its own hash, which it cannot feasibly contain.
Parsing exactly those two elements confirms that the entire input was a single value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.slice(
        F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` using ``schema_ddl``; return null unless it is a single UTF-8 JSON object."""
    text = F.try_validate_utf8(text)
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    schema = StructType.fromDDL(f"{schema_ddl}, _seal bigint")

    def unwrap(values: Column) -> Column:
        return F.when(
            F.get(values, 1)["_seal"] == sentinel, F.get(values, 0).dropFields("_seal")
        )

    # Bind the parsed array to a lambda argument so it is evaluated only once.
    return F.transform(
        F.array(F.from_json(wrapped, ArrayType(schema), STRICT_JSON_OPTIONS)), unwrap
    )[0]
