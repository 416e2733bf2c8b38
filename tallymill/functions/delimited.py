"""Column expressions for parsing a single CSV line.

A field starting with a double quote may contain commas and extends to its closing quote, or to the
end of a truncated line. Splitting and unquoting are separate steps so that jobs only unquote the
fields they read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'


def split_raw_fields(line: Column) -> Column:
    """Split ``line`` into an array of fields, preserving their order and quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes inside them."""
    quoted_text = F.regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    after_closing_quote = F.substr(field, F.length(quoted_text) + 3)
    value = F.concat(
        F.replace(quoted_text, F.lit('""'), F.lit('"')), after_closing_quote
    )
    return F.when(field.startswith('"'), value).otherwise(field)
