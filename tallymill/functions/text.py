"""Text tokenization, normalization and escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces, plus the separators U+001C to U+001F. U+3000 is
# the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same set for a regex character class. Java matches the property much faster than ranges.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

_TOKEN = f"[^{WHITE_SPACE_CLASS}]+"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tokens(text: Column) -> Column:
    """Tokenize ``text`` on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def ascii_tokens(text: Column) -> Column:
    """Tokenize ``text`` on spaces, tabs, line feeds, carriage returns and form feeds."""
    for separator in "\t\n\r\f":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return split_at_spaces(text)


def split_at_spaces(text: Column) -> Column:
    """Split ``text`` on ASCII spaces, dropping empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def normalize_text(text: Column) -> Column:
    """Replace each run of non-alphanumeric characters with a space and lowercase the result."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def literal_pattern(text: str) -> str:
    """Escape regex metacharacters so that ``text`` is matched literally."""
    return "".join(f"\\{char}" if char in r"\.[]{}()*+?^$|" else char for char in text)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
