"""Raw log records cut into fields.

A line reads ``[I 2023-01-05 08:00:00.123 Hub base:757] User logged in: ann`` or is free text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import WHITE_SPACE_CLASS, empty_to_null, strip

HEADER_FIELDS = ("head", "timestamp", "service", "event_type", "event_code")
# The warehouse's name for each field of the printed pod metadata.
POD_FIELDS = {"img": "container_image", "hub": "pod_name", "host": "host"}

_TOKEN = rf"[^{WHITE_SPACE_CLASS}\]]+"
_TYPE_AND_CODE = rf"[^{WHITE_SPACE_CLASS}\]:]*:[^{WHITE_SPACE_CLASS}\]:]*"


def with_line_fields(records: DataFrame) -> DataFrame:
    """Add the five header fields and ``message`` to records with a ``log`` column.

    The header is the text after the first ``[`` up to the next ``]``. It is valid if its fifth
    token holds a colon. Otherwise the header fields are empty and the message is the whole line.
    The message is cut as if the header opened the line, so text before the ``[`` shifts it.
    """
    origin = F.col("_origin")
    valid = origin != ""
    timestamp = F.concat(_header_token(1), F.lit(" "), _header_token(2))
    header_length = F.length(F.regexp_extract("log", r"\[([^\]]*)", 1))
    fields = {
        "head": F.when(valid, _header_token(0)).otherwise(""),
        "timestamp": F.when(valid, timestamp).otherwise(""),
        "service": F.when(valid, _header_token(3)).otherwise(""),
        "event_type": F.substring_index(origin, ":", 1),
        "event_code": F.substring_index(origin, ":", -1),
        "message": F.when(valid, strip(F.substr("log", header_length + 3))).otherwise(
            F.col("log")
        ),
    }
    found = F.coalesce(_header_token(4, _TYPE_AND_CODE), F.lit(""))
    return records.withColumn("_origin", found).withColumns(fields).drop("_origin")


def with_pod_fields(records: DataFrame) -> DataFrame:
    """Add ``img``, ``hub`` and ``host`` to records with printed metadata in ``kubernetes``."""
    return records.withColumns(
        {name: _extract_quoted_value(key) for name, key in POD_FIELDS.items()}
    )


def _header_token(position: int, pattern: str = _TOKEN) -> Column:
    """What ``pattern`` matches at the start of a header token, counted from 0; else empty text.

    Each field has its own expression, so that a job pays only for the fields that it reads.
    """
    earlier = (
        rf"\A[^\[]*\[[{WHITE_SPACE_CLASS}]*"
        + f"{_TOKEN}[{WHITE_SPACE_CLASS}]+" * position
    )
    return F.regexp_extract("log", f"{earlier}({pattern})", 1)


def _extract_quoted_value(key: str) -> Column:
    """The first single-quoted text after ``key=``, even if it belongs to a later key."""
    # The opening quote is captured too, to tell an empty value from a missing one. The group is
    # optional so that the search ends at the first ``key=`` instead of rescanning from each.
    quoted = F.regexp_extract("kubernetes", f"{key}=[^']*('[^']*)?", 1)
    return F.substr(empty_to_null(quoted), F.lit(2))
