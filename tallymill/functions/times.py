"""Strict date parsing and UTC calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def month_first_date(text: Column) -> Column:
    """Parse a strict ``MM/dd/yyyy`` date; return null for other formats or invalid dates."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(r"\A\d\d/\d\d/\d{4}\z"), iso_date.try_cast("date"))


def millisecond_timestamp(text: Column) -> Column:
    """The UTC instant written exactly as ``yyyy-MM-dd HH:mm:ss.SSS``; otherwise null."""
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z")
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; return null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))
