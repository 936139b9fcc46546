"""Date expressions that are independent of the session time zone.

``to_timestamp``, ``date_trunc`` and ``date_format`` all use the session time zone, so they shift
timestamps that fall into a daylight-saving gap. Casts to and from ``TIMESTAMP_NTZ`` do not.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import extract_full_match, padded_pattern
from tillhouse.tables import DAY, TEXT, TIME

_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_MONTH_FIRST_PATTERN = padded_pattern(r"(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)")


def parse_export_time(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm``; null if malformed or invalid."""
    reordered = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4:00")
    month_first = F.when(F.col(text).rlike(_MONTH_FIRST_PATTERN), reordered)
    return F.coalesce(
        extract_full_match(text, f"({_YEAR_FIRST_PATTERN})"), month_first
    ).try_cast(TIME)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss+00:00``."""
    return F.concat(timestamp.cast(TEXT), F.lit("+00:00"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse the output of ``format_utc_timestamp``, returning null for anything else."""
    without_offset = F.substring_index(text, "+", 1)
    return F.when(
        text.rlike(rf"^{_YEAR_FIRST_PATTERN}\+00:00\z"), without_offset
    ).try_cast(TIME)


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(F.col(column).cast(DAY), "month")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal via a string, as Spark would read a ``datetime`` as local time."""
    return F.lit(timestamp.isoformat()).cast(TIME)
