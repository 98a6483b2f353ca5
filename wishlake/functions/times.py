"""Helpers for dates and timezone-naive timestamps (``timestamp_ntz``).

Several built-ins, such as ``date_format``, ``date_trunc`` and ``timestampdiff``, convert through the session time
zone, which shifts timestamps that fall in a daylight saving (DST) gap. These helpers do not depend on that time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    floor,
    lit,
    regexp_substr,
    right,
    substring_index,
    timestamp_add,
    to_date,
    trunc,
)

from wishlake.functions.values import as_column

# Time zone of the timestamps written by the crawler and the staging store.
STAGING_ZONE = "America/Sao_Paulo"

_EPOCH = datetime(1970, 1, 1)
_GRAIN_SECONDS = {"second": 1, "minute": 60, "hour": 3600}
_CALENDAR_GRAINS = ("week", "month", "quarter", "year")
TIME_GRAINS = (*_GRAIN_SECONDS, "day", *_CALENDAR_GRAINS)


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC to match the lake's timestamps."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def convert_zone(
    timestamp: Column | str, source: Column | str, target: Column | str
) -> Column:
    """Convert a naive timestamp between time zones, given as names or columns, using their historical rules.

    A timestamp in a DST gap or overlap uses the offset in effect before the transition.
    """
    return convert_timezone(lit(source), lit(target), timestamp)


def extract_zone_offset(text: Column | str, default: str = STAGING_ZONE) -> Column:
    """Extract a timestamp string's trailing ``Z`` or UTC offset (up to 18 hours), falling back to ``default``."""
    offset = regexp_substr(
        right(text, lit(6)), lit(r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))\z")
    )
    return coalesce(offset, lit(default))


def format_timestamp_seconds(timestamp: Column | str) -> Column:
    """Format a naive timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two naive timestamps, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a naive UTC timestamp to Unix epoch seconds, rounding down."""
    return floor(seconds_between(timestamp_ntz_lit(_EPOCH), timestamp)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    return timestamp_add("SECOND", seconds, timestamp_ntz_lit(_EPOCH))


def floor_to_seconds(timestamp: Column | str, interval_seconds: int) -> Column:
    """Floor a naive timestamp to a multiple of ``interval_seconds`` since the Unix epoch."""
    return from_epoch_seconds(
        floor(to_epoch_seconds(timestamp) / interval_seconds) * interval_seconds
    )


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to ``grain``, returning a date for ``day`` and coarser grains. Weeks start on Monday."""
    if grain not in TIME_GRAINS:
        raise ValueError(
            f"Unknown time grain {grain!r}; choose from {', '.join(TIME_GRAINS)}"
        )
    if grain in _GRAIN_SECONDS:
        return floor_to_seconds(timestamp, _GRAIN_SECONDS[grain])
    return to_date(timestamp) if grain == "day" else trunc(to_date(timestamp), grain)
