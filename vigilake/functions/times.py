"""Timestamp arithmetic independent of the session time zone.

Timestamps are ``timestamp_ntz`` values in UTC. ``date_trunc``, ``date_format`` and
``unix_timestamp`` convert such values through the session time zone, shifting any that fall in a
daylight-saving gap. These expressions avoid that conversion.
"""

import re

from vigilake.functions.sqltext import literal
from vigilake.functions.text import full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    + f"(?:Z|{_OFFSET_PATTERN})?"
)

# Midnight on a Monday before any valid timestamp, so bucket indexes are never negative and weekly
# buckets start on Monday.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval_literal(seconds: int) -> str:
    """Format a number of seconds as an interval literal."""
    return f"INTERVAL '{int(seconds)}' SECOND"


def timestamp_literal(timestamp: object) -> str:
    """Format a ``datetime`` or ISO string as a ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ {literal(str(timestamp))}"


def to_utc(local_time: str, zone: str) -> str:
    """Convert a local ``timestamp_ntz`` in ``zone`` (an offset or region ID) to UTC."""
    if zone == "UTC":
        return local_time
    if re.fullmatch(_OFFSET_PATTERN, zone):
        return f"({local_time} - INTERVAL '{zone}' HOUR TO MINUTE)"
    return f"convert_timezone({literal(zone)}, 'Z', {local_time})"


def parse_utc_timestamp(text: str, zone: str = "UTC") -> str:
    """Parse an ISO timestamp string and convert it to UTC; return null if it is invalid.

    A ``Z`` or offset suffix takes precedence; otherwise the value is interpreted in ``zone``. The
    suffix is stripped before the cast to avoid a time zone lookup for every row.
    """
    return f"""CASE WHEN {full_match(text, _TIMESTAMP_PATTERN)} THEN CASE
        WHEN endswith({text}, 'Z') THEN try_cast(substring_index({text}, 'Z', 1) AS timestamp_ntz)
        WHEN substr({text}, -6, 1) IN ('+', '-')
            THEN try_cast(left({text}, length({text}) - 6) AS timestamp_ntz)
                 - try_cast(substr({text}, -6) AS interval hour to minute)
        ELSE {to_utc(f"try_cast({text} AS timestamp_ntz)", zone)} END END"""


def instant_to_utc(instant: str) -> str:
    """Convert a ``timestamp`` in the session time zone to a UTC ``timestamp_ntz``."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({instant}))"


def time_bucket_index(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the clock-aligned time bucket containing the timestamp."""
    return f"(({timestamp} - {_ORIGIN}) DIV {interval_literal(bucket_seconds)})"


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> str:
    """Return the start time of a bucket indexed by :func:`time_bucket_index`."""
    return f"({_ORIGIN} + {interval_literal(bucket_seconds)} * ({bucket_index}))"


def floor_time(timestamp: str, bucket_seconds: int) -> str:
    """Round a timestamp down to the start of its clock-aligned time bucket."""
    return time_bucket_start(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def seconds_between(start: str, end: str) -> str:
    """Return the exact, possibly negative, number of seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS decimal(18, 6))"


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({day}, weekday({day}))"


def format_iso_timestamp(timestamp: str) -> str:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits unless they are all zero."""
    text = f"replace(CAST({timestamp} AS string), ' ', 'T')"
    return f"if(contains({text}, '.'), rpad({text}, 26, '0'), {text})"
