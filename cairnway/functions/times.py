"""Timestamp arithmetic, parsing and formatting in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_EXTENDED_ZONE_PATTERN = r"Z|[+-]\d\d:\d\d"
_ISO_ZONE_PATTERN = r"Z|[+-]\d\d(:?\d\d)?"
_ISO_DATETIME_PATTERN = rf"(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_ISO_ZONE_PATTERN})?"


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def _utc_timestamp_ntz_sql(timestamp: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"CAST({_utc_timestamp_ntz_sql(timestamp)} AS date)")


def format_utc_time(timestamp: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    return expr(
        f"substring_index(CAST({_utc_timestamp_ntz_sql(timestamp)} AS string), '.', 1)"
    )


def format_iso_time(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, preserving fractional seconds."""
    return expr(
        f"replace(CAST({_utc_timestamp_ntz_sql(timestamp)} AS string), ' ', 'T') || 'Z'"
    )


def parse_time(text: str, short_zones: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if it is invalid.

    With `short_zones`, also accept offsets such as `+02` and `+0200`.
    """
    zone_pattern = _ISO_ZONE_PATTERN if short_zones else _EXTENDED_ZONE_PATTERN
    return expr(
        rf"""try_cast(CASE WHEN {text} RLIKE r'^{_DATETIME_PATTERN}({zone_pattern})\z' THEN {text}
                           WHEN {text} RLIKE r'^{_DATETIME_PATTERN}\z' THEN {text} || 'Z' END AS timestamp)"""
    )


def parse_iso_time(text: str) -> Column:
    """Parse like `parse_time`, but also accept omitted separators, omitted seconds and a decimal comma."""
    normalized = rf"replace(regexp_replace({text}, r'^{_ISO_DATETIME_PATTERN}\z', r'$1-$2-$3T$4:$5:$6.$7\0$8'), ':.', ':00.')"
    fallback_text = (
        rf"if({text} RLIKE r'^{_ISO_DATETIME_PATTERN}\z', {normalized}, NULL)"
    )
    return coalesce(
        parse_time(text, short_zones=True), parse_time(fallback_text, short_zones=True)
    )
