"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`timestampdiff`, `date_trunc` and `date_format` convert through the session time zone, which shifts
timestamps that fall into a daylight-saving gap. These functions use intervals instead.
"""

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_seconds(timestamp: str) -> str:
    """Convert to whole seconds since 0001-01-01. Never negative, so `div` produces equal-width buckets."""
    return f"CAST({timestamp} - {_EPOCH} AS bigint)"


def from_seconds(seconds: str) -> str:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of `to_seconds`."""
    return f"({_EPOCH} + {seconds} * INTERVAL '1' SECOND)"


def seconds_between(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS bigint)"


def add_seconds(timestamp: str, seconds: int) -> str:
    return f"({timestamp} + INTERVAL '{seconds}' SECOND)"


def day_of(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def format_date(timestamp: str) -> str:
    """Format as yyyy-MM-dd."""
    return f"CAST({day_of(timestamp)} AS string)"


def format_timestamp(timestamp: str) -> str:
    """Format as yyyy-MM-dd HH:mm:ss.SSSSSS, which unlike a pandas timestamp can represent the year 2300."""
    timestamp_str = f"CAST({timestamp} AS string)"
    return f"concat(substr({timestamp_str}, 1, 19), '.', rpad(substr({timestamp_str}, 21), 6, '0'))"
