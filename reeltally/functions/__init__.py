"""Column expressions used by every job; all are native Spark expressions."""

from reeltally.functions.scalars import (
    capture_date,
    counter,
    duration_seconds,
    duration_supported,
    format_instant,
    handle_key,
    lookback,
    parse_instant,
    strip_whitespace,
    utc_week_start,
)
