"""Scalar column functions.

All of these compile to JVM expressions inside whole-stage code generation; no
Python runs per row.  They assume the session time zone is UTC (see
``reeltally.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 durations the snapshot accepts: P, optional weeks, optional days, then
# optionally T with hours, minutes and (possibly fractional) seconds.
DURATION_PATTERN = (
    r"^P(?:({n})W)?(?:({n})D)?(?:T(?:({n})H)?(?:({n})M)?(?:({n})(?:\.\d+)?S)?)?\z"
).replace("{n}", r"0*\d{1,12}")  # longer numbers would not fit a BIGINT of seconds
INSTANT_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
# Seconds per week, day, hour, minute and second, matching the pattern's groups.
DURATION_WEIGHTS = (604800, 86400, 3600, 60, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_supported(text) -> Column:
    """True when ``text`` is a duration of the supported form with at least one part.

    ``P`` alone and ``PT`` alone carry no part and are not supported; ``P0D`` is.
    """
    t = _col(text)
    return t.rlike(DURATION_PATTERN) & t.rlike(r"\d") & ~t.endswith("T")


def duration_seconds(text, strict: bool = True) -> Column:
    """ISO-8601 duration text to whole seconds; the fraction of seconds is dropped.

    NULL or empty text gives 0.  Unsupported text (years, months, signs, junk)
    raises an error when ``strict``; otherwise it gives NULL.
    """
    t = _col(text)
    total = F.lit(0).cast("long")
    for group, weight in enumerate(DURATION_WEIGHTS, start=1):
        part = F.regexp_extract(t, DURATION_PATTERN, group)
        total = total + F.coalesce(part.try_cast("long"), F.lit(0)) * F.lit(weight)
    bad = F.concat(F.lit("unsupported ISO-8601 duration: "), t)
    fallback = F.raise_error(bad).cast("long") if strict else F.lit(None).cast("long")
    return (
        F.when(t.isNull() | (t == ""), F.lit(0).cast("long"))
        .when(duration_supported(t), total)
        .otherwise(fallback)
    )


def counter(text) -> Column:
    """Quoted integer counter to BIGINT; an absent counter or block gives 0."""
    t = _col(text)
    parsed = t.try_cast("long")
    bad = F.concat(F.lit("counter is not an integer: "), t)
    return F.when(t.isNull(), F.lit(0).cast("long")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(bad).cast("long"))


def parse_instant(text, what: str = "timestamp") -> Column:
    """ISO-8601 text with ``Z`` or an offset, optional fraction, to an instant.

    NULL stays NULL; text that does not parse, or lacks a date, a time or a
    zone, fails the job instead of becoming NULL, whatever the session's ANSI
    setting.
    """
    t = _col(text)
    parsed = F.when(t.rlike(INSTANT_PATTERN), t.try_cast("timestamp"))
    bad = F.concat(F.lit(f"cannot parse {what}: "), t)
    return F.when(t.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(bad).cast("timestamp"))


def format_instant(ts) -> Column:
    """Instant as whole-second UTC text, e.g. ``2024-06-30T01:00:04Z``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def capture_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def lookback(ts, days: int = 0, hours: int = 0) -> Column:
    """Instant minus a fixed interval."""
    return _col(ts) - F.make_dt_interval(F.lit(days), F.lit(hours))


def strip_whitespace(text) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def handle_key(text) -> Column:
    """Normalised channel handle: trimmed, one leading '@' removed, lower case."""
    return F.lower(F.regexp_replace(strip_whitespace(text), r"^@", ""))


def utc_week_start(ts) -> Column:
    """Monday on or before the UTC date of an instant."""
    return F.to_date(F.date_trunc("week", _col(ts)))
