"""Date and time helpers for TIMESTAMP_NTZ values in UTC. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_part,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    unix_micros,
)

_ISO_EXTENDED = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"

# Regex replacements that normalize other ISO 8601 variants to the format above: the basic format, a time
# without seconds, and a decimal comma.
_ISO_NORMALIZATION_RULES = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"(T\d\d:\d\d)(?=[Z+-])", "$1:00"),
    (",", "."),
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain lit() would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or an offset and convert it to UTC; null for any other input."""
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return to_utc_ntz(regexp_extract(text, _ISO_EXTENDED, 0).try_cast("timestamp"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods (not calendar days) from start to end, truncated toward zero."""
    return date_part(lit("DAY"), end - start).cast("long")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return fractional hours from start to end, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def format_report_date(timestamp: Column) -> Column:
    """Format a date for reports, e.g. 'June 01, 2025'."""
    return date_format(timestamp.cast("date"), "MMMM dd, yyyy")


def format_report_period(start: Column, end: Column) -> Column:
    """Format a date range as 'start - end', leaving null dates blank."""
    start_text, end_text = (
        coalesce(format_report_date(timestamp), lit("")) for timestamp in (start, end)
    )
    return concat(start_text, lit(" - "), end_text)
