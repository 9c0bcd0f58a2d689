"""Helpers for timezone-naive timestamps (UTC by convention), independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    rlike,
    substring_index,
    translate,
    trunc,
    unix_date,
    when,
)

_COMPACT_TIMESTAMP_PATTERN = (
    r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_compact_timestamp(text: Column | str) -> Column:
    """Parse exactly 14 digits as a yyyyMMddHHmmss timestamp. Any other input returns null."""
    iso = regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return when(
        rlike(text, lit(_COMPACT_TIMESTAMP_PATTERN)), iso.try_cast("timestamp_ntz")
    )


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMddHHmmss."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), "-: ", "")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def time_bucket_start(timestamp: Column, bucket_minutes: int) -> Column:
    """Round a timestamp down to the start of its fixed-width bucket. Buckets are aligned to the hour."""
    minute = F.minute(timestamp)
    since_midnight = make_dt_interval(
        lit(0), hour(timestamp), minute - minute % bucket_minutes
    )
    return timestamp.cast("date").cast("timestamp_ntz") + since_midnight


def epoch_weeks(timestamp: Column) -> Column:
    """Return the number of whole weeks from the Unix epoch to a timestamp or date."""
    return floor(unix_date(timestamp.cast("date")) / 7)
