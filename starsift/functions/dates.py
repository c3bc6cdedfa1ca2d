"""Date conversions for review timestamps. None of these depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.labels import NOT_AVAILABLE

SECONDS_PER_DAY = 86_400

# Unix times of the first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_unix_time(seconds: Column) -> Column:
    """Check that a Unix time is not null, not the placeholder 0, and within years 1-9999."""
    return (
        seconds.isNotNull()
        & (seconds != 0)
        & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    )


def to_utc_date(seconds: Column) -> Column:
    """Convert a Unix time to its UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def to_review_date(seconds: Column, tz: str = "UTC") -> Column:
    """Convert a review timestamp to a date in time zone ``tz``; null if it fails ``is_valid_unix_time``."""
    if tz == "UTC":
        return F.when(is_valid_unix_time(seconds), to_utc_date(seconds))
    utc_timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    local_date = F.when(
        is_valid_unix_time(seconds),
        F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_timestamp).cast("date"),
    )
    return F.when(F.year(local_date).between(1, 9999), local_date)


def format_review_date(seconds: Column, tz: str = "UTC") -> Column:
    """Format a review timestamp as ``dd/MM/yyyy``, or ``N/A`` if it is invalid.

    Avoids ``date_format``, which converts through the session time zone, where some dates may not exist.
    """
    date = to_review_date(seconds.try_cast("bigint"), tz)
    day, month, year = (
        F.lpad(part(date), width, "0")
        for part, width in ((F.day, 2), (F.month, 2), (F.year, 4))
    )
    return F.coalesce(
        F.concat(day, F.lit("/"), month, F.lit("/"), year), F.lit(NOT_AVAILABLE)
    )
