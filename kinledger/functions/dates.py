"""Strict parsers for the date and timestamp formats of the feed and the master table.

All timestamps are UTC regardless of the session time zone. Strings that do not exactly match
the expected format, or that contain an invalid date or time, parse to null.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of load_date and lastmodifieddate in the master table.
LOAD_DATE_FORMAT = "%m-%d-%Y %H:%M:%S"

# Sentinel end date for a self-exclusion whose date cannot be parsed.
MAX_DATE = date(9999, 12, 31)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_FROM_1900_PATTERN = r"(?:19|[2-9]\d)\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_DATE_PATTERN = rf"{_YEAR_FROM_1900_PATTERN}-\d\d-\d\d"
_SECONDS_PER_DAY = 86_400


def _parse_utc_timestamp(text: Column, pattern: str, iso_template: str) -> Column:
    """Rewrite text matching ``pattern`` with ``iso_template`` and parse it as a UTC timestamp."""
    anchored_pattern = rf"\A{pattern}\z"
    iso_text = F.regexp_replace(text, anchored_pattern, f"{iso_template}Z")
    return F.when(text.rlike(anchored_pattern), iso_text.try_cast("timestamp_ltz"))


def parse_batch_timestamp(batch: Column) -> Column:
    """Parse a batch label (``yyyy_MM_dd_HH_mm_ss``) as a timestamp."""
    return _parse_utc_timestamp(
        batch, f"({_YEAR_PATTERN})" + r"_(\d\d)" * 5, "$1-$2-$3 $4:$5:$6"
    )


def format_batch_label(timestamp: Column) -> Column:
    """Format a timestamp as a batch label, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.translate(utc_timestamp.cast("string"), "- :", "___")


def load_time(load_date: Column) -> Column:
    """Parse a master row's load date (``MM-dd-yyyy HH:mm:ss``) as a timestamp."""
    return _parse_utc_timestamp(
        load_date, rf"(\d\d-\d\d)-({_YEAR_PATTERN}) ({_TIME_PATTERN})", "$2-$1 $3"
    )


def load_date_now() -> str:
    """Return the current UTC time in the master table's load date format."""
    return datetime.now(timezone.utc).strftime(LOAD_DATE_FORMAT)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with a year of 1900 or later."""
    return _parse_utc_timestamp(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}", "$0")


def feed_time(text: Column) -> Column:
    """Parse a free-text date field given as a full timestamp, ``yyyy-MM-dd`` or ``M/d/yyyy``."""
    return F.coalesce(
        parse_timestamp(text),
        _parse_utc_timestamp(text, _ISO_DATE_PATTERN, "$0 00:00:00"),
        _parse_utc_timestamp(
            text, rf"(\d\d?)/(\d\d?)/({_YEAR_FROM_1900_PATTERN})", "$3-$1-$2 00:00:00"
        ),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def feed_day(text: Column) -> Column:
    """Parse a free-text date field as a date."""
    return to_utc_date(feed_time(text))


def exclusion_end(text: Column) -> Column:
    """Return the inclusive end date of a self-exclusion, or null if the field is blank.

    To protect the customer, unparseable text such as ``indefinite`` is treated as permanent.
    """
    return F.when(F.trim(text) != "", F.coalesce(feed_day(text), F.lit(MAX_DATE)))
