"""Strict date parsing and date arithmetic that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

HEAD_OFFICE_ZONE = "America/New_York"

# Spreadsheet serial dates are the number of days since this epoch.
SPREADSHEET_EPOCH = datetime(1899, 12, 30)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

ISO_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}T{_TIME_PATTERN}"
SQL_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"
DATE_OR_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}( {_TIME_PATTERN})?"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, returning null if invalid."""
    return _parse_date_by_pattern(text, r"^(?!0000)(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")


def parse_us_date(text: Column) -> Column:
    """Parse an M/d/yyyy date, returning null if invalid."""
    return _parse_date_by_pattern(
        text, r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z", "$3-$1-$2"
    )


def _parse_date_by_pattern(text: Column, layout: str, iso_replacement: str) -> Column:
    return F.when(
        text.rlike(layout),
        F.regexp_replace(text, layout, iso_replacement).try_cast("date"),
    )


def parse_timestamp(text: Column, layout: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse a TIMESTAMP_NTZ matching `layout` (one of the patterns above), returning null if invalid."""
    return F.when(text.rlike(rf"^{layout}\z"), text.try_cast("timestamp_ntz"))


def from_spreadsheet_serial(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, returning null outside the years 1 to 9999."""
    milliseconds = F.round(days * 86_400_000).cast("bigint")
    timestamp = (
        timestamp_literal(SPREADSHEET_EPOCH)
        + F.expr("INTERVAL '0.001' SECOND") * milliseconds
    )
    return F.when((days >= -693_593) & (days < 2_958_466), timestamp)


def format_compact_timestamp(timestamp: Column, length: int = 14) -> Column:
    """Format a date or timestamp as yyyyMMddHHmmss, truncated to `length` digits."""
    return F.substring(F.translate(timestamp.cast("string"), "-: ", ""), 1, length)


def date_partition_columns(day: Column) -> dict[str, Column]:
    """Return the zero-padded `year`, `month` and `day` partition columns for a date."""
    parts = F.split(day.cast("string"), "-")
    return {"year": parts[0], "month": parts[1], "day": parts[2]}


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the wall-clock hours from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' HOUR"))


def to_head_office_time(utc_time: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(HEAD_OFFICE_ZONE), utc_time)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def head_office_today() -> date:
    return datetime.now(ZoneInfo(HEAD_OFFICE_ZONE)).date()


def head_office_yesterday() -> date:
    return head_office_today() - timedelta(days=1)
