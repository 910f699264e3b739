"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept many formats and year zero, so the exact format is validated first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_timestamp(text: Column | str) -> Column:
    """Parse `text` as a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if invalid."""
    text = _to_column(text).cast("string")
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column | str) -> Column:
    """Parse `text` as a `yyyy-MM-dd` date, returning null if invalid."""
    text = _to_column(text).cast("string")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_landing_date(batch_id: Column | str) -> Column:
    """Extract the date from a `yyyyMMdd_HHmmss` batch id, returning null if invalid."""
    batch_id = _to_column(batch_id)
    is_well_formed = batch_id.rlike(r"\A(?!0000)\d{8}_([01]\d|2[0-3])[0-5]\d[0-5]\d\z")
    iso_date = F.concat_ws(
        "-", batch_id.substr(1, 4), batch_id.substr(5, 2), batch_id.substr(7, 2)
    )
    return F.when(is_well_formed, iso_date.try_cast("date"))


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def seconds_since_origin(timestamp: Column | str) -> Column:
    """Return whole seconds from 0001-01-01 to `timestamp`, for time differences and range frames."""
    return (_to_column(timestamp) - F.expr(_ORIGIN)).cast("long")


def floor_time(timestamp: Column | str, step_seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `step_seconds`, such as the start of the minute."""
    steps = F.floor(seconds_since_origin(timestamp) / step_seconds)
    return F.expr(_ORIGIN) + seconds(step_seconds) * steps


def time_key(timestamp: Column | str) -> Column:
    """Return the hourly key for `timestamp` as the integer `yyyyMMddHH`."""
    timestamp = _to_column(timestamp)
    return (
        F.year(timestamp) * 1_000_000
        + F.month(timestamp) * 10_000
        + F.day(timestamp) * 100
        + F.hour(timestamp)
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract calendar columns from `timestamp`. `day_of_week` is 0 for Monday."""
    timestamp = _to_column(timestamp)
    return {
        "date": timestamp.cast("date"),
        "year": F.year(timestamp),
        "quarter": F.quarter(timestamp),
        "month": F.month(timestamp),
        "day": F.day(timestamp),
        "hour": F.hour(timestamp),
        "day_of_week": F.weekday(timestamp),
    }
