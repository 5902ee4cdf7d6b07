"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def timestamp(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '{moment.isoformat()}'"
        if moment
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def to_iso(moment: datetime | None) -> str | None:
    return moment and moment.isoformat()


def from_iso(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def epoch_seconds(time: Column | str) -> Column:
    """Return floored Unix epoch seconds. Counting from year 1 prevents pre-epoch timestamps from rounding up."""
    return (
        _whole_units_between(timestamp(datetime.min), time, SECOND)
        - (EPOCH - datetime.min) // SECOND
    )


def epoch_micros(time: Column | str) -> Column:
    return _whole_units_between(timestamp(EPOCH), time, MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return _whole_units_between(start, end, MICROSECOND) / (SECOND // MICROSECOND)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional days."""
    return _whole_units_between(start, end, MICROSECOND) / (DAY // MICROSECOND)


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate to the start of the hour; ``date_trunc`` would convert through the session time zone."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def truncate_to_week(time: Column | str) -> Column:
    """Return the Monday on or before ``time``."""
    return F.trunc(F.to_date(time), "week")


def _whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    start, end = (
        F.col(time) if isinstance(time, str) else time for time in (start, end)
    )
    return F.call_function("div", end - start, F.lit(unit))
