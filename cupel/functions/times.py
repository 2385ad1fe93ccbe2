"""Date and time arithmetic on ``timestamp_ntz`` columns. Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_ntz_lit("1970-01-01"), timestamp)


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def is_later_day(timestamp: Column, deadline: Column) -> Column:
    """Check whether ``timestamp`` falls on a later calendar day than ``deadline``; null if either is null."""
    return timestamp.cast("date") > deadline.cast("date")
