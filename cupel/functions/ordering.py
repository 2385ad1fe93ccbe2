"""Sort keys for selecting a row with ``min``. The preferred value sorts first and nulls sort last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_ntz_lit


def smallest(value: Column) -> Column:
    return F.struct(value.isNull(), value)


def highest(number: Column) -> Column:
    return smallest(-number.cast("double"))


def latest(timestamp: Column) -> Column:
    return smallest(timestamp_ntz_lit("1970-01-01") - timestamp)
