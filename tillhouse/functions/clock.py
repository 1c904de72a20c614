"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and
shift times around daylight-saving transitions. These expressions avoid time zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour

from tillhouse.functions import as_column
from tillhouse.schemas import TIMESTAMP_NTZ


def minute_interval(count: int) -> Column:
    return expr(f"INTERVAL '{count}' MINUTE")


def hours(count: int) -> Column:
    return minute_interval(60 * count)


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def start_of_day(day: Column | str) -> Column:
    return as_column(day).cast(TIMESTAMP_NTZ)


def hour_start(timestamp: Column | str) -> Column:
    return start_of_day(day_of(timestamp)) + hours(1) * hour(timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``, rounded towards negative infinity."""
    elapsed = as_column(end) - as_column(start)
    whole_seconds = elapsed.cast("long")
    return whole_seconds - (whole_seconds.cast("interval second") > elapsed).cast(
        "long"
    )
