"""Day, week and month helpers. Dates are always passed in, never read from the system clock."""

from __future__ import annotations

from collections.abc import Set
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, trunc, when

from tillhouse.functions import as_column

DayLike = date | str


def to_day(value: DayLike) -> date:
    """Convert a date, datetime or ISO 8601 string to a date, dropping any time component."""
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value)
        except ValueError:
            raise ValueError(f"not a valid date or date-time: {value!r}") from None
    if not isinstance(value, date):
        raise ValueError(f"not a valid date or date-time: {value!r}")
    return date(value.year, value.month, value.day)


def first_of_month(value: DayLike) -> date:
    return to_day(value).replace(day=1)


def first_of_next_month(value: DayLike) -> date:
    return first_of_month(first_of_month(value) + timedelta(days=31))


def days_between(first: DayLike, last: DayLike) -> list[date]:
    """Return the dates from ``first`` to ``last`` inclusive; empty if ``first > last``."""
    ordinals = range(to_day(first).toordinal(), to_day(last).toordinal() + 1)
    return list(map(date.fromordinal, ordinals))


def month_start(day: Column | str = "calday") -> Column:
    return trunc(day, "month").alias("month_start")


def week_start(day: Column | str = "calday") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week").alias("week_start")


def day_series(first: Column, last: Column) -> Column:
    """Build an ascending date array from ``first`` to ``last``; null if ``first > last``."""
    return when(first <= last, sequence(first, last))


def in_date_range(
    day: Column | str, first: DayLike | None = None, last: DayLike | None = None
) -> Column:
    """Check whether a date falls within optional, inclusive date bounds.

    With no bounds, every row matches, including rows with a null date.
    """
    condition = lit(True)
    if first is not None:
        condition &= as_column(day) >= day_literal(first)
    if last is not None:
        condition &= as_column(day) <= day_literal(last)
    return condition


def in_date_ranges(day: Column | str, days: Set[date]) -> Column:
    """Check whether a date is in ``days``, using one range predicate per run of consecutive dates.

    On files sorted by date, range predicates allow data skipping in gaps; a long IN list does not.
    """
    range_starts = sorted(
        first for first in days if first - timedelta(days=1) not in days
    )
    range_ends = sorted(last for last in days if last + timedelta(days=1) not in days)
    condition = lit(False)
    for first, last in zip(range_starts, range_ends):
        condition |= in_date_range(day, first, last)
    return condition


def in_month_of(day: Column | str, reference_day: DayLike) -> Column:
    """Check whether a date falls in the same calendar month as ``reference_day``."""
    return in_date_range(
        day,
        first_of_month(reference_day),
        first_of_next_month(reference_day) - timedelta(days=1),
    )


def day_literal(value: DayLike) -> Column:
    return lit(to_day(value))
