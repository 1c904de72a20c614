"""Daily time series operators.

Each series has at most one row per day, so window partition sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lead,
    posexplode,
    row_number,
    unix_date,
    when,
)

from tillhouse.functions.dates import day_series


def trailing_days_window(
    group_col: str, max_lag: int, min_lag: int, day: str = "calday"
) -> WindowSpec:
    """Return a window from ``max_lag`` to ``min_lag`` calendar days before the current row."""
    return (
        Window.partitionBy(group_col)
        .orderBy(unix_date(day))
        .rangeBetween(-max_lag, -min_lag)
    )


def lag_days(value_col: str, group_col: str, days: int, day: str = "calday") -> Column:
    """Return the value exactly ``days`` calendar days earlier, or null if that day has no row."""
    return first(value_col).over(trailing_days_window(group_col, days, days, day))


def fill_missing_days(
    df: DataFrame, group_col: str, measures: Sequence[str], until: Column | None = None
) -> DataFrame:
    """Zero-fill missing days in each series, up to its last date or ``until`` if given."""
    day = col("calday")
    next_day = lead(day).over(Window.partitionBy(group_col).orderBy(day))
    date_ranges = df.withColumn(
        "_until", coalesce(next_day - 1, day if until is None else until)
    )
    exploded = date_ranges.select(
        group_col,
        *measures,
        posexplode(day_series(day, col("_until"))).alias("_offset", "calday"),
    )
    is_observed = col("_offset") == 0
    return exploded.select(
        group_col,
        "calday",
        *[when(is_observed, col(name)).otherwise(0).alias(name) for name in measures],
    )


def consecutive_days_id(group_col: str) -> Column:
    """Return an ID for each run of consecutive days within a series (gaps and islands)."""
    return col("calday") - row_number().over(
        Window.partitionBy(group_col).orderBy("calday")
    )
