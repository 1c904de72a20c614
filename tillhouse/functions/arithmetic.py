"""Sums and ratios of monetary amounts and counts.

Doubles can round ties incorrectly (23/80 becomes 28.7%), and rounding a decimal quotient causes
double rounding. These helpers truncate the exact quotient to one extra decimal place, which
preserves the rounding direction, and then round half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    nullif,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions import as_column
from tillhouse.schemas import MONEY, MONEY_TOTAL


def sum_or_zero(counts: Column | str) -> Column:
    """Sum a count column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(counts), lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return sum_or_zero(amounts).cast(MONEY_TOTAL)


def sum_line_amounts(amount_col: str = "amount") -> Column:
    """Compute :func:`sum_money` for one receipt's or product's lines using 64-bit integer kopecks.

    This cuts the runtime of the largest aggregations by a third. Whole billions are summed
    separately so that no sum overflows before its decimal type would.
    """
    kopecks_sql = f"CAST({amount_col} * 100 AS BIGINT)"
    billion = 10**9
    billions_sql, remainder_sql = (
        f"coalesce(sum({kopecks_sql} {op} {billion}), 0)" for op in ("DIV", "%")
    )
    full_total = (
        f"(CAST({billions_sql} AS DECIMAL(19, 0)) * {billion} + {remainder_sql}) * 0.01"
    )
    remainder_total, full_total = (
        expr(sql).cast(MONEY_TOTAL) for sql in (f"{remainder_sql} * 0.01", full_total)
    )
    return when(expr(billions_sql) == 0, remainder_total).otherwise(full_total)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact quotient truncated towards zero, or null for a zero divisor."""
    return call_function("div", numerator, nullif(lit(denominator), lit(0)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null for a zero divisor."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the ratio of two totals rounded exactly to ``scale``, or null for a zero divisor."""
    scaled_numerator = as_column(numerator).cast(DecimalType(31, 2)) * 10 ** (scale + 1)
    truncated = integer_divide(scaled_numerator, as_column(denominator))
    return _round_last_digit(truncated, scale).cast(DecimalType(20, scale))


def rounded_percent(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    return rounded_ratio(
        as_column(numerator).cast(MONEY_TOTAL) * 100, denominator, scale
    )


def amount_per_unit(amount: Column | str, units: Column | str) -> Column:
    """Return the amount per unit rounded exactly to kopecks, or null for zero units.

    A line amount fits in a 64-bit integer, which is several times faster to divide than a decimal.
    """
    truncated = integer_divide(
        (as_column(amount) * 1000).cast("long"), as_column(units)
    )
    return _round_last_digit(truncated, 2).cast(MONEY)


def _round_last_digit(unscaled_value: Column, scale: int) -> Column:
    return F.round(unscaled_value * lit(Decimal(1).scaleb(-scale - 1)), scale)
