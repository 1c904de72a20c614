"""Column expressions shared by all jobs, using only built-in Spark functions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def typed_literal(value: object, data_type: DataType) -> Column:
    """Build a typed literal from a collected value. ``lit`` adds a time zone to naive datetimes."""
    return lit(None if value is None else str(value)).cast(data_type)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def null_safe_isin(column: str, values: Collection[date | int | None]) -> Column:
    """Build an ``isin`` predicate for dates or integers in which ``None`` matches null."""
    non_null_values = sorted(value for value in values if value is not None)
    literals = ", ".join(
        f"DATE '{v}'" if isinstance(v, date) else f"{v:d}" for v in non_null_values
    )
    condition = expr(f"{column} IN ({literals})" if non_null_values else "false")
    return condition | col(column).isNull() if None in values else condition
