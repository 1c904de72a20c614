"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in a single aggregation buffer. This module counts
each distinct value first, then computes cumulative counts with a block-wise running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.operators.running import magnitude_block, running_sums
from tillhouse.scratch import checkpoint


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return counts and ``aggregates`` per group and distinct value of ``value_col``.

    Null values are excluded. ``place`` is the cumulative row count up to and including the value;
    ``place_total`` is the group's total row count.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("occurrences"), *aggregates
    )
    return running_sums(
        checkpoint(counts),
        group_cols,
        magnitude_block(value_col),
        order=[value_col],
        place=col("occurrences"),
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate :func:`cumulative_counts` to the value at rank ``ceil(n * percent / 100)``."""
    return F.min(
        when(col("place") * 100 >= col("place_total") * percent, col(value_col))
    )
