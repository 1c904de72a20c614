"""Running aggregates for groups of any size.

A window function sorts each group in a single task. These operators split a group into consecutive
blocks, apply the window within each block, and combine the result with the aggregate of the
preceding blocks. The group-wide window only processes one summary row per block.

``block`` must be non-decreasing with respect to ``order``, e.g. a timestamp truncated to the hour.
Neither it nor ``group_cols`` may be null. ``df`` is read twice, so checkpoint it first if it is
expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    log2,
    signum,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.functions import as_column

BLOCKS_PER_DOUBLING = 16


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add each value's inclusive running sum as ``<name>`` and group total as ``<name>_total``."""
    with_block = df.withColumn("_block", block)
    block_sums = with_block.groupBy(*group_cols, "_block").agg(
        *[F.sum(v).alias(n) for n, v in values.items()]
    )
    preceding_window = _preceding_blocks_window(group_cols)
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_sums.select(
        *group_cols,
        "_block",
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_carried")
            for name in values
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
    )
    running_window = _within_block_window(group_cols, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_exprs = {
        name: zeroifnull(f"_{name}_carried")
        + zeroifnull(F.sum(value).over(running_window))
        for name, value in values.items()
    }
    joined = with_block.join(block_offsets, [*group_cols, "_block"])
    return joined.withColumns(running_exprs).drop(
        "_block", *[f"_{name}_carried" for name in values]
    )


def preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` of the group's preceding rows, null if none."""
    with_block = df.withColumn("_block", block)
    preceding_block_max = (
        with_block.groupBy(*group_cols, "_block")
        .agg(F.max(value_col).alias(value_col))
        .select(
            *group_cols,
            "_block",
            F.max(value_col)
            .over(_preceding_blocks_window(group_cols))
            .alias("_carried"),
        )
    )
    preceding_window = _within_block_window(group_cols, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        with_block.join(preceding_block_max, [*group_cols, "_block"])
        .withColumn(
            output_col, greatest("_carried", F.max(value_col).over(preceding_window))
        )
        .drop("_block", "_carried")
    )


def magnitude_block(value: Column | str) -> Column:
    """Map a number to an order-preserving, log-scale block ID.

    Each block spans about 4% in magnitude; about 2,000 blocks cover all 64-bit values.
    """
    number = as_column(value).cast("double")
    return floor(signum(number) * log2(F.abs(number) + 1) * BLOCKS_PER_DOUBLING)


def with_range_block(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Assign evenly sized blocks by range partitioning, for sort keys with no natural blocks.

    Range boundaries are resampled on each evaluation, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*columns).withColumn(output_col, spark_partition_id())


def _preceding_blocks_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_block_window(
    group_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*group_cols, "_block").orderBy(*order)
