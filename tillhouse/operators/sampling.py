"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from tillhouse.operators.running import running_sums

BLOCK_BITS = 10


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    key_cols: Sequence[str],
    sample_size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size_fn(n)`` of each stratum's n rows without replacement.

    Adds n as ``stratum_rows``. Rows are selected in key hash order, so the sample is deterministic
    regardless of row order, partitioning or task retries.
    """
    key_hash = xxhash64(lit(seed), *key_cols)
    block = shiftright(key_hash, 64 - BLOCK_BITS)
    return (
        running_sums(df, strata_cols, block, order=[key_hash, *key_cols], drawn=lit(1))
        .withColumnRenamed("drawn_total", "stratum_rows")
        .filter(col("drawn") <= sample_size_fn(col("stratum_rows")))
        .drop("drawn")
    )
