"""Joins and unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality.

    Also useful when ``table`` is an aggregate and the keys may be skewed. A regular join would
    reuse the aggregate's partitions, which adaptive query execution (AQE) cannot split. A null-safe
    join forces a new shuffle on both sides, so a hot key can be split across tasks.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_non_null(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup`, but allow predicate pushdown. ``table`` must have no null keys.

    Only the first key is null-safe, which is enough for skew handling. Spark propagates filters on
    the remaining keys, such as a dashboard's date range, to both sides of the join.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [col(keys[0]).eqNullSafe(col(right_keys[keys[0]]))]
    conditions += [col(key) == col(right_keys[key]) for key in keys[1:]]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``right``.

    AQE only handles skew on the left side of a semi join, so the right side is deduplicated first.
    """
    return lookup(rows, right.select(*keys).distinct(), keys, "left_semi")


def selective_semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`semi_join` on two large tables where few of the ``rows`` have a match.

    With a shuffle hash join, each task holds one partition of the distinct keys of ``right`` and
    streams the left side. A sort-merge join would buffer and sort all rows, only to drop most.
    """
    return semi_join(rows, right.hint("shuffle_hash"), keys)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by aligns any number of inputs in one shuffle, whereas full outer
    joins would need one each and would not match null keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
