"""Diff two versions of a table using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.operators.joins import union_all


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key with its ``change_type`` and ``old_`` and ``new_`` values.

    The key must be unique and not null on each side.
    """
    value_cols = [name for name in old.columns if name not in keys]
    joined = old.select(*keys, struct(*value_cols).alias("old")).join(
        new.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *keys,
        change_type.alias("change_type"),
        *[
            col(side)[name].alias(f"{side}_{name}")
            for name in value_cols
            for side in ("old", "new")
        ],
    )


def symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows present in exactly one input, using a single shuffle."""
    tagged = union_all(
        old.withColumn("_new", lit(False)), new.withColumn("_new", lit(True))
    )
    is_unmatched = (F.min("_new") == F.max("_new")).alias("_one_sided")
    return (
        tagged.groupBy(old.columns)
        .agg(is_unmatched)
        .filter("_one_sided")
        .drop("_one_sided")
    )
