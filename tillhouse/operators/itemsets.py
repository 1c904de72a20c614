"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000), one level per iteration.

Each iteration keeps a projected database per frequent itemset: the baskets containing it, pruned to
the suffix items that could extend it. Identical suffixes merge into one weighted row. Unlike an
FP-tree, these rows are never collected per item, so a very frequent item does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.joins import lookup, union_all
from tillhouse.scratch import checkpoint, spool


def mine_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the sorted ``items`` and ``baskets`` count of each frequent itemset of size 2 or more.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns; duplicates are ignored.
    Arrays contain only items with at least ``min_support`` rows, so their length is bounded by the
    input row count divided by ``min_support``, regardless of basket size.
    """
    frequent_items = spool(
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    baskets = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("baskets"))
    )
    levels = []
    while True:
        baskets = checkpoint(_extend_prefixes(baskets))
        extensions = spool(_frequent_extensions(baskets, min_support))
        levels.append(extensions)
        if extensions.isEmpty():
            return union_all(*levels).select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        candidate_items = extensions.groupBy("prefix").agg(
            collect_list("item").alias("allowed")
        )
        baskets = lookup(baskets, candidate_items, ["prefix"]).select(
            "prefix",
            sort_array(array_intersect("rest", "allowed")).alias("rest"),
            "baskets",
        )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend each prefix with each item of its suffix ``rest``, except the last."""
    return (
        baskets.select("*", posexplode("rest").alias("place", "item"))
        .filter(col("place") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _frequent_extensions(baskets: DataFrame, min_support: int) -> DataFrame:
    return (
        baskets.withColumn("item", explode("rest"))
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
