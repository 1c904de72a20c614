"""Market basket analysis. A basket is the set of products sold on one receipt."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count, count_distinct, lit, size

from tillhouse.functions import as_column
from tillhouse.functions.arithmetic import safe_divide
from tillhouse.operators.itemsets import mine_frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.pagerank import page_rank
from tillhouse.operators.pairs import pair_counts
from tillhouse.scratch import spool

MIN_PAIR_BASKETS = 3
MIN_ITEMSET_BASKETS = 10
MIN_SUPPORT_DIVISOR = 1000
RANK_ITERATIONS = 20


def basket_members(lines: DataFrame, basket_col: Column | str = "bill_id") -> DataFrame:
    sales = lines.filter("qty > 0 AND product_id IS NOT NULL")
    return sales.select(
        as_column(basket_col).alias("basket"), col("product_id").alias("item")
    )


def product_pairs(lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Return pairs in at least ``min_baskets`` baskets, with lift and confidence both ways."""
    basket_items = spool(basket_members(lines).distinct())
    item_counts = spool(basket_items.groupBy("item").agg(count("*").alias("baskets")))
    pairs = pair_counts(basket_items, min_baskets).toDF(
        "product_a", "product_b", "baskets"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    return pairs.withColumns(
        {
            "confidence_ab": safe_divide("baskets", "baskets_a"),
            "confidence_ba": safe_divide("baskets", "baskets_b"),
            "lift": safe_divide("baskets", "baskets_a")
            * safe_divide(total_baskets, "baskets_b"),
        }
    )


def product_itemsets(lines: DataFrame) -> DataFrame:
    """Mine itemsets of two or more products found in at least 10 baskets and 0.1% of baskets."""
    basket_items = basket_members(lines)
    total_baskets = basket_items.select("basket").distinct().count()
    min_baskets = max(
        MIN_ITEMSET_BASKETS, math.ceil(total_baskets / MIN_SUPPORT_DIVISOR)
    )
    return mine_frequent_itemsets(basket_items, min_baskets).select(
        array_join(col("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(total_baskets)).alias("support"),
    )


def anchor_products(lines: DataFrame) -> DataFrame:
    """Run PageRank on the product co-purchase graph, weighting edges by shared basket count."""
    pairs = pair_counts(basket_members(lines), MIN_PAIR_BASKETS)
    return page_rank(pairs, RANK_ITERATIONS).withColumnRenamed("node", "product_id")
