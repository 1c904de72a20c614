"""Item-to-item recommendations for coupon targeting, based on basket co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from tillhouse.functions.dates import DayLike, day_literal
from tillhouse.operators.joins import union_all
from tillhouse.operators.pairs import pair_counts
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.products.baskets import basket_members
from tillhouse.scratch import spool

RECOMMENDATIONS_PER_ITEM = 5
MIN_BASKETS = 20
# A single co-occurrence is a weaker signal than overall popularity.
MIN_SHARED_BASKETS = 2


def recommend(lines: DataFrame, cutoff: DayLike) -> DataFrame:
    """Recommend from baskets before ``cutoff``; ``hits`` counts test baskets with both items."""
    is_train = col("calday") < day_literal(cutoff)
    basket_key = struct(*RECEIPT_KEY)
    recommendations = spool(
        recommend_by_cooccurrence(basket_members(lines.filter(is_train), basket_key))
    )
    hits = _count_hits(
        recommendations, basket_members(lines.filter(~is_train), basket_key).distinct()
    )
    return recommendations.join(hits, ["item", "place"], "left").select(
        col("item").alias("product_id"),
        "place",
        col("other").alias("suggested_product_id"),
        zeroifnull("hits").alias("hits"),
    )


def recommend_by_cooccurrence(basket_items: DataFrame) -> DataFrame:
    """Return the top co-occurring items for each frequent item, padded with best sellers."""
    basket_items = spool(basket_items.distinct())
    item_counts = spool(basket_items.groupBy("item").agg(count("*").alias("reach")))
    item_flags = item_counts.select(
        "item", (col("reach") >= MIN_BASKETS).alias("wanted")
    )
    frequent = item_flags.filter("wanted").select("item")
    best_sellers = item_counts.orderBy(desc("reach"), "item").limit(
        RECOMMENDATIONS_PER_ITEM + 1
    )
    fallback_items = lit([row.item for row in best_sellers.collect()]).cast(
        "array<bigint>"
    )
    pairs = pair_counts(
        spool(basket_items.join(item_flags, "item")), MIN_SHARED_BASKETS
    ).selectExpr("stack(2, item_a, item_b, item_b, item_a) AS (item, other)", "baskets")
    candidates = (
        union_all(
            pairs.join(frequent, "item"),
            frequent.withColumn("other", explode(fallback_items)),
        )
        .filter("item <> other")
        .groupBy("item", "other")
        .agg(F.max("baskets").alias("baskets"))
        .join(item_counts.toDF("other", "reach"), "other")
    )
    rank_window = Window.partitionBy("item").orderBy(
        desc("baskets"), desc("reach"), "other"
    )
    ranked = candidates.select(
        "item", row_number().over(rank_window).alias("place"), "other"
    )
    return ranked.filter(col("place") <= RECOMMENDATIONS_PER_ITEM)


def _count_hits(recommendations: DataFrame, basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.join(recommendations, "item")
        .join(basket_items.toDF("basket", "other"), ["basket", "other"], "left_semi")
        .groupBy("item", "place")
        .agg(count("*").alias("hits"))
    )
