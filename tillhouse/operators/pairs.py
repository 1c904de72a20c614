"""Exact item pair co-occurrence counts for baskets of any size.

Baskets with at most ``narrow`` rows generate a bounded number of pairs per item. Wider baskets
use prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006): if a pair
shares m baskets, at least one is not among the m - 1 largest baskets of either item. Each item's
largest baskets are therefore held back from candidate generation and only checked afterwards, for
candidates found in other baskets. This avoids exploding a basket that contains the whole
catalogue into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup, union_all
from tillhouse.scratch import spool

NARROW_BASKET = 64
MOST_HELD_BACK = 8
PAIR = ["item_a", "item_b"]


def pair_counts(
    basket_items: DataFrame, min_baskets: int, narrow: int = NARROW_BASKET
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose shared ``baskets`` count is at least ``min_baskets``.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns; duplicates are ignored.
    If it has a boolean ``wanted`` column, only pairs with at least one wanted item are generated.
    """
    if "wanted" not in basket_items.columns:
        basket_items = basket_items.withColumn("wanted", lit(True))
    wide_baskets = spool(
        basket_items.groupBy("basket").count().filter(col("count") > narrow)
    )
    narrow_members = lookup(basket_items, wide_baskets, ["basket"], "left_anti")
    wide_members = spool(
        lookup(basket_items, wide_baskets, ["basket"], "left_semi").distinct()
    )

    members_with_width = lookup(
        wide_members,
        wide_members.groupBy("basket").agg(count("*").alias("width")),
        ["basket"],
    )
    held_back = spool(
        _largest_baskets_per_item(
            members_with_width, min(min_baskets - 1, MOST_HELD_BACK)
        )
    )
    prefix_members = members_with_width.join(held_back, ["basket", "item"], "left_anti")

    candidate_pairs = union_all(
        _narrow_pairs(narrow_members), _tiled_pairs(prefix_members, narrow)
    )
    counts = candidate_pairs.groupBy(PAIR).agg(count("*").alias("baskets"))
    return _add_held_back(counts, held_back, wide_members.drop("wanted"), min_baskets)


def _narrow_pairs(basket_items: DataFrame) -> DataFrame:
    """Collect each basket's items, wanted first, and pair each wanted item with all later ones."""
    item, is_wanted = col("item"), col("wanted")
    baskets = basket_items.groupBy("basket").agg(
        collect_set(when(is_wanted, item)).alias("firsts"),
        collect_set(when(~is_wanted, item)).alias("others"),
    )
    item_arrays = baskets.withColumn("items", concat("firsts", "others"))
    exploded = item_arrays.select("items", posexplode("firsts").alias("place", "first"))
    later_items = F.slice("items", col("place") + 2, size("items"))
    return _normalise_pairs(
        exploded.select("first", explode(later_items).alias("item"))
    )


def _normalise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(least("first", "item"), greatest("first", "item")).toDF(*PAIR)


def _largest_baskets_per_item(members_with_width: DataFrame, top_n: int) -> DataFrame:
    width_window = Window.partitionBy("item").orderBy(desc("width"), desc("basket"))
    ranked = members_with_width.withColumn("place", row_number().over(width_window))
    return ranked.filter(col("place") <= top_n).select("basket", "item")


def _tiled_pairs(members_with_width: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs with a self-join salted by ``tile``, spreading each basket over many keys."""
    num_tiles = ceil(col("width") / tile_size)
    salt = pmod(xxhash64("item"), num_tiles).alias("tile")
    all_salts = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    replicated = members_with_width.filter("wanted").select(
        "basket", all_salts, col("item").alias("first")
    )
    joined = members_with_width.select("basket", salt, "item", "wanted").join(
        replicated, ["basket", "tile"]
    )
    return _normalise_pairs(joined.filter("first < item OR NOT wanted"))


def _add_held_back(
    counts: DataFrame, held_back: DataFrame, wide_members: DataFrame, min_baskets: int
) -> DataFrame:
    """Add held-back baskets containing both items to each count, then filter by ``min_baskets``."""
    held_by_item = held_back.groupBy("item").agg(collect_list("basket").alias("held"))
    for side in "ab":
        held_for_side = held_by_item.toDF(f"item_{side}", f"held_{side}")
        counts = lookup(counts, held_for_side, [f"item_{side}"], "left").withColumn(
            f"held_{side}", coalesce(f"held_{side}", array())
        )
    upper_bound = col("baskets") + size(array_union("held_a", "held_b"))
    held_by_both = array_intersect("held_a", "held_b")
    held_by_one = array_except(array_union("held_a", "held_b"), held_by_both)
    other_item = when(array_contains("held_a", col("basket")), col("item_b")).otherwise(
        col("item_a")
    )
    return (
        counts.filter(upper_bound >= min_baskets)
        .withColumn("certain", col("baskets") + size(held_by_both))
        .withColumn("basket", explode_outer(held_by_one))
        .withColumn("item", other_item)
        .join(wide_members.withColumn("hit", lit(True)), ["basket", "item"], "left")
        .groupBy(PAIR)
        .agg((F.max("certain") + count("hit")).alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
